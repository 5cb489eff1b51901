"""Reference SQL (DuckDB dialect) for the export jobs in ``exports.py``.

What the export writes (read back), and the bookkeeping over the export
event log; over the input tables registered as views under their own names.
"""

from __future__ import annotations

from allelesieve.plans.cohort_sql import SAMPLE_COLUMNS, SAMPLE_INDEX_CTE, TAB, as_double, as_long, info_text, per_alt
from allelesieve.plans.regions_sql import TARGET_SHARD_MANIFEST_SQL
from allelesieve.plans.screening_sql import kept_cte

COMMITTED_CTE = """
committed AS (
  SELECT shard_id, CAST(count(DISTINCT output) AS INTEGER) AS done_outputs FROM export_log
  WHERE status = 'committed' AND output IN ('variants', 'samples') GROUP BY shard_id
)"""

EXPORT_PENDING_SHARDS_SQL = f"""
WITH {COMMITTED_CTE}
SELECT s.shard_id, COALESCE(c.done_outputs, 0) AS done_outputs
FROM (SELECT DISTINCT shard_id FROM cohort_shards) s LEFT JOIN committed c ON c.shard_id = s.shard_id
WHERE COALESCE(c.done_outputs, 0) < 2
"""

EXPORT_STATUS_LATEST_SQL = """
WITH events AS (SELECT DISTINCT * FROM export_log), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard_id, output ORDER BY logged_at DESC, event_id DESC) AS rk,
         count(DISTINCT event_id) OVER (PARTITION BY shard_id, output) AS events,
         bool_or(status = 'committed') OVER (PARTITION BY shard_id, output) AS ever_committed
  FROM events
)
SELECT shard_id, output, status, n_bytes, CAST(events AS BIGINT) AS events, ever_committed FROM ranked WHERE rk = 1
"""

PATHOGENIC_VARIANT_EXPORT_SQL = f"""
WITH {kept_cte(False).strip()}
SELECT shard_id, line_no, alt_idx, chrom, pos, ref, alt, CLNSIG, GENEINFO, MC,
  {as_double(per_alt(info_text('info', 'AF')))} AS AF,
  {as_long(per_alt(info_text('info', 'AN')))} AS AN,
  {as_long(per_alt(info_text('info', 'AC')))} AS AC,
  {as_long(per_alt(info_text('info', 'QUALapprox')))} AS QUALapprox,
  {as_long(per_alt(info_text('info', 'AS_QUALapprox')))} AS AS_QUALapprox,
  {as_double(per_alt(info_text('info', 'SCORE')))} AS SCORE
FROM kept
"""

PANEL_SHARD_EXPORT_SQL = f"""
SELECT * FROM ({PATHOGENIC_VARIANT_EXPORT_SQL}) WHERE shard_id IN (SELECT shard_id FROM ({TARGET_SHARD_MANIFEST_SQL}))
"""

PATHOGENIC_SAMPLE_EXPORT_SQL = f"""
WITH {kept_cte(False).strip()}, {SAMPLE_INDEX_CTE.strip()},
lines AS (
  SELECT DISTINCT r.* FROM cohort_records r
  WHERE (r.shard_id, r.line_no) IN (SELECT (shard_id, line_no) FROM kept)
), cells AS (
  SELECT l.shard_id, l.line_no, l.chrom, l.pos, l.ref, l.alt AS alts,
         CAST(generate_subscripts(string_split(l.calls, {TAB}), 1) - 1 AS INTEGER) AS sample_idx,
         string_split(unnest(string_split(l.calls, {TAB})), ':') AS fields, string_split(l.format, ':') AS keys
  FROM lines l
), named AS (
  SELECT c.*, s.sample, c.fields[list_position(c.keys, 'GT')] AS gt_text,
         c.fields[list_position(c.keys, 'AD')] AS ad_text, list_position(c.keys, 'AD') IS NOT NULL AS ad_listed,
         c.fields[list_position(c.keys, 'GQ')] AS gq_text, c.fields[list_position(c.keys, 'PS')] AS ps_text,
         c.fields[list_position(c.keys, 'RGQ')] AS rgq_text, c.fields[list_position(c.keys, 'FT')] AS ft_text
  FROM cells c JOIN sample_index s ON s.shard_id = c.shard_id AND s.sample_idx = c.sample_idx
)
SELECT shard_id, line_no, sample, chrom, pos, ref, alts, {SAMPLE_COLUMNS}
FROM named
"""

SHARD_PARQUET_LAYOUT_SQL = f"""
WITH {kept_cte(False).strip()}, {COMMITTED_CTE.strip()}
SELECT s.shard_id,
       CAST(CASE WHEN COALESCE(c.done_outputs, 0) = 2 THEN 0
                 ELSE (SELECT count(*) FROM kept k WHERE k.shard_id = s.shard_id) END AS BIGINT) AS rows
FROM (SELECT DISTINCT shard_id FROM cohort_shards) s LEFT JOIN committed c ON c.shard_id = s.shard_id
"""
