"""Reference SQL (DuckDB dialect) for the stored cohort's summary, from the raw lines."""

from __future__ import annotations

from allelesieve.plans.cohort_sql import LINE_GTS, SPLIT_MULTIALLELIC_SQL

COHORT_STORE_BUILD_SQL = f"""
WITH single AS (
  SELECT shard_id, alt_idx, list_transform(gts, lambda g: regexp_split_to_array(g, '[/|]')) AS gts FROM ({SPLIT_MULTIALLELIC_SQL})
  UNION ALL
  SELECT shard_id, 0, {LINE_GTS} FROM cohort_records WHERE alt = '.'
), calls AS (
  SELECT shard_id, count(*) AS stored_rows,
    sum(CASE WHEN alt_idx > 0 THEN len(list_filter(gts, lambda g: list_contains(g, '1'))) ELSE 0 END) AS carriers,
    sum(len(list_filter(gts, lambda g: len(list_filter(g, lambda x: x <> '.')) = 0))) AS missing
  FROM single GROUP BY shard_id
), lines AS (
  SELECT shard_id, count(*) AS lines, min(pos) AS first_pos, max(pos) AS last_pos FROM cohort_records GROUP BY shard_id
)
SELECT s.shard_id, COALESCE(l.lines, 0) AS lines, COALESCE(c.stored_rows, 0) AS stored_rows, l.first_pos, l.last_pos,
  CAST(COALESCE(c.carriers, 0) AS BIGINT) AS carrier_calls, CAST(COALESCE(c.missing, 0) AS BIGINT) AS missing_calls
FROM cohort_shards s LEFT JOIN lines l ON l.shard_id = s.shard_id LEFT JOIN calls c ON c.shard_id = s.shard_id
"""
