"""Reference SQL (DuckDB dialect) for the records of the combined VCF release, from the raw lines."""

from __future__ import annotations

from allelesieve.plans.cohort_sql import SAMPLE_LISTS_CTE, SPLIT_RECODE, TAB
from allelesieve.plans.screening_sql import kept_cte

_GT = "string_split(string_split(k.calls, chr(9))[list_position(string_split(s.list_key, chr(9)), p)], ':')[list_position(string_split(k.format, ':'), 'GT')]"

COHORT_VCF_RELEASE_SQL = f"""
WITH {kept_cte(False).strip()}, {SAMPLE_LISTS_CTE.strip()}, usable AS (
  SELECT l.shard_id, l.list_key FROM lists l JOIN checked c USING (shard_id)
  WHERE c.matches OR (c.same_set AND len(list_distinct(string_split(l.list_key, {TAB}))) = len(string_split(l.list_key, {TAB})))
)
SELECT row_number() OVER (ORDER BY
         CASE WHEN regexp_matches(k.chrom, '^chr[0-9]+$') THEN CAST(k.chrom[4:] AS INTEGER)
              WHEN k.chrom = 'chrX' THEN 23 WHEN k.chrom = 'chrY' THEN 24 WHEN k.chrom = 'chrM' THEN 25 ELSE 1000 END,
         k.chrom, k.pos, k.ref, k.alt, k.shard_id, k.line_no, k.alt_idx) AS record_no,
  k.chrom, k.pos, k.ref, k.alt, k.CLNSIG, k.GENEINFO, k.MC,
  list_transform(string_split(c.list_key, {TAB}), lambda p: COALESCE(NULLIF({SPLIT_RECODE.format(gt=_GT)}, ''), './.')) AS gts
FROM kept k JOIN usable s ON s.shard_id = k.shard_id CROSS JOIN cohort_list c
"""
