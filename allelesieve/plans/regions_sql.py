"""Reference SQL (DuckDB dialect) for the region jobs in ``regions.py``.

Gene rows of the gene model, panel selection, flanking by 1,000,000 bases,
merging, and overlap with the shard interval lists; over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from allelesieve.plans.annotation_sql import PANEL_CTE


def gtf_attribute(key: str) -> str:
    pattern = f'(?:^|;)\\s*{key} "([^"]*)"'
    return f"CASE WHEN regexp_matches(attributes, '{pattern}') THEN regexp_extract(attributes, '{pattern}', 1) END"


GENES_CTE = f"""
genes AS (
  SELECT seqname AS chrom, start, "end", strand, {gtf_attribute('gene_id')} AS gene_id, {gtf_attribute('gene_name')} AS gene_name
  FROM gene_features WHERE feature = 'gene'
), {PANEL_CTE.strip()},
selected AS (
  SELECT chrom, start, "end", gene_name FROM genes WHERE gene_name IN (SELECT gene FROM panel)
), flanked AS (
  SELECT chrom, greatest(start - 1 - 1000000, 0) AS start0, "end" + 1000000 AS "end", gene_name AS name FROM selected
), marked AS (
  SELECT *, max("end") OVER (PARTITION BY chrom ORDER BY start0, "end", name
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM flanked
), grouped AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start0 > reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY chrom ORDER BY start0, "end", name ROWS UNBOUNDED PRECEDING) AS grp
  FROM marked
), merged AS (
  SELECT chrom, min(start0) AS start0, max("end") AS "end", array_to_string(list_sort(list_distinct(list(name))), ',') AS names
  FROM grouped GROUP BY chrom, grp
), shard_ranges AS (
  SELECT shard_id, chrom, start - 1 AS start0, "end", strand, name FROM shard_intervals
), overlapping AS (
  SELECT s.shard_id, s.chrom, s.start0, s."end" FROM shard_ranges s
  WHERE EXISTS (SELECT 1 FROM merged m WHERE m.chrom = s.chrom AND m.start0 < s."end" AND s.start0 < m."end")
), manifest AS (
  SELECT c.shard_id, k.kind, CASE WHEN k.kind = 'data' THEN c.path ELSE c.path || '.tbi' END AS path
  FROM cohort_shards c CROSS JOIN (VALUES ('data'), ('index')) AS k(kind)
  WHERE c.shard_id IN (SELECT shard_id FROM overlapping)
)"""

GTF_GENE_PARSE_SQL = f"""
WITH {GENES_CTE}
SELECT chrom, start, "end", strand, gene_id, gene_name FROM genes
"""

PANEL_GENE_SELECT_SQL = f"""
WITH {GENES_CTE}
SELECT chrom, start, "end", gene_name FROM selected
"""

GENE_FLANK_SQL = f"""
WITH {GENES_CTE}
SELECT chrom, start0, "end", name FROM flanked
"""

MERGE_INTERVALS_SQL = f"""
WITH {GENES_CTE}
SELECT chrom, start0, "end", names FROM merged
"""

SHARD_INTERVAL_READ_SQL = f"""
WITH {GENES_CTE}
SELECT shard_id, chrom, start0, "end", strand, name FROM shard_ranges
"""

OVERLAPPING_SHARD_INTERVALS_SQL = f"""
WITH {GENES_CTE}
SELECT shard_id, chrom, start0, "end" FROM overlapping
"""

TARGET_SHARD_MANIFEST_SQL = f"""
WITH {GENES_CTE}
SELECT shard_id, kind, path FROM manifest
"""

INTERVAL_LIST_EXPORT_SQL = f"""
WITH {GENES_CTE}
SELECT chrom, start0 + 1 AS start, "end", '+' AS strand, names AS name FROM merged
"""

SHARD_SELECTION_SUMMARY_SQL = f"""
WITH {GENES_CTE}, done AS (
  SELECT shard_id FROM export_log
  WHERE status = 'committed' AND output IN ('variants', 'samples')
  GROUP BY shard_id HAVING count(DISTINCT output) = 2
), marked_shards AS (
  SELECT c.shard_id, c.shard_id IN (SELECT shard_id FROM manifest) AS sel,
         c.shard_id IN (SELECT shard_id FROM done) AS is_done
  FROM (SELECT DISTINCT shard_id FROM cohort_shards) c
)
SELECT CAST(count(*) AS BIGINT) AS shards, CAST(count(*) FILTER (WHERE sel) AS BIGINT) AS selected,
       CAST(count(*) FILTER (WHERE NOT sel) AS BIGINT) AS excluded,
       CAST(count(*) FILTER (WHERE sel AND is_done) AS BIGINT) AS done,
       CAST(count(*) FILTER (WHERE sel) - count(*) FILTER (WHERE sel AND is_done) AS BIGINT) AS todo
FROM marked_shards
"""

PANEL_REGION_COVERAGE_SQL = f"""
WITH {GENES_CTE}, pairs AS (
  SELECT m.chrom, m.start0 AS rs, m."end" AS re, s.shard_id,
         greatest(s.start0, m.start0) AS cs, least(s."end", m."end") AS ce
  FROM merged m JOIN shard_ranges s ON s.chrom = m.chrom AND m.start0 < s."end" AND s.start0 < m."end"
), covered_bases AS (
  SELECT chrom, rs, re, count(*) AS n FROM (
    SELECT DISTINCT p.chrom, p.rs, p.re, b.base
    FROM pairs p, range(p.cs, p.ce) AS b(base)
  ) GROUP BY chrom, rs, re
), shard_counts AS (
  SELECT chrom, rs, re, count(DISTINCT shard_id) AS shards FROM pairs GROUP BY chrom, rs, re
)
SELECT m.chrom, m.start0, m."end", m.names,
       CAST(COALESCE(s.shards, 0) AS BIGINT) AS shards,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS covered_bases,
       CAST(m."end" - m.start0 - COALESCE(c.n, 0) AS BIGINT) AS uncovered_bases
FROM merged m
LEFT JOIN shard_counts s ON s.chrom = m.chrom AND s.rs = m.start0 AND s.re = m."end"
LEFT JOIN covered_bases c ON c.chrom = m.chrom AND c.rs = m.start0 AND c.re = m."end"
"""
