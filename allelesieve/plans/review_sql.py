"""Reference SQL (DuckDB dialect) for the jobs in ``review.py``, over the input tables as views."""

from __future__ import annotations

from allelesieve.plans.cohort_sql import ALLELE_PREVALENCE_SQL, as_long, info_text, printed_gt
from allelesieve.plans.screening_sql import FINDINGS_LONG_SQL, screen_cte


def cell_text(key: str) -> str:
    return f"string_split(cell, ':')[list_position(string_split(format, ':'), '{key}')]"


# Copies of a line have equal counts, so one of them is enough.
FINDING_REVIEW_SHEET_SQL = f"""
WITH {screen_cte(False).strip()}, counts AS (
  SELECT DISTINCT shard_id, line_no, alt_idx, carrier_count, called_samples FROM ({ALLELE_PREVALENCE_SQL})
)
SELECT f.shard_id, f.line_no, f.alt_idx, f.sample, f.gene, f.chrom, f.pos, f.ref, f.alt, f.status,
  {printed_gt('gt')} AS gt,
  TRY_CAST(string_split({cell_text('AD')}, ',')[1] AS BIGINT) AS ref_depth,
  TRY_CAST(string_split({cell_text('AD')}, ',')[f.alt_idx + 1] AS BIGINT) AS alt_depth,
  {as_long(cell_text('GQ'))} AS gq, COALESCE({cell_text('FT')}, '') AS ft, f.filter, f.CLNSIG,
  {info_text('a.info', 'CLNREVSTAT')} AS CLNREVSTAT, {info_text('a.info', 'CLNDN')} AS CLNDN,
  c.carrier_count, c.called_samples
FROM findings f JOIN annotation_records a ON a.variation_id = f.variation_id
JOIN counts c ON c.shard_id = f.shard_id AND c.line_no = f.line_no AND c.alt_idx = f.alt_idx
"""

# Compares every pair of variants.
COMPOUND_HET_PHASE_SQL = f"""
WITH {screen_cte(True).strip()}, variants AS (
  SELECT sample, gene, chrom, pos, ref, alt, shard_id, line_no, contains(gt, '|') AS phased,
         {as_long(cell_text('PS'))} AS ps, list_position(al, CAST(alt_idx AS VARCHAR)) AS place
  FROM labelled WHERE status = 'het'
  QUALIFY row_number() OVER (PARTITION BY sample, gene, chrom, pos, ref, alt ORDER BY shard_id, line_no, alt_idx) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sample, gene) AS i, count(*) OVER (PARTITION BY sample, gene) AS n FROM variants
), pairs AS (
  SELECT a.sample, a.gene, a.n, CASE
    WHEN a.shard_id = b.shard_id AND a.line_no = b.line_no THEN 'trans'
    WHEN a.phased AND b.phased AND a.chrom = b.chrom AND a.ps = b.ps
    THEN CASE WHEN a.place = b.place THEN 'cis' ELSE 'trans' END ELSE 'unknown' END AS phase
  FROM numbered a JOIN numbered b ON a.sample = b.sample AND a.gene = b.gene AND a.i < b.i
)
SELECT sample, gene, n AS variants, CASE WHEN bool_or(phase = 'trans') THEN 'trans'
  WHEN bool_and(phase = 'cis') THEN 'cis' ELSE 'unknown' END AS phase
FROM pairs GROUP BY sample, gene, n
"""

PANEL_VERSION_IMPACT_SQL = f"""
WITH versions AS (
  SELECT regexp_replace(gene, '^\\s+|\\s+$', '', 'g') AS gene, min(TRY_CAST(trim(sf_version) AS DOUBLE)) AS version
  FROM gene_rules GROUP BY 1
), held AS (
  SELECT DISTINCT f.sample, v.version FROM ({FINDINGS_LONG_SQL}) f JOIN versions v ON v.gene = f.gene
), totals AS (
  SELECT version, count(*) AS genes,
    (SELECT count(DISTINCT sample) FROM held h WHERE h.version = v.version) AS people,
    (SELECT count(DISTINCT sample) FROM held h WHERE h.version <= v.version) AS people_so_far,
    (SELECT count(DISTINCT sample) FROM held h WHERE h.version < v.version) AS people_before
  FROM versions v WHERE version IS NOT NULL GROUP BY version
)
SELECT version, genes, people, people_so_far - people_before AS new_people, people_so_far
FROM totals
"""
