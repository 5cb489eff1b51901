"""Reference SQL (DuckDB dialect) for ``disruptive.py``."""

from allelesieve.plans.annotation_sql import ANNOTATED_CTE, PANEL_CTE
from allelesieve.plans.cohort_sql import ALLELE_PREVALENCE_SQL
from allelesieve.plans.regions_sql import gtf_attribute

UNLISTED_DISRUPTIVE_VARIANTS_SQL = f"""
WITH {ANNOTATED_CTE.strip()}, {PANEL_CTE.strip()},
exons AS (
  SELECT seqname, start, "end", {gtf_attribute('gene_name')} AS gene, {gtf_attribute('transcript_id')} AS transcript
  FROM gene_features WHERE feature = 'exon' AND gene IN (SELECT gene FROM panel)
), sites AS (
  SELECT DISTINCT chrom, pos, ref, alt, length(ref) <> length(alt) AND ref[1] = alt[1] AS anchored,
    pos + anchored::INT AS first_base, pos + length(ref) - 1 AS last_base
  FROM annotated WHERE alt <> '*' AND variation_id IS NULL
), effects AS (
  SELECT chrom, pos, ref, alt, gene, 'frameshift' AS effect FROM sites JOIN exons e ON seqname = chrom
    AND least(first_base, last_base) >= start AND greatest(first_base, last_base) <= "end"
  WHERE (length(alt) - length(ref)) % 3 <> 0
  UNION
  SELECT chrom, pos, ref, alt, gene, 'splice' FROM sites JOIN exons e ON seqname = chrom AND first_base <= last_base AND (
    (first_base <= start - 1 AND last_base >= start - 2 AND EXISTS (FROM exons o WHERE o.seqname = e.seqname AND o.transcript = e.transcript AND o.start < e.start))
    OR (first_base <= "end" + 2 AND last_base >= "end" + 1 AND EXISTS (FROM exons o WHERE o.seqname = e.seqname AND o.transcript = e.transcript AND o."end" > e."end")))
), counts AS ({ALLELE_PREVALENCE_SQL})
SELECT shard_id, line_no, alt_idx, chrom, pos, ref, alt, gene, effect, carrier_count, called_samples
FROM counts JOIN effects USING (chrom, pos, ref, alt)
"""
