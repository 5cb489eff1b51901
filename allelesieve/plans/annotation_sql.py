"""Reference SQL (DuckDB dialect) for the annotation jobs in ``annotation.py``.

Over the input tables registered as views under their own names; a second,
independent statement of each job's rules, used by the tests.
"""

from __future__ import annotations

from allelesieve.plans.cohort_sql import ALLELES_CTE, info_text

# Annotation contigs renamed to cohort names; unmapped names pass through.
RENAMED_CTE = """
renamed AS (
  SELECT a.variation_id, COALESCE(m.dst, a.chrom) AS chrom, a.pos, a.ref, a.alt, a.qual, a.filter, a.info
  FROM annotation_records a LEFT JOIN contig_aliases m ON m.src = a.chrom
)"""

# One annotation per exact site key, the lowest id winning.
KEYED_CTE = f"""
keyed AS (
  SELECT chrom, pos, ref, alt, min(variation_id) AS variation_id, CAST(count(*) - 1 AS BIGINT) AS dropped,
         arg_min(info, variation_id) AS info
  FROM renamed GROUP BY chrom, pos, ref, alt
), keyed_fields AS (
  SELECT chrom, pos, ref, alt, variation_id, dropped,
         {info_text('info', 'CLNSIG')} AS CLNSIG, {info_text('info', 'CLNSIGCONF')} AS CLNSIGCONF,
         {info_text('info', 'GENEINFO')} AS GENEINFO, {info_text('info', 'MC')} AS MC, {info_text('info', 'CLNREVSTAT')} AS CLNREVSTAT
  FROM keyed
)"""

ANNOTATED_CTE = f"""
{ALLELES_CTE.strip()}, {RENAMED_CTE.strip()}, {KEYED_CTE.strip()},
annotated AS (
  SELECT a.*, k.variation_id, k.CLNSIG, k.CLNSIGCONF, k.GENEINFO, k.MC, k.CLNREVSTAT
  FROM alleles a LEFT JOIN keyed_fields k ON k.chrom = a.chrom AND k.pos = a.pos AND k.ref = a.ref AND k.alt = a.alt
)"""


def gene_list_cte(name: str, list_name: str) -> str:
    """Distinct symbols of one gene list: trimmed, no blanks or comments, one trailing colon dropped."""
    return f"""
{name} AS (
  SELECT DISTINCT regexp_replace(t, ':$', '') AS gene FROM (
    SELECT regexp_replace(entry, '^\\s+|\\s+$', '', 'g') AS t FROM gene_lists WHERE list_name = '{list_name}'
  ) WHERE t <> '' AND NOT starts_with(t, '#')
)"""


PANEL_CTE = gene_list_cte("panel", "panel")
RECESSIVE_CTE = gene_list_cte("recessive", "recessive")


def symbols(geneinfo: str) -> str:
    return f"list_transform(string_split({geneinfo}, '|'), lambda g: split_part(g, ':', 1))"


def consequences(mc: str) -> str:
    return f"list_transform(string_split({mc}, ','), lambda m: split_part(m, '|', 1))"


TRUNCATING_IDS = "['SO:0001575', 'SO:0001574', 'SO:0001587', 'SO:0001589']"
TRUNCATING_LABELS = ("splice_donor_variant", "splice_acceptor_variant", "stop_gained", "frameshift_variant")
PLP = "['Pathogenic', 'Likely_pathogenic']"


def significant(clnsig: str, strict: bool) -> str:
    pattern = "'[,/|]'" if strict else "','"
    return f"COALESCE(list_has_any(regexp_split_to_array({clnsig}, {pattern}), {PLP}), false)"


def in_panel(geneinfo: str, strict: bool, panel: str = "panel") -> str:
    if strict:
        return f"COALESCE(list_has_any({symbols(geneinfo)}, (SELECT list(gene) FROM {panel})), false)"
    return f"EXISTS (SELECT 1 FROM {panel} WHERE contains({geneinfo}, {panel}.gene || ':'))"


def mentions_truncating(text: str) -> str:
    return "(" + " OR ".join(f"contains({text}, '{label}')" for label in TRUNCATING_LABELS) + ")"


ANNOTATION_CONTIG_RENAME_SQL = f"""
WITH {RENAMED_CTE}
SELECT variation_id, chrom, pos, ref, alt FROM renamed
"""

ANNOTATION_KEY_DEDUP_SQL = f"""
WITH {RENAMED_CTE}, {KEYED_CTE.strip()}
SELECT chrom, pos, ref, alt, variation_id, dropped FROM keyed
"""

ANNOTATE_ALLELES_SQL = f"""
WITH {ANNOTATED_CTE}
SELECT shard_id, line_no, alt_idx, chrom, pos, ref, alt, variation_id, CLNSIG, CLNSIGCONF, GENEINFO, MC FROM annotated
"""


def _trimmed(ref: str, alt: str) -> str:
    return (
        f"COALESCE(list_max(list_filter(range(0, least(length({ref}), length({alt}))), "
        f"lambda t: right({ref}, CAST(t AS INTEGER)) = right({alt}, CAST(t AS INTEGER)))), 0)"
    )


ANNOTATE_ALLELES_TRIMMED_SQL = f"""
WITH {ALLELES_CTE.strip()}, {RENAMED_CTE.strip()},
trimmed_ann AS (
  SELECT *, {_trimmed('ref', 'alt')} AS t FROM renamed
), ann_key AS (
  SELECT chrom, pos, left(ref, CAST(length(ref) - t AS INTEGER)) AS kref, left(alt, CAST(length(alt) - t AS INTEGER)) AS kalt,
         min(variation_id) AS variation_id, arg_min(info, variation_id) AS info
  FROM trimmed_ann GROUP BY ALL
), trimmed_alleles AS (
  SELECT *, {_trimmed('ref', 'alt')} AS t FROM alleles
)
SELECT a.shard_id, a.line_no, a.alt_idx, a.ref, a.alt, k.variation_id,
       {info_text('k.info', 'CLNSIG')} AS CLNSIG, {info_text('k.info', 'GENEINFO')} AS GENEINFO
FROM trimmed_alleles a LEFT JOIN ann_key k
  ON k.chrom = a.chrom AND k.pos = a.pos
 AND k.kref = left(a.ref, CAST(length(a.ref) - a.t AS INTEGER)) AND k.kalt = left(a.alt, CAST(length(a.alt) - a.t AS INTEGER))
"""

SIGNIFICANCE_FILTER_SQL = f"""
WITH {ANNOTATED_CTE}
SELECT shard_id, line_no, alt_idx, CLNSIG FROM annotated WHERE {significant('CLNSIG', False)}
"""

SIGNIFICANCE_FILTER_STRICT_SQL = f"""
WITH {ANNOTATED_CTE}
SELECT shard_id, line_no, alt_idx, CLNSIG FROM annotated WHERE {significant('CLNSIG', True)}
"""

PANEL_FILTER_SQL = f"""
WITH {ANNOTATED_CTE}, {PANEL_CTE.strip()}
SELECT shard_id, line_no, alt_idx, GENEINFO FROM annotated WHERE GENEINFO IS NOT NULL AND {in_panel('GENEINFO', False)}
"""

PANEL_FILTER_STRICT_SQL = f"""
WITH {ANNOTATED_CTE}, {PANEL_CTE.strip()}
SELECT shard_id, line_no, alt_idx, GENEINFO FROM annotated WHERE GENEINFO IS NOT NULL AND {in_panel('GENEINFO', True)}
"""

ANNOTATION_ARRAYS_SQL = f"""
WITH fields AS (
  SELECT variation_id, {info_text('info', 'GENEINFO')} AS GENEINFO, {info_text('info', 'MC')} AS MC FROM annotation_records
), arrays AS (
  SELECT variation_id,
         CASE WHEN GENEINFO IS NULL THEN []::VARCHAR[] ELSE {symbols('GENEINFO')} END AS symbols,
         CASE WHEN MC IS NULL THEN []::VARCHAR[] ELSE {consequences('MC')} END AS consequences
  FROM fields
)
SELECT variation_id, symbols, consequences, list_has_any(consequences, {TRUNCATING_IDS}) AS truncating FROM arrays
"""

REPORTABLE_CATALOG_SQL = f"""
WITH {RENAMED_CTE}, {PANEL_CTE.strip()}, {RECESSIVE_CTE.strip()}
SELECT variation_id, chrom, pos, ref, alt FROM renamed r
WHERE NOT contains(info, 'Conflicting')
  AND (contains(info, 'Pathogenic') OR contains(info, 'Likely_pathogenic'))
  AND EXISTS (SELECT 1 FROM panel WHERE contains(r.info, panel.gene || ':'))
  AND NOT contains(info, 'KREMEN1')
  AND (NOT EXISTS (SELECT 1 FROM recessive WHERE contains(r.info, recessive.gene || ':')) OR {mentions_truncating('info')})
  AND (NOT contains(info, 'HFE:') OR pos = 26092913)
"""

REPORTABLE_CATALOG_STRICT_SQL = f"""
WITH {RENAMED_CTE}, {PANEL_CTE.strip()}, {RECESSIVE_CTE.strip()},
fields AS (
  SELECT r.*, regexp_split_to_array(COALESCE({info_text('info', 'CLNSIG')}, ''), '[,/|]') AS sig,
         CASE WHEN {info_text('info', 'GENEINFO')} IS NULL THEN []::VARCHAR[]
              ELSE {symbols(info_text('info', 'GENEINFO'))} END AS syms,
         COALESCE(list_has_any({consequences(info_text('info', 'MC'))}, {TRUNCATING_IDS}), false) AS truncating
  FROM renamed r
)
SELECT variation_id, chrom, pos, ref, alt FROM fields
WHERE list_has_any(sig, {PLP})
  AND len(list_filter(sig, lambda e: starts_with(e, 'Conflicting'))) = 0
  AND list_has_any(syms, (SELECT list(gene) FROM panel))
  AND (NOT list_contains(syms, 'HFE') OR pos = 26092913)
  AND (NOT list_has_any(syms, (SELECT list(gene) FROM recessive)) OR truncating
       OR (list_contains(syms, 'HFE') AND pos = 26092913))
"""

ANNOTATION_KEY_CONFLICTS_SQL = f"""
WITH {RENAMED_CTE}, fields AS (
  SELECT chrom, pos, ref, alt, variation_id, {info_text('info', 'CLNSIG')} AS CLNSIG FROM renamed
)
SELECT * FROM (
  SELECT chrom, pos, ref, alt, CAST(count(*) AS BIGINT) AS annotations, min(variation_id) AS kept_variation_id,
         arg_min(CLNSIG, variation_id) AS kept_significance,
         CAST(count(DISTINCT COALESCE(CLNSIG, '')) AS BIGINT) AS significances,
         count(DISTINCT COALESCE(CLNSIG, '')) > 1 AS disagree
  FROM fields GROUP BY chrom, pos, ref, alt
) WHERE annotations > 1
"""
