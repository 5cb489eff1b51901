"""Reference SQL (DuckDB dialect) for the screening jobs in ``screening.py``.

Over the input tables registered as views under their own names. The
``kept`` step is the P/LP panel reduction of the variant export; rules,
verdicts and compound-het resolution follow each job's stated rules in the
compat reading, and in the strict one where the name says so.
"""

from __future__ import annotations

from allelesieve.plans.annotation_sql import (
    ANNOTATED_CTE,
    PANEL_CTE,
    TRUNCATING_IDS,
    consequences,
    in_panel,
    mentions_truncating,
    significant,
    symbols,
)
from allelesieve.plans.cohort_sql import SAMPLE_INDEX_CTE, TAB
from allelesieve.plans.reference_data_sql import RULES_CTE


def kept_cte(strict: bool, test: str | None = None) -> str:
    """P/LP alleles in panel genes (``kept``), in the compat or strict reading; ``test`` replaces the P/LP test."""
    return f"""
{ANNOTATED_CTE.strip()}, {PANEL_CTE.strip()},
kept AS (
  SELECT * FROM annotated
  WHERE {test or significant('CLNSIG', strict)} AND GENEINFO IS NOT NULL AND {in_panel('GENEINFO', strict)}
)"""


def ruled_cte(strict: bool) -> str:
    """``ruled``: kept alleles with the gene and rule that apply (unmatched dropped)."""
    if strict:
        lookup = f"""
lookup AS (
  SELECT s.GENEINFO, arg_min(r.gene, s.i) AS gene, arg_min(r.rule, s.i) AS rule, arg_min(r.rule_name, s.i) AS rule_name
  FROM (SELECT GENEINFO, unnest(syms) AS sym, generate_subscripts(syms, 1) AS i
        FROM (SELECT DISTINCT GENEINFO, {symbols('GENEINFO')} AS syms FROM kept)) s
  JOIN rules r ON r.gene = s.sym
  GROUP BY s.GENEINFO
)"""
    else:
        lookup = """
lookup AS (
  SELECT k.GENEINFO, arg_min(r.gene, r.ordinal) AS gene, arg_min(r.rule, r.ordinal) AS rule,
         arg_min(r.rule_name, r.ordinal) AS rule_name
  FROM (SELECT DISTINCT GENEINFO FROM kept) k JOIN rules r ON contains(lower(k.GENEINFO), lower(r.gene))
  GROUP BY k.GENEINFO
)"""
    return f"""{RULES_CTE.strip()}, {lookup.strip()},
ruled AS (
  SELECT k.*, l.gene, l.rule, l.rule_name FROM kept k JOIN lookup l ON l.GENEINFO = k.GENEINFO
)"""


def verdict(strict: bool) -> str:
    site = "chrom = 'chr6' AND pos = 26092913"
    if strict:
        biallelic = "WHEN rule_name = 'biallelic' AND n = 2 THEN 'hit' WHEN rule_name = 'biallelic' AND n = 1 THEN 'het'"
        truncating = f"COALESCE(list_has_any({consequences('MC')}, {TRUNCATING_IDS}), false)"
        single = f"WHEN rule_name = 'single_site' AND n = 2 AND {site} THEN 'hit'"
    else:
        biallelic = "WHEN rule_name = 'biallelic' AND n = 2 THEN 'hit'"
        truncating = f"COALESCE({mentions_truncating('MC')}, false)"
        single = f"WHEN rule_name = 'single_site' AND n >= 1 AND {site} THEN 'hit'"
    return f"""CASE
    WHEN rule_name IN ('any', 'xl_any') AND n >= 1 THEN 'hit'
    WHEN rule_name = 'xl_recessive' AND (n = 2 OR (n = 1 AND ploidy = 1)) THEN 'hit'
    WHEN rule_name = 'xl_recessive' AND n = 1 AND ploidy > 1 THEN 'het'
    {biallelic}
    WHEN rule_name = 'truncating' AND n >= 1 AND {truncating} THEN 'hit'
    {single}
  END"""


def screen_cte(strict: bool, test: str | None = None) -> str:
    """``classified`` (hit/het calls) and ``findings`` (after compound-het resolution)."""
    group = "gene" if strict else "GENEINFO"
    tag = "gene" if strict else "GENEINFO"
    return f"""
{kept_cte(strict, test).strip()}, {ruled_cte(strict).strip()}, {SAMPLE_INDEX_CTE.strip()},
cells AS (
  SELECT r.*, CAST(generate_subscripts(string_split(r.calls, {TAB}), 1) - 1 AS INTEGER) AS sample_idx,
         unnest(string_split(r.calls, {TAB})) AS cell
  FROM ruled r
), gts AS (
  SELECT c.*, s.sample, string_split(c.cell, ':')[list_position(string_split(c.format, ':'), 'GT')] AS gt
  FROM cells c JOIN sample_index s ON s.shard_id = c.shard_id AND s.sample_idx = c.sample_idx
), counted AS (
  SELECT *, CASE WHEN gt IS NULL OR gt = '' THEN NULL ELSE regexp_split_to_array(gt, '[/|]') END AS al FROM gts
), sized AS (
  SELECT *, COALESCE(len(list_filter(al, lambda x: x = CAST(alt_idx AS VARCHAR))), 0) AS n,
         COALESCE(len(al), 0) AS ploidy
  FROM counted
), classified AS (
  SELECT *, {verdict(strict)} AS status FROM sized
), labelled AS (
  SELECT *, {tag} || CASE WHEN status = 'het' THEN '_het' ELSE '' END AS tag, {group} AS grp
  FROM classified WHERE status IS NOT NULL
), findings AS (
  SELECT * EXCLUDE (het_partners) FROM (
    SELECT *, count(*) FILTER (WHERE status = 'het') OVER (PARTITION BY sample, grp) AS het_partners FROM labelled
  ) WHERE status = 'hit' OR het_partners >= 2
), by_sample AS (
  SELECT sample, list(tag ORDER BY chrom, pos, alt, ref, tag, shard_id, line_no, alt_idx) AS tags
  FROM findings GROUP BY sample
)"""


ATTACH_GENE_RULES_SQL = f"""
WITH {kept_cte(False).strip()}, {ruled_cte(False).strip()}
SELECT shard_id, line_no, alt_idx, GENEINFO, gene, rule FROM ruled
"""

ATTACH_GENE_RULES_STRICT_SQL = f"""
WITH {kept_cte(False).strip()}, {ruled_cte(True).strip()}
SELECT shard_id, line_no, alt_idx, GENEINFO, gene, rule FROM ruled
"""

CLASSIFY_CALLS_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT shard_id, line_no, alt_idx, sample, gene, status FROM labelled
"""

COMPOUND_HET_RESOLUTION_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT shard_id, line_no, alt_idx, sample, tag, status FROM findings
"""

FINDINGS_LONG_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT shard_id, line_no, alt_idx, sample, gene, chrom, pos, ref, alt, status FROM findings
"""

COHORT_SCREEN_FINDINGS_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT sample, tags FROM by_sample
"""

COHORT_SCREEN_FINDINGS_STRICT_SQL = f"""
WITH {screen_cte(True).strip()}
SELECT sample, tags FROM by_sample
"""

CARRIER_COUNT_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT CAST(count(DISTINCT sample) AS BIGINT) AS carrier_count FROM findings
"""

CARRIER_COUNT_STRICT_SQL = f"""
WITH {screen_cte(True).strip()}
SELECT CAST(count(DISTINCT sample) AS BIGINT) AS carrier_count FROM findings
"""

CARRIER_REPORT_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT 1 AS line_no, 'carrier_count' || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM by_sample
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY sample) AS INTEGER) AS line_no,
       sample || chr(9) || array_to_string(tags, chr(9)) AS line
FROM by_sample
"""

GENE_CARRIER_COUNTS_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT gene, CAST(count(DISTINCT sample) AS BIGINT) AS carriers, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(*) FILTER (WHERE status = 'het') AS BIGINT) AS het_findings
FROM findings GROUP BY gene
"""

FINDINGS_WITH_DISEASE_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT f.shard_id, f.line_no, f.alt_idx, f.sample, f.gene, g.row_no, g.disease, g.phenotype_category, g.inheritance
FROM findings f LEFT JOIN gene_rules g ON regexp_replace(g.gene, '^\\s+|\\s+$', '', 'g') = f.gene
"""

SAMPLE_FINDING_COUNTS_SQL = f"""
WITH {screen_cte(False).strip()}
SELECT sample, CAST(count(*) AS BIGINT) AS findings, CAST(count(DISTINCT gene) AS BIGINT) AS genes,
       CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits
FROM findings GROUP BY sample
"""

PATHOGENIC_PREVALENCE_SQL = f"""
WITH {kept_cte(False).strip()},
counted AS (
  SELECT k.*, list_transform(string_split(calls, {TAB}),
    lambda c: CASE WHEN COALESCE(string_split(c, ':')[list_position(string_split(format, ':'), 'GT')], '') = '' THEN NULL
                   ELSE regexp_split_to_array(string_split(c, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') END) AS gts
  FROM kept k
)
SELECT c.shard_id, c.line_no, c.alt_idx, c.chrom, c.pos, c.ref, c.alt,
  CAST(len(list_filter(gts, lambda g: list_contains(g, CAST(alt_idx AS VARCHAR)))) AS BIGINT) AS carrier_count,
  CAST(len(string_split(s.sample_line, {TAB})) - 9 AS BIGINT) AS total_samples,
  CAST(len(list_filter(gts, lambda g: len(list_filter(g, lambda x: x <> '.' AND x <> '')) > 0)) AS BIGINT) AS called_samples,
  CAST(COALESCE(list_sum(list_transform(gts, lambda g: len(list_filter(g, lambda x: x = CAST(alt_idx AS VARCHAR))))), 0) AS BIGINT) AS allele_count
FROM counted c LEFT JOIN cohort_shards s ON s.shard_id = c.shard_id
"""

GENEINFO_TAG_LIST_SQL = f"""
WITH {kept_cte(False).strip()}
SELECT CAST(row_number() OVER (ORDER BY geneinfo) AS INTEGER) AS ordinal, geneinfo
FROM (SELECT DISTINCT GENEINFO AS geneinfo FROM kept WHERE GENEINFO IS NOT NULL AND GENEINFO <> '')
"""

CONTIG_RANK = """CASE WHEN regexp_matches(regexp_replace(chrom, '^chr', ''), '^[0-9]+$')
                 THEN CAST(regexp_replace(chrom, '^chr', '') AS INTEGER)
                 WHEN regexp_replace(chrom, '^chr', '') = 'X' THEN 23
                 WHEN regexp_replace(chrom, '^chr', '') = 'Y' THEN 24
                 WHEN regexp_replace(chrom, '^chr', '') IN ('M', 'MT') THEN 25 ELSE 1000 END"""

GENOMIC_SORT_SQL = f"""
WITH {kept_cte(False).strip()}
SELECT row_number() OVER (ORDER BY {CONTIG_RANK}, chrom, pos, ref, alt, shard_id, line_no, alt_idx) AS rank,
       shard_id, line_no, alt_idx, chrom, pos
FROM kept
"""
