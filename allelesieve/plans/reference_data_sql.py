"""Reference SQL (DuckDB dialect) for the rule-table and gene-list jobs in ``reference_data.py``."""

from __future__ import annotations

from allelesieve.functions.clinical import RULE_NAMES

TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

RULE_NAME_CASE = "CASE {} " + " ".join(f"WHEN '{text}' THEN '{name}'" for text, name in RULE_NAMES) + " END"

RULES_CTE = f"""
rule_rows AS (
  SELECT {TRIM.format('gene')} AS gene, {TRIM.format('variants_to_report')} AS rule, row_no FROM gene_rules
), rules AS (
  SELECT gene, arg_max(rule, row_no) AS rule, CAST(min(row_no) AS INTEGER) AS ordinal,
         {RULE_NAME_CASE.format('arg_max(rule, row_no)')} AS rule_name
  FROM rule_rows GROUP BY gene
)"""

GENE_RULE_LOAD_SQL = f"""
WITH {RULES_CTE}
SELECT gene, rule, ordinal, rule_name FROM rules
"""

GENE_LIST_LOAD_SQL = f"""
WITH entries AS (
  SELECT list_name, line_no, {TRIM.format('entry')} AS t FROM gene_lists
)
SELECT list_name, regexp_replace(t, ':$', '') AS gene, CAST(min(line_no) AS INTEGER) AS first_line
FROM entries WHERE t <> '' AND NOT starts_with(t, '#')
GROUP BY list_name, regexp_replace(t, ':$', '')
"""

GENE_PANEL_LIST_SQL = f"""
SELECT DISTINCT {TRIM.format('gene')} AS gene, {TRIM.format('gene')} || ':' AS entry FROM gene_rules
"""

RULE_KINDS_SQL = f"""
WITH {RULES_CTE}, per_text AS (
  SELECT rule, CAST(count(*) AS BIGINT) AS rows FROM rule_rows GROUP BY rule
), genes AS (
  SELECT rule, CAST(count(*) AS BIGINT) AS genes FROM rules GROUP BY rule
)
SELECT p.rule, COALESCE(g.genes, 0) AS genes, p.rows FROM per_text p LEFT JOIN genes g ON g.rule = p.rule
"""
