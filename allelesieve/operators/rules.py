"""Gene rule table and gene lists, and attaching a rule to each allele.

Both inputs are small files read in file order. Their row numbers carry
that order, so every "first" or "last" here is an aggregate over row
numbers rather than a dependence on scan order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.clinical import COMPAT, check_mode, gene_symbols, list_symbol, rule_name, strip_text
from allelesieve.runtime import bounded_broadcast


def load_rules(gene_rules: DataFrame, any_case: bool = False) -> DataFrame:
    """One rule per gene: ``gene, rule, ordinal, rule_name``.

    The gene is trimmed. Its rule text comes from its last row and is trimmed of
    white space and carriage returns; ``ordinal`` is its first row number. With
    ``any_case`` spellings that differ in case are one gene, named as in its first row.
    """
    rows = gene_rules.select(
        strip_text("gene").alias("gene"), strip_text("variants_to_report").alias("rule"), F.col("row_no").cast("int")
    )
    per_gene = rows.groupBy((F.lower("gene") if any_case else F.col("gene")).alias("_key")).agg(
        F.min_by("gene", "row_no").alias("gene"), F.max_by("rule", "row_no").alias("rule"), F.min("row_no").alias("ordinal"))
    return per_gene.select("gene", "rule", F.col("ordinal").cast("int"), rule_name("rule").alias("rule_name"))


def load_gene_lists(gene_lists: DataFrame) -> DataFrame:
    """``list_name, gene, first_line`` for each distinct symbol of each list."""
    symbols = gene_lists.select("list_name", list_symbol("entry").alias("gene"), "line_no").where(F.col("gene").isNotNull())
    return symbols.groupBy("list_name", "gene").agg(F.min("line_no").cast("int").alias("first_line"))


def gene_list(gene_lists: DataFrame, name: str) -> DataFrame:
    """The symbols of one list as a one-column ``gene`` frame."""
    return load_gene_lists(gene_lists).where(F.col("list_name") == name).select("gene")


def gene_panel_list(gene_rules: DataFrame) -> DataFrame:
    """Distinct rule-table genes as panel entries ``SYMBOL:`` (sort at the sink)."""
    genes = gene_rules.select(strip_text("gene").alias("gene")).distinct()
    return genes.select("gene", F.concat("gene", F.lit(":")).alias("entry"))


def rule_kinds(gene_rules: DataFrame) -> DataFrame:
    """Distinct rule texts with the genes whose final rule it is and the rows using it."""
    rows = gene_rules.select(strip_text("variants_to_report").alias("rule")).groupBy("rule").agg(F.count("*").alias("rows"))
    genes = load_rules(gene_rules).groupBy("rule").agg(F.count("*").alias("genes"))
    return rows.join(genes, "rule", "left").select("rule", F.coalesce("genes", F.lit(0)).alias("genes"), "rows")


def _geneinfo_rules_compat(geneinfos: DataFrame, rules: DataFrame) -> DataFrame:
    """First rule gene (by ordinal) whose lower-cased name is inside lower-cased GENEINFO.

    Runs on distinct GENEINFO strings only, against the broadcast rule
    table, so the nested-loop match is (distinct strings x rule genes).
    """
    lookup = bounded_broadcast(rules.select(F.lower("gene").alias("_lgene"), "gene", "rule", "rule_name", "ordinal"))
    pairs = geneinfos.join(lookup, F.lower(F.col("GENEINFO")).contains(F.col("_lgene")), "inner")
    return pairs.groupBy("GENEINFO").agg(F.min_by(F.struct("gene", "rule", "rule_name"), "ordinal").alias("_r"))


def _geneinfo_rules_strict(geneinfos: DataFrame, rules: DataFrame) -> DataFrame:
    """First GENEINFO symbol, in GENEINFO order, that has a rule (exact match)."""
    symbols = geneinfos.select("GENEINFO", F.posexplode(gene_symbols("GENEINFO")).alias("_at", "gene"))
    lookup = bounded_broadcast(rules.select("gene", "rule", "rule_name"))
    matched = symbols.join(lookup, "gene")
    return matched.groupBy("GENEINFO").agg(F.min_by(F.struct("gene", "rule", "rule_name"), "_at").alias("_r"))


def rule_lookup(geneinfos: DataFrame, rules: DataFrame, mode: str = COMPAT) -> DataFrame:
    """``GENEINFO, gene, rule, rule_name`` for each distinct GENEINFO string that has a rule.

    compat: the first rule gene (by ordinal) that is a case-insensitive
    substring of GENEINFO. strict: the first GENEINFO symbol with a rule.
    """
    distinct = geneinfos.select("GENEINFO").where(F.col("GENEINFO").isNotNull()).distinct()
    if check_mode(mode) == COMPAT:
        matched = _geneinfo_rules_compat(distinct, rules)
    else:
        matched = _geneinfo_rules_strict(distinct, rules)
    return matched.select(
        "GENEINFO", F.col("_r.gene").alias("gene"), F.col("_r.rule").alias("rule"), F.col("_r.rule_name").alias("rule_name")
    )


def attach_rules_with(alleles: DataFrame, lookup: DataFrame, on_unmatched: str = "drop") -> DataFrame:
    """Join alleles to a ``rule_lookup`` frame; unmatched alleles are dropped or fail the job."""
    lookup = bounded_broadcast(lookup)
    if on_unmatched == "error":
        joined = alleles.join(lookup, "GENEINFO", "left")
        return joined.withColumn(
            "gene",
            F.when(F.col("gene").isNull(), F.raise_error(F.concat(F.lit("no gene rule for GENEINFO "), F.coalesce("GENEINFO", F.lit("null"))))).otherwise(F.col("gene")),
        )
    return alleles.join(lookup, "GENEINFO", "inner")


def attach_rules(alleles: DataFrame, rules: DataFrame, mode: str = COMPAT, on_unmatched: str = "drop") -> DataFrame:
    """Give each allele its gene and rule from its GENEINFO.

    compat: the first rule gene (by ordinal) that is a case-insensitive
    substring of GENEINFO. strict: the first GENEINFO symbol with a rule.
    Alleles without a match are dropped; ``on_unmatched='error'`` fails the
    job instead. The match is computed once per distinct GENEINFO and
    joined back, broadcast when small.
    """
    return attach_rules_with(alleles, rule_lookup(alleles, rules, mode), on_unmatched)
