"""Jobs on the small reference inputs: the gene rule table and the gene lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.operators import rules as RU
from allelesieve.runtime import fresh_dir
from allelesieve.sources.sinks import write_ordered_lines
from allelesieve.sources.tables import CohortTables


def gene_rule_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule per gene with its file-order ordinal and short rule name."""
    return RU.load_rules(CohortTables(spark, tables_dir).gene_rules)


def gene_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel and recessive list symbols with the first line giving each."""
    return RU.load_gene_lists(CohortTables(spark, tables_dir).gene_lists)


def gene_panel_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rule-table genes, sorted by byte order, as ``SYMBOL:`` entries.

    Also written as the panel file, one entry per line, to ``out_dir/panel_genes.txt``.
    """
    panel = RU.gene_panel_list(CohortTables(spark, tables_dir).gene_rules)
    out = (out_dir or fresh_dir(spark, "panel-genes")).rstrip("/")
    write_ordered_lines(panel.select("gene", F.col("entry").alias("line")), f"{out}/panel_genes.txt", ["gene"])
    return panel.orderBy("gene")


def rule_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rule texts with their gene and row counts."""
    return RU.rule_kinds(CohortTables(spark, tables_dir).gene_rules)
