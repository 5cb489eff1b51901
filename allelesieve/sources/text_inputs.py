"""Readers for the text inputs of a screen: gene models, interval lists, rules, lists.

Each reader returns the same columns as the corresponding input table, so
every job runs unchanged on either. Lines are split with Spark SQL; Spark
decompresses ``.gz`` files itself.

- GTF: nine tab-separated columns; ``#`` lines skipped. The attribute column
  holds quotes, so lines are split by hand, not with the CSV reader.
- Interval lists (1-based closed, ``@`` header lines) and BED (0-based
  half-open) both become 1-based closed rows tagged with the file stem.
- The rule table, gene lists and contig map are small files whose order
  matters (a gene's last rule row wins), so each file is read whole and its
  lines numbered in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_COLUMNS = ("gene", "gene_mim", "disease", "disorder_mim", "phenotype_category", "inheritance", "sf_version",
                "variants_to_report")


def _fields(line: Column, n: int) -> list[Column]:
    parts = F.split(line, "\t", n)
    return [F.get(parts, i) for i in range(n)]


def file_stem(path: Column) -> Column:
    """File name without folder and without its last one or two suffixes."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"(?i)(\.[a-z_]+)?(\.gz)?$", "")


def read_gtf(spark: SparkSession, path: str) -> DataFrame:
    """GTF rows (plain or gzip) in the ``gene_features`` layout."""
    lines = spark.read.text(path).where(~F.col("value").startswith("#") & (F.trim("value") != ""))
    f = _fields(F.col("value"), 9)
    return lines.select(
        f[0].alias("seqname"), f[1].alias("source"), f[2].alias("feature"),
        f[3].try_cast("bigint").alias("start"), f[4].try_cast("bigint").alias("end"),
        f[5].alias("score"), f[6].alias("strand"), f[7].alias("frame"), f[8].alias("attributes"),
    )


def read_intervals(spark: SparkSession, path: str, fmt: str = "interval_list") -> DataFrame:
    """Interval-list or BED files in the ``shard_intervals`` layout (1-based closed).

    ``shard_id`` is the file stem. BED starts are shifted by one; a BED row
    without strand or name gets ``+`` and ``''``.
    """
    if fmt not in ("interval_list", "bed"):
        raise ValueError(f"fmt must be 'interval_list' or 'bed', got {fmt!r}")
    skip = "@" if fmt == "interval_list" else "#"
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_path"))
    lines = lines.where(~F.col("value").startswith(skip) & ~F.col("value").startswith("track") & (F.trim("value") != ""))
    parts = F.split(F.col("value"), "\t")
    start = F.get(parts, 1).try_cast("bigint")
    if fmt == "interval_list":
        strand, name = F.get(parts, 3), F.get(parts, 4)
    else:
        start = start + 1
        strand, name = F.coalesce(F.get(parts, 5), F.lit("+")), F.coalesce(F.get(parts, 3), F.lit(""))
    return lines.select(
        file_stem(F.col("_path")).alias("shard_id"), F.get(parts, 0).alias("chrom"), start.alias("start"),
        F.get(parts, 2).try_cast("bigint").alias("end"), strand.alias("strand"), name.alias("name"),
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line`` of small text files, numbered from 1 in file order.

    Each file is read whole (``wholetext``), which keeps its order; meant for
    rule tables and gene lists, not for data files. CR line ends are kept on
    the line for the callers to trim.
    """
    files = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("path"))
    lines = files.select("path", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("_i", "line"))
    return lines.select("path", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def read_rule_table(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated rule table (header line, CRLF ends) in the ``gene_rules`` layout.

    ``row_no`` counts data rows from 1 in file order. Cells are kept as
    written, carriage returns included; the rule jobs trim them.
    """
    lines = numbered_lines(spark, path).where(F.col("line_no") > 1)
    f = _fields(F.col("line"), len(RULE_COLUMNS))
    return lines.where(F.regexp_replace("line", "[\r\t ]", "") != "").select(
        (F.col("line_no") - 1).cast("int").alias("row_no"), *[c.alias(n) for c, n in zip(f, RULE_COLUMNS)]
    )


def read_gene_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A gene-list file (one ``SYMBOL:`` per line) in the ``gene_lists`` layout, lines as written."""
    lines = numbered_lines(spark, path)
    return lines.select(F.lit(list_name).alias("list_name"), "line_no", F.regexp_replace("line", "\r$", "").alias("entry"))


def read_contig_map(spark: SparkSession, path: str) -> DataFrame:
    """The two-column contig alias file in the ``contig_aliases`` layout."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    parts = F.split(F.regexp_replace("value", "\r$", ""), "\t")
    return lines.select(F.get(parts, 0).alias("src"), F.get(parts, 1).alias("dst"))
