"""Genomic ordering for outputs: by contig, then position.

Contigs sort in natural order (chr1..chr22 numerically, then X, Y, M) unless
a contig order is given, such as the order of a header's ``##contig`` lines.
Ordering is applied only where an output needs it (a sink or a ranking).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.vcf_fields import contig_rank
from allelesieve.runtime import bounded_broadcast

UNLISTED_RANK = 1_000_000


def contig_order_frame(df: DataFrame, contigs: Sequence[str] | DataFrame) -> DataFrame:
    """``chrom, _contig_rank`` from a list of names or a frame with ``chrom, rank``."""
    if isinstance(contigs, DataFrame):
        return contigs.select("chrom", F.col("rank").cast("int").alias("_contig_rank"))
    rows = [(name, i) for i, name in enumerate(contigs)]
    return df.sparkSession.createDataFrame(rows, "chrom string, _contig_rank int")


def with_contig_rank(df: DataFrame, contigs: Sequence[str] | DataFrame | None = None, chrom: str = "chrom") -> DataFrame:
    """Add ``_contig_rank``: natural order, or the position in ``contigs`` (unlisted contigs last)."""
    if contigs is None:
        return df.withColumn("_contig_rank", contig_rank(chrom))
    order = bounded_broadcast(contig_order_frame(df, contigs).withColumnRenamed("chrom", "_order_chrom"))
    joined = df.join(order, F.col(chrom) == F.col("_order_chrom"), "left").drop("_order_chrom")
    return joined.withColumn("_contig_rank", F.coalesce("_contig_rank", F.lit(UNLISTED_RANK)))


def sort_genomic(
    df: DataFrame, contigs: Sequence[str] | DataFrame | None = None, tie_break: Sequence[str | Column] = ()
) -> DataFrame:
    """``df`` ordered by contig rank, contig name, ``pos`` and then ``tie_break`` columns.

    A global sort: Spark range-partitions on the keys, so no single task
    sorts everything.
    """
    ranked = with_contig_rank(df, contigs)
    return ranked.orderBy("_contig_rank", "chrom", "pos", *tie_break).drop("_contig_rank")
