"""Scan pruning for the cohort: position ranges that hold every site of interest.

The allele join keeps only lines at reportable annotation sites, but a join
cannot be pushed into the Parquet scan, so every line's genotype text would
be read. This module turns the (small) set of sites into a bounded number
of ``(chrom, first pos, last pos)`` ranges and states them as a literal
predicate. Spark pushes it to the Parquet reader, which skips row groups
whose position statistics miss every range (cohort files are written in
position order within a shard). The ranges cover every site, so the
predicate only removes lines the join would drop anyway.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most ranges stated in one predicate; sites are grouped with growing gaps
# until they fit.
MAX_RANGES = 256
FIRST_GAP = 100_000
LONGEST_CONTIG = 1 << 36


def site_ranges(sites: DataFrame, gap: int = FIRST_GAP) -> DataFrame:
    """``chrom, lo, hi``: positions grouped into ranges where neighbours lie within ``gap``."""
    points = sites.select("chrom", "pos").where(F.col("chrom").isNotNull() & F.col("pos").isNotNull()).distinct()
    order = Window.partitionBy("chrom").orderBy("pos")
    starts = points.withColumn(
        "_new", F.when(F.col("pos") - F.lag("pos").over(order) <= gap, F.lit(0)).otherwise(F.lit(1))
    )
    grouped = starts.withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("chrom", "_grp").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi")).drop("_grp")


def bounded_site_ranges(sites: DataFrame, max_ranges: int = MAX_RANGES) -> list[tuple[str, int, int]] | None:
    """At most ``max_ranges`` ranges that cover every site, or None if the sites lie on more contigs than that.

    The gap grows until the ranges fit; only that bounded list reaches the
    driver.
    """
    gap = FIRST_GAP
    while gap <= LONGEST_CONTIG:
        head = site_ranges(sites, gap).limit(max_ranges + 1).collect()
        if len(head) <= max_ranges:
            return [(r["chrom"], r["lo"], r["hi"]) for r in head]
        gap *= 16
    return None


def range_predicate(ranges: list[tuple[str, int, int]] | None, chrom: str = "chrom", pos: str = "pos") -> Column:
    """A literal predicate true for positions inside any range; without ranges to go by (None), always true."""
    if ranges is None:
        return F.lit(True)
    tests = [(F.col(chrom) == c) & F.col(pos).between(lo, hi) for c, lo, hi in ranges]
    return reduce(lambda a, b: a | b, tests, F.lit(False))
