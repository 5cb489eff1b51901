"""Genomic interval operators: gene spans, flanks, merging and overlap.

Intervals are held 0-based half-open (``start0``, ``end``); readers and
writers convert from and to 1-based closed coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allelesieve.runtime import bounded_broadcast

DEFAULT_FLANK = 1_000_000
# Bin width for the binned overlap join used when targets are too many to
# broadcast.
OVERLAP_BIN = 1_000_000


def gtf_attribute(attributes: str, key: str) -> F.Column:
    """First quoted value of a GTF attribute; null when the key is absent."""
    pattern = f'(?:^|;)\\s*{key} "([^"]*)"'
    return F.get(F.regexp_extract_all(F.col(attributes), F.lit(pattern), F.lit(1)), 0)


def parse_gtf_genes(features: DataFrame) -> DataFrame:
    """``chrom, start, end, strand, gene_id, gene_name`` of each ``gene`` row (1-based closed)."""
    return features.where(F.col("feature") == "gene").select(
        F.col("seqname").alias("chrom"),
        "start",
        "end",
        "strand",
        gtf_attribute("attributes", "gene_id").alias("gene_id"),
        gtf_attribute("attributes", "gene_name").alias("gene_name"),
    )


def select_genes(genes: DataFrame, panel: DataFrame) -> DataFrame:
    """Gene rows whose name is exactly a panel symbol (case-sensitive), any contig."""
    names = bounded_broadcast(panel.select(F.col("gene").alias("gene_name")).distinct())
    return genes.join(names, "gene_name", "left_semi")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail the job when ``df`` is empty (one small action)."""
    if df.isEmpty():
        raise ValueError(f"empty {what}")
    return df


def flank(genes: DataFrame, bp: int = DEFAULT_FLANK) -> DataFrame:
    """0-based half-open targets ``[max(0, start-1-bp), end+bp)``; the end is not clamped."""
    return genes.select(
        "chrom",
        F.greatest(F.col("start") - 1 - bp, F.lit(0)).cast("bigint").alias("start0"),
        (F.col("end") + bp).cast("bigint").alias("end"),
        F.col("gene_name").alias("name"),
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or touching intervals per contig, transitively.

    ``chrom, start0, end, names`` with names distinct, sorted and
    comma-joined. A running maximum of earlier ends handles nesting; an
    interval starting after it opens a new group.
    """
    order = Window.partitionBy("chrom").orderBy("start0", "end", "name")
    running = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = intervals.withColumn("_reach", F.max("end").over(running)).withColumn(
        "_opens", F.when(F.col("_reach").isNull() | (F.col("start0") > F.col("_reach")), 1).otherwise(0)
    )
    grouped = marked.withColumn("_group", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("chrom", "_group").agg(
        F.min("start0").alias("start0"),
        F.max("end").alias("end"),
        F.array_join(F.array_sort(F.collect_set("name")), ",").alias("names"),
    ).drop("_group")


def read_interval_rows(rows: DataFrame) -> DataFrame:
    """Interval-list rows (1-based closed) as 0-based half-open ranges."""
    return rows.select("shard_id", "chrom", (F.col("start") - 1).alias("start0"), "end", "strand", "name")


def _binned(df: DataFrame, bin_size: int) -> DataFrame:
    first = F.floor(F.col("start0") / bin_size)
    last = F.floor((F.greatest(F.col("end"), F.col("start0") + 1) - 1) / bin_size)
    return df.withColumn("_bin", F.explode(F.sequence(first, F.greatest(first, last))))


def overlapping(left: DataFrame, targets: DataFrame, bin_size: int = OVERLAP_BIN) -> DataFrame:
    """Whole ``left`` intervals sharing at least one base with some target."""
    numbered = left.withColumn("_interval", F.struct(*left.columns))
    hits = overlap_pairs(numbered, targets.select("chrom", "start0", "end"), bin_size).select("_interval").distinct()
    # Identical intervals give identical answers, so the row itself is the key.
    return numbered.join(hits, "_interval", "left_semi").drop("_interval")


def overlap_pairs(left: DataFrame, regions: DataFrame, bin_size: int = OVERLAP_BIN) -> DataFrame:
    """Every (left row, region) pair sharing at least one base, with the region's columns prefixed ``r_``.

    Both sides are cut into fixed bins and joined on contig and bin, which
    spreads a large contig over many tasks. A pair that shares several bins is
    taken from the first one only.
    """
    lb = _binned(left, bin_size)
    rb = _binned(regions, bin_size).select(*[F.col(c).alias(f"r_{c}") for c in regions.columns], F.col("_bin").alias("_rbin"))
    first = F.greatest(F.floor(F.col("start0") / bin_size), F.floor(F.col("r_start0") / bin_size))
    shared = (F.col("chrom") == F.col("r_chrom")) & (F.col("_bin") == F.col("_rbin")) & (F.col("_bin") == first)
    bases = (F.col("r_start0") < F.col("end")) & (F.col("start0") < F.col("r_end"))
    return lb.join(rb, shared & bases).drop("_bin", "_rbin")


def region_coverage(regions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per region (``chrom, start0, end, names``): shards whose ranges overlap it,
    bases covered by those ranges inside it, and bases no range covers.

    Overlapping ranges are clipped to the region and merged per region with a
    running maximum, so a base covered by several shards counts once. A
    window partition holds the ranges meeting one region.
    """
    pairs = overlap_pairs(ranges.select("shard_id", "chrom", "start0", "end"), regions.select("chrom", "start0", "end"))
    clipped = pairs.select(
        "shard_id", "r_chrom", "r_start0", "r_end",
        F.greatest("start0", "r_start0").alias("_s"), F.least("end", "r_end").alias("_e"),
    )
    region = ["r_chrom", "r_start0", "r_end"]
    order = Window.partitionBy(*region).orderBy("_s", "_e")
    reach = F.max("_e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = clipped.withColumn("_new", F.when(reach.isNull() | (F.col("_s") > reach), 1).otherwise(0))
    grouped = marked.withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = grouped.groupBy(*region, "_grp").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"))
    covered = pieces.groupBy(*region).agg(F.sum(F.col("_e") - F.col("_s")).alias("covered_bases"))
    shards = clipped.groupBy(*region).agg(F.count_distinct("shard_id").alias("shards"))
    per_region = covered.join(shards, region).select(
        F.col("r_chrom").alias("chrom"), F.col("r_start0").alias("start0"), F.col("r_end").alias("end"),
        "shards", "covered_bases",
    )
    out = regions.join(per_region, ["chrom", "start0", "end"], "left")
    return out.select(
        "chrom", "start0", "end", "names",
        F.coalesce("shards", F.lit(0)).cast("long").alias("shards"),
        F.coalesce("covered_bases", F.lit(0)).cast("long").alias("covered_bases"),
        (F.col("end") - F.col("start0") - F.coalesce("covered_bases", F.lit(0))).cast("long").alias("uncovered_bases"),
    )
