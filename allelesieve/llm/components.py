"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.runtime import reliable_checkpoint


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Give each linked node the smallest node that it reaches: rows of ``node`` and ``component``.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones and itself, to the smallest node it
    knows. The number of steps grows with the logarithm of a component's size,
    however long its chains are. A step only takes minima and joins, so a node
    with very many links needs no task of its own, and each step's links are
    written to the shared folder. Nodes without links to others are left out.
    """
    a, b = F.col(one), F.col(other)
    tied = reliable_checkpoint(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    size = _fingerprint(tied)
    while True:
        both = tied.union(tied.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("lowest"))
        lowest = lowest.withColumn("lowest", F.least("node", "lowest"))
        larger = (tied.select(F.col("to").alias("node"), F.col("node").alias("far"))
                  .join(lowest, "node").select(F.col("far").alias("node"), F.col("lowest").alias("to")).distinct())
        lowest = larger.groupBy("node").agg(F.min("to").alias("lowest"))
        smaller = larger.join(lowest, "node").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        tied = reliable_checkpoint(
            smaller.where("node != to").union(lowest.select("node", "lowest")).distinct(), "links")
        before, size = size, _fingerprint(tied)
        if size == before:
            break
    return tied.select("node", F.col("to").alias("component")).union(
        tied.select("to", "to").distinct())


def _fingerprint(tied: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    row = tied.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.bit_xor(F.xxhash64("to", "node"))).first()
    return tuple(row)
