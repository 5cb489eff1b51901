"""Pairs of people who are the same person twice or close relatives, told from their genotypes alone.

People come in blocks. A line takes part in the comparison of two blocks only if
both hold someone with a copy of its ALT or an unknown genotype, so rare variants,
which are most of them, meet few blocks. Everyone's totals supply the rest. The
blocks of a line are compared as matrices, and only related pairs are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.vcf_fields import alt_list
from allelesieve.operators.dosages import carrying_blocks, dosage_matrix, dosages, number_people, with_people
from allelesieve.runtime import bounded_broadcast, reliable_checkpoint

AUTOSOMES = tuple(f"chr{i}" for i in range(1, 23))
# Second-degree relatives lie below this kinship; parents, children and siblings above it.
FIRST_DEGREE = 0.177
BLOCK = 1024
# Lines that are compared in one task.
LINES = 1 << 15


def _block_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many lines each person of a block has once and twice, summed for each batch."""
    for batch in batches:
        for block, lines in batch.groupby("block"):
            x = dosage_matrix(lines["text"])
            yield pd.DataFrame({"block": [block], "hets": [(x == 1).sum(0)], "homs": [(x == 2).sum(0)]})


def _count_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What two blocks' people have in common on some of the lines: three matrices, one after the other."""
    sums = 0
    for batch in batches:
        i, j = int(batch["i"].iloc[0]), int(batch["j"].iloc[0])
        a, b = dosage_matrix(batch["a"]), dosage_matrix(batch["b"])
        # Counts of up to 2**24 lines a batch are exact in single precision.
        count = lambda x, y: (x.T.astype("f4") @ y.astype("f4")).astype(np.int64)
        shared = count(a == 1, b == 1)
        apart = -count(a == 2, b > 0) - count(a > 0, b == 2)
        hets = -count(a == 1, b == 3) - count(a == 3, b == 1)
        sums = sums + np.stack([shared, apart, hets])
    yield pd.DataFrame({"i": [i], "j": [j], "counts": [sums.tobytes()]})


def _compare_blocks(threshold: float, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def related(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = 0
        for batch in batches:
            for row in batch.itertuples():
                i, j = row.i, row.j
                hets_a, homs_a, hets_b, homs_b = (np.asarray(x, float) for x in (row.hets_a, row.homs_a, row.hets_b, row.homs_b))
                sums = sums + np.frombuffer(row.counts, np.int64).reshape(3, len(hets_a), len(hets_b))
        shared, apart, hets = sums.astype(float)
        apart = apart + homs_a[:, None] + homs_b
        hets = hets + hets_a[:, None] + hets_b
        kinship = np.divide(shared - 2 * apart, hets, out=np.zeros_like(shared), where=hets > 0)
        found = np.argwhere(kinship >= threshold)
        found = found[found[:, 0] < found[:, 1]] if i == j else found
        yield pd.DataFrame({"person": found[:, 0] + i * size, "other": found[:, 1] + j * size, "kinship": kinship[tuple(found.T)]})

    # Named here because Spark reads the annotations to tell that groups arrive in batches.
    related.__annotations__ = {"batches": Iterator[pd.DataFrame], "return": Iterator[pd.DataFrame]}
    return related


def related_pairs(records: DataFrame, shards: DataFrame, threshold: float = FIRST_DEGREE, size: int = BLOCK) -> DataFrame:
    """``sample, other, kinship`` of all pairs with a kinship of ``threshold`` (above 0) or more; ``sample`` is the smaller name.

    Kinship is (lines where both are heterozygous, less twice those where they
    have no allele in common) over the sum of both people's heterozygous lines. It
    counts autosomal lines with one ALT where both genotypes are known. Pairs
    without a shared heterozygous line have no positive kinship. ``size`` people make a block.
    """
    people = number_people(shards)
    lines = records.where(F.col("chrom").isin(*AUTOSOMES) & (F.size(alt_list("alt")) == 1)).select("shard_id", "format", "calls")
    texts = with_people(lines, shards, people).select(dosages(F.lit("1")).alias("text"))
    held = reliable_checkpoint(texts.where("text != ''").select(
        carrying_blocks(F.col("text"), size).alias("blocks"), F.monotonically_increasing_id().alias("line")).where(F.size("blocks") > 0), "dosages")

    summed = held.select(F.inline("blocks")).mapInPandas(_block_totals, "block int, hets array<long>, homs array<long>")
    totals = summed.select("block", F.posexplode(F.arrays_zip("hets", "homs")).alias("place", "n")).groupBy("block", "place").agg(
        F.sum("n.hets").alias("hets"), F.sum("n.homs").alias("homs"))
    per_block = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "hets", "homs"))).alias("t")).select(
        "block", F.col("t.hets").alias("hets"), F.col("t.homs").alias("homs"))
    per_block = reliable_checkpoint(per_block, "person-totals")

    # Two blocks may share most lines of the cohort, so these are counted in parts.
    part = F.pmod("line", F.lit(held.count() // LINES + 1))
    pairs = held.select("blocks", part.alias("part"), F.explode("blocks").alias("x")).select(
        "part", "x", F.explode("blocks").alias("y")).where("x.block <= y.block").select(
        "part", F.col("x.block").alias("i"), F.col("y.block").alias("j"), F.col("x.text").alias("a"), F.col("y.text").alias("b"))
    counts = pairs.groupBy("i", "j", "part").applyInPandas(_count_shared, "i int, j int, counts binary")
    side = lambda key, s: bounded_broadcast(per_block).select(F.col("block").alias(key), F.col("hets").alias(f"hets_{s}"), F.col("homs").alias(f"homs_{s}"))
    found = counts.join(side("i", "a"), "i").join(side("j", "b"), "j").groupBy("i", "j").applyInPandas(
        _compare_blocks(threshold, size), "person int, other int, kinship double")
    name = lambda key, column: bounded_broadcast(people.select(F.col("person").alias(key), F.col("sample").alias(column)))
    return found.join(name("person", "sample"), "person").join(
        name("other", "relative"), "other").select("sample", F.col("relative").alias("other"), "kinship")
