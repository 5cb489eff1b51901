"""How likely two variants of a gene lie on different copies of it, estimated from the whole cohort's genotypes.

Most genotype files don't say which copy of a gene a variant is on. The cohort
does, in part: variants of one copy are inherited together. For each pair of
variants that someone carries together, the frequencies of the four kinds of
gene copy are estimated by expectation-maximisation.

A gene's variants are dealt into tiles. Two tiles are compared as matrices, one
block of people at a time, so the work on a pair of variants is a few sums and no
row exists for a pair that nobody carries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allelesieve.operators.alleles import ALLELE_KEY, explode_alleles
from allelesieve.operators.dosages import carrying_blocks, dosage_matrix, dosages, number_people, with_people
from allelesieve.plans.regions import selected_genes
from allelesieve.runtime import bounded_broadcast, reliable_checkpoint
from allelesieve.sources.tables import CohortTables

_VARIANT = ("gene", "chrom", "pos", "ref", "alt")
TILE = 512
PEOPLE_BLOCK = 4096


def trans_probability(both: np.ndarray, neither: np.ndarray, first: np.ndarray, second: np.ndarray, double: np.ndarray) -> np.ndarray:
    """The chance that a person with one copy of each variant has them on different gene copies.

    The first four arrays count gene copies whose kind is certain: with both
    variants, neither, only the first, only the second. ``double`` counts people
    with one of each, whose two gene copies are either both and neither, or first
    and second. Equal frequencies of both cases start the iteration.
    """
    # A share that the iteration leaves as it is solves p**3 + a * p**2 + b * p + c = 0. From a half, the iteration
    # goes one way only and ends at the first solution, which it may take many thousand steps to come near.
    d, apart, together = double, first + second, both + neither + 2 * double
    h = -2 * d * d
    a, b, c = d * (d - apart + together) / h, (d * apart - first * second - (both + d) * (neither + d)) / h, first * second / h
    p, q = b - a * a / 3, 2 * a**3 / 27 - a * b / 3 + c
    inside = q * q / 4 + p**3 / 27
    root = np.sqrt(np.maximum(inside, 0))
    single = np.cbrt(-q / 2 + root) + np.cbrt(-q / 2 - root)
    radius = np.sqrt(np.maximum(-p / 3, 0))
    angle = np.arccos(np.clip(np.divide(-q / 2, radius**3, out=np.zeros_like(q), where=radius > 0), -1, 1)) / 3
    several = inside <= 1e-12 * np.maximum(q * q, 1e-12)
    solutions = np.stack([np.where(several, 2 * radius * np.cos(angle - 2 * np.pi * k / 3), single) for k in range(3)]) - a / 3
    rise = (first + d / 2) * (second + d / 2) - (both + d / 2) * (neither + d / 2)
    above = np.where(solutions > 0.5, solutions, 1).min(0)
    below = np.where(solutions < 0.5, solutions, 0).max(0)
    return np.clip(np.where(rise > 0, above, np.where(rise < 0, below, 0.5)), 0, 1)


def gene_variants(t: CohortTables) -> DataFrame:
    """Each different variant inside a panel gene, with the first line that has it."""
    genes = selected_genes(t).select("chrom", "start", "end", F.col("gene_name").alias("gene")).distinct()
    sites = t.records.select("shard_id", "line_no", "chrom", "pos", "ref", "alt").join(bounded_broadcast(genes), "chrom")
    alleles = explode_alleles(sites.where(F.col("pos").between(F.col("start"), F.col("end")))).where("alt != '*'")
    return alleles.groupBy(*_VARIANT).agg(F.min(F.struct(*ALLELE_KEY)).alias("at")).select(*_VARIANT, "at.*")


def _tiles(t: CohortTables, variants: DataFrame, size: int, people_block: int) -> DataFrame:
    """The dosages of up to about ``size`` variants of a gene and a block of people in one row."""
    dealt = variants.groupBy("gene", "chrom").agg(F.ceil(F.count("*") / size).alias("tiles"))
    variants = variants.join(bounded_broadcast(dealt), ["gene", "chrom"]).withColumn(
        "tile", F.pmod(F.xxhash64("pos", "ref", "alt"), F.col("tiles")).cast("int"))
    slot = F.row_number().over(Window.partitionBy("gene", "chrom", "tile").orderBy("pos", "ref", "alt")) - 1
    variants = reliable_checkpoint(variants.select(*_VARIANT, *ALLELE_KEY, "tile", slot.alias("slot")), "gene-variants")
    lines = t.records.select("shard_id", "line_no", "format", "calls").join(bounded_broadcast(variants), ["shard_id", "line_no"])
    texts = with_people(lines, t.shards, number_people(t.shards)).select(
        *_VARIANT, "tile", "slot", dosages(F.col("alt_idx").cast("string")).alias("text"))
    n = lambda digit: F.regexp_count("text", F.lit(digit))
    blocks = texts.select("*", (n("1") + 2 * n("2")).alias("copies"), n("3").alias("unknown"), F.length("text").alias("cohort"),
                          F.explode(carrying_blocks(F.col("text"), people_block)).alias("b"))
    # Copies of a line are alike, and a set keeps one of them.
    member = F.struct("slot", "pos", "ref", "alt", "copies", "unknown", F.col("b.text").alias("text"))
    return blocks.groupBy("gene", "chrom", "cohort", "tile", F.col("b.block").alias("block")).agg(F.collect_set(member).alias("members"))


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each different row is found first, and which of these every row equals. For whole numbers from 0."""
    code = np.zeros(len(columns[0]), np.int64)
    for c in columns:
        code = pa.array(code * (int(c.max(initial=0)) + 1) + c.astype(np.int64)).dictionary_encode().indices.to_numpy().astype(np.int64)
    first = np.zeros(int(code.max(initial=-1)) + 1, np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    return first, code


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of two tiles' variants that someone has once each, from a row for each block of people."""
    sides, sums = ({}, {}), 0
    for batch in batches:
        for row in range(batch.num_rows):
            group = batch.slice(row, 1)
            digits = []
            for side, name in zip(sides, ("a", "b")):
                members = pc.list_flatten(group.column(name))
                slots = members.field("slot").to_pylist()
                side.update(zip(slots, members.to_pylist()))
                x = dosage_matrix(members.field("text").to_pylist())
                digits.append((slots, x))
            (rows, x), (columns, y) = digits
            size = group.column("size")[0].as_py()
            once, copies, lost = (lambda m: (m == 1).astype("f4")), (lambda m: np.where(m < 3, m, 0).astype("f4")), (lambda m: (m == 3).astype("f4"))
            found = np.zeros((5, size, size))
            found[np.ix_(range(5), rows, columns)] = [f(x) @ g(y).T for f, g in (
                (once, once), (copies, copies), (copies, lost), (lost, copies), (lost, lost))]
            sums = sums + found
    facts = group.select(["gene", "chrom", "cohort", "tile", "other"]).to_pylist()[0]
    left, right = (pa.Table.from_pylist([side[slot] for slot in sorted(side)]) for side in sides)
    sums = sums[np.ix_(range(5), sorted(sides[0]), sorted(sides[1]))]
    column = lambda table, name: table[name].to_numpy()
    pos1, pos2 = column(left, "pos")[:, None], column(right, "pos")[None, :]
    i, j = np.nonzero((sums[0] > 0) & ((pos1 < pos2) if facts["tile"] == facts["other"] else (pos1 != pos2)))
    people, copies, lost1, lost2, both_unknown = sums[:, i, j]
    both = (copies - people) / 2
    # Only people whose genotypes of both variants are known count.
    known = facts["cohort"] - column(left, "unknown")[i] - column(right, "unknown")[j] + both_unknown
    first, second = column(left, "copies")[i] - lost1, column(right, "copies")[j] - lost2
    counts = [both, 2 * known - first - second + both, first - both - people, second - both - people, people]
    at, same = _distinct(counts)
    p = trans_probability(*[c[at] for c in counts])[same]
    # The variant with the smaller position comes first.
    turned = column(left, "pos")[i] > column(right, "pos")[j]
    variants = pa.concat_tables([left, right]).combine_chunks()
    i, j = np.where(turned, j + len(left), i), np.where(turned, i, j + len(left))
    named = {f"{name}{k}": variants[name].take(pa.array(at)).combine_chunks() for k, at in ((1, i), (2, j)) for name in ("pos", "ref", "alt")}
    same_for_all = {name: pa.repeat(facts[name], len(i)) for name in ("gene", "chrom")}
    yield pa.RecordBatch.from_pydict(same_for_all | named | {"people": pa.array(people.astype(np.int64)), "p": pa.array(p)})


def pair_phase(t: CohortTables, size: int = TILE, people_block: int = PEOPLE_BLOCK) -> DataFrame:
    """Every two variants of a panel gene that someone has once each: ``people`` who do, and ``p_trans``.

    Tiles have about ``size`` variants.
    """
    tiles = reliable_checkpoint(_tiles(t, reliable_checkpoint(gene_variants(t), "gene-variants"), size, people_block), "variant-tiles")
    shared = ["gene", "chrom", "cohort", "block"]
    widest = tiles.select((F.max(F.array_max("members.slot")) + 1).alias("size"))
    pairs = tiles.select(*shared, "tile", F.col("members").alias("a")).join(
        tiles.select(*shared, F.col("tile").alias("other"), F.col("members").alias("b")), shared).where("tile <= other")
    pairs = pairs.crossJoin(F.broadcast(widest))
    # Pairs of tiles are small to move but long to compare, so they are dealt out whatever their size.
    key = ["gene", "chrom", "tile", "other"]
    found = pairs.repartition(8 * t.spark.sparkContext.defaultParallelism, *key).groupBy(*key).applyInArrow(_compare_tiles, (
        "gene string, chrom string, pos1 long, ref1 string, alt1 string, pos2 long, ref2 string, alt2 string, people long, p double"))
    return found.select("gene", "chrom", "pos1", "ref1", "alt1", "pos2", "ref2", "alt2", "people", F.round("p", 2).alias("p_trans"))


def gene_pair_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two variants of a panel gene carried together, how likely they lie on different copies of the gene."""
    return pair_phase(CohortTables(spark, tables_dir))
