"""Each person's copies of an allele, in one order of people for all shards.

Shards may list their samples in different orders, or list different people.
Jobs that compare lines of several shards need the same person at the same place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.functions.genotype_arrays import dosage_texts
from allelesieve.operators.samples import list_sample_index, shard_sample_lists
from allelesieve.runtime import bounded_broadcast, number_rows, reliable_checkpoint


def number_people(shards: DataFrame) -> DataFrame:
    """``sample, person``: the people of all shards, numbered from 0 in the order of their names."""
    people = number_rows(list_sample_index(shards).select("sample").distinct(), ["sample"], "person")
    return reliable_checkpoint(people.select("sample", (F.col("person") - 1).cast("int").alias("person")), "people")


def with_people(lines: DataFrame, shards: DataFrame, people: DataFrame) -> DataFrame:
    """Lines with ``places``: for each person in number order, the cell that is theirs, or null if the shard doesn't list them.

    A name listed twice has its first cell.
    """
    lists = shard_sample_lists(shards).select("shard_id", "list_key")
    own = list_sample_index(shards).groupBy("list_key", "sample").agg(F.min("sample_idx").alias("cell"))
    listed = own.join(bounded_broadcast(people), "sample").groupBy("list_key").agg(
        F.sort_array(F.collect_list(F.struct("person", "cell"))).alias("listed"))
    # Nulls stand for the people between two listed ones, and for those after the last.
    gap = lambda upto, after: F.array_repeat(F.lit(None).cast("int"), upto - F.coalesce(after["person"], F.lit(-1)) - 1)
    before = lambda i: F.get("listed", i - 1)
    filled = F.flatten(F.transform("listed", lambda p, i: F.concat(gap(p["person"], before(i)), F.array(p["cell"]))))
    places = F.concat(filled, gap(F.lit(people.count()), before(F.size("listed"))))
    return lines.join(bounded_broadcast(lists), "shard_id").join(
        bounded_broadcast(listed.select("list_key", places.alias("places"))), "list_key").drop("list_key")


def dosages(allele: Column) -> Column:
    """A text with a digit for each person: 0, 1 or 2 copies of ``allele``, or 3 where the genotype isn't two known alleles.

    For lines with ``format``, ``calls`` and the ``places`` of ``with_people``.
    """
    return F.arrow_udf(dosage_texts, "string")(G.joined_gts("calls", "format"), allele, F.col("places"))


def carrying_blocks(text: Column, size: int) -> Column:
    """A line's dosages in blocks of ``size`` people, without blocks in which nobody has a copy or an unknown genotype."""
    starts = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / size).cast("int"))
    blocks = F.transform(starts, lambda b: F.struct(b.alias("block"), F.substring(text, b * size + 1, F.lit(size)).alias("text")))
    return F.filter(blocks, lambda b: b["text"].rlike("[1-3]"))


def dosage_matrix(texts: Sequence[str]) -> np.ndarray:
    """One row a line and one column a person."""
    return np.frombuffer("".join(texts).encode(), np.uint8).reshape(len(texts), -1) - ord("0")
