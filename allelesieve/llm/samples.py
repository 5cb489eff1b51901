"""Bounded samples of labelled texts, on which the classifiers are fitted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.runtime import reliable_checkpoint

SAMPLE_ROWS = 2_500
LONGEST_SAMPLED = 20_000


@dataclass(frozen=True)
class LabelledTexts:
    """Sampled texts with their labels, and how many labelled rows of each label there are."""

    texts: list[str]
    labels: list
    totals: dict


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves the remainder ``fold``. A null id is in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def balanced_sample(documents: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
                    most: int = SAMPLE_ROWS, longest: int = LONGEST_SAMPLED) -> LabelledTexts:
    """About equally many texts of each label, at most ``most`` in all, chosen by a hash of the id.

    ``labels`` has the ids and labels that may be learned from. Only texts of 1
    to ``longest`` characters are drawn, so that the sample's size in bytes is
    bounded as well. Rows without an id, label or text are left out. Of an id's
    several labels or texts the smallest is drawn.
    """
    sizes = documents.where(F.length(text).between(1, longest)).select(F.col(doc_id).alias("id"))
    marked = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    # Only ids and labels are shuffled here; the texts of the few chosen ones are fetched by a broadcast of their ids.
    usable = reliable_checkpoint(sizes.join(marked, "id"), "labelled")
    totals = {row.label: row["count"] for row in usable.groupBy("label").count().orderBy("label").collect()}
    if not totals:
        return LabelledTexts([], [], {})
    rate = F.lit(0.0)
    for value, total in totals.items():
        rate = F.when(F.col("label") == value, min(1.0, most / len(totals) / total)).otherwise(rate)
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    # Ordered before each limit, so that the sample doesn't depend on how the rows are partitioned.
    chosen = usable.where(place < rate).groupBy("id").agg(F.min("label").alias("label")).orderBy(place, "id").limit(most)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.length("text").between(1, longest))
    drawn = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("text", "label").toArrow().to_pylist()
    drawn.sort(key=lambda row: (row["label"], row["text"]))
    return LabelledTexts([row["text"] for row in drawn], [row["label"] for row in drawn], totals)
