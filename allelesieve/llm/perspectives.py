"""Chat formatting from every participant's point of view, with column functions only.

A dialogue is written once for each participant. In that copy the participant
is the assistant, everybody else is a user with a name, and the spans to train
on are the participant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.runtime import number_rows

NARRATORS = ("system",)
PART_TURNS = 256
_OPEN, _CLOSE = "<|turn|>", "<|end|>"


def _escaped(text: Column) -> Column:
    """Text in which nothing can be taken for a mark that opens or closes a turn."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|", "< |")


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS, part_turns: int = PART_TURNS,
                        conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text") -> DataFrame:
    """Render each dialogue for each of its participants.

    Returns ``conv_id``, ``perspective`` (the participant), ``part``, ``n_turns``,
    ``text`` and ``trained_spans``: start and end, in characters of ``text``, of
    what the participant says and the mark that ends it. Turns by ``narrators``
    keep their role and have no copy of their own, and neither have turns
    without a speaker, which are written as a nameless user's. A null text is an
    empty turn, and line breaks in names become spaces. Turns are ordered by number, those without one first; repeated
    rows are repeated turns. A dialogue of over ``part_turns`` turns goes on in
    further parts, so that no task ever holds an unbounded one.
    """
    said = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"),
                        F.col(text).alias("text"))
    numbered = number_rows(said, ["conv_id", "turn", "speaker", "text"], "place")
    first = numbered.groupBy(F.col("conv_id").alias("id")).agg(F.min("place").alias("first"))
    voices = numbered.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators)).select(
        F.col("conv_id").alias("id"), F.col("speaker").alias("perspective")).distinct()
    views = first.withColumnRenamed("id", "conv").join(voices, F.col("conv").eqNullSafe(F.col("id"))).drop("id")
    seen = numbered.join(views, F.col("conv_id").eqNullSafe(F.col("conv")))
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    # A line break would end the header and let the rest of the name read as spoken text.
    name = F.regexp_replace(_escaped(F.col("speaker")), r"\R", " ")
    head = F.concat(F.lit(_OPEN), F.when(own, "assistant").when(F.col("speaker").isin(*narrators), F.col("speaker"))
                    .when(F.col("speaker").isNull(), "user").otherwise(F.concat(F.lit("user "), name)),
                    F.lit("\n"))
    written = seen.select(
        "conv_id", "perspective", F.floor((F.col("place") - F.col("first")) / part_turns).alias("part"),
        F.struct("place", head.alias("head"), F.concat(_escaped(F.col("text")), F.lit(_CLOSE)).alias("body"), own.alias("own")).alias("turn"))
    parts = written.groupBy("conv_id", "perspective", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(so_far: Column, turn: Column) -> Column:
        body = so_far["at"] + F.length(turn["head"])
        end = body + F.length(turn["body"])
        span = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return parts.select(
        "conv_id", "perspective", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("turns", start, add, lambda done: done["spans"]).alias("trained_spans"))
