"""How likely each text is under a gated recurrent word model that is learned from the corpus itself.

Word counts cover every training text. The model is trained where the texts
are: in each round every task starts from the same parameters and learns from
its own texts, and the results are averaged. The rounds divide the training
texts among them, so each text is learned once. Words beyond the model's
vocabulary share one class, in which a word's share follows from its count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.llm.gated_model import END, GatedModel
from allelesieve.runtime import reliable_checkpoint

MODEL_WORDS = 4095
FREQUENT_WORDS = 50_000
# Each round learns from its part of the training texts, in tasks of about 3,000,000 words.
ROUNDS = 3
TASK_WORDS = 3_000_000
_HELD_WORDS = 300_000
_LEARNED_AT_ONCE = 600_000
# Texts are read in step, so many at a time spare steps that only the longest ones take.
_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 10_000, 1 << 21


def text_words(text: str | None) -> list[bytes]:
    """The words of a whole text between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame, text: str, training: str) -> DataFrame:
    """``word, n, n_training``: how often all texts and the training texts hold each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others, learned = Counter(), Counter()
        for batch in batches:
            for value, used in zip(batch.column(0), batch.column(1).to_pylist()):
                (learned if used else others).update(text_words(value.as_py()))
                if len(learned) + len(others) > _HELD_WORDS:
                    yield from _count_rows(others, False)
                    yield from _count_rows(learned, True)
                    others, learned = Counter(), Counter()
        yield from _count_rows(others, False)
        yield from _count_rows(learned, True)

    partial = texts.select(text, training).mapInArrow(count, "word binary, n long, n_training long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_training").alias("n_training"))


def _count_rows(counts: Counter, training: bool) -> Iterator[pa.RecordBatch]:
    words, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
    for at in range(0, len(words), 50_000):
        part = slice(at, at + 50_000)
        columns = [pa.array(words[part], pa.binary()), pa.array(n[part]), pa.array(n[part] * training)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "n_training"])


@dataclass(frozen=True)
class WordTable:
    """The corpus's frequent words and its totals; ``numbers`` has the model's number of those it knows."""

    counts: dict[bytes, int]
    numbers: dict[bytes, int]
    ends: int
    tokens: int
    types: int
    rare_tokens: int
    rare_types: int

    @classmethod
    def of(cls, counts: DataFrame, training_texts: int) -> "WordTable":
        """From ``count_words`` output; a text's end counts as a word of its own."""
        tokens, types = counts.agg(F.coalesce(F.sum("n_training"), F.lit(0)), F.count_if(F.col("n_training") > 0)).first()
        frequent = {bytes(r.word): r.n_training for r in
                    counts.where(F.length("word") <= 64).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()}
        known = sorted((w for w, n in frequent.items() if n), key=lambda w: (-frequent[w], w))[:MODEL_WORDS]
        return cls(frequent, {w: n for n, w in enumerate(known, 1)}, training_texts, tokens + training_texts,
                   types + (training_texts > 0), tokens - sum(frequent[w] for w in known), types - len(known))

    def new_model(self) -> GatedModel:
        return GatedModel.for_counts(np.array([self.ends, *(self.counts[w] for w in self.numbers)]), self.rare_tokens + 1)

    def numbered(self, words: list[bytes], rare: int) -> np.ndarray:
        """The model's numbers of a text's words, with the text's end."""
        return np.array([*(self.numbers.get(w, rare) for w in words), END])

    def plain_share(self, count: int) -> float:
        """Log10 share of a word among all training words, raised by one."""
        return math.log10((count + 1) / (self.tokens + self.types + 1))

    def rare_share(self, count: int) -> float:
        """Log10 share of a word among those that the model doesn't know, raised by one."""
        return math.log10((count + 1) / (self.rare_tokens + self.rare_types + 1))


def train_model(texts: DataFrame, text: str, training: str, table: WordTable) -> GatedModel:
    """Learn in rounds: tasks train from common parameters, which are then averaged by words read."""
    spark, model = texts.sparkSession, table.new_model()
    tasks = max(1, math.ceil(table.tokens / ROUNDS / TASK_WORDS))
    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast((table, model.p))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, parameters = shared.value
            own = GatedModel({name: values.copy() for name, values in parameters.items()})
            held, size, read = [], 0, 0
            for batch in batches:
                for value in batch.column(0):
                    held.append(table.numbered(text_words(value.as_py()), own.rare))
                    size += len(held[-1])
                    if size >= _LEARNED_AT_ONCE:
                        own.train(held)
                        held, size, read = [], 0, read + size
            if held:
                own.train(held)
            if read + size:
                yield pa.RecordBatch.from_arrays([pa.array([read + size]), pa.array([own.flat()], pa.list_(pa.float32()))],
                                                 ["words", "parameters"])

        chosen = texts.where(F.col(training) & (F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == number)).select(text)
        learned = reliable_checkpoint(chosen.repartition(tasks).mapInArrow(learn, "words long, parameters array<float>"), "parameters")
        mean = learned.select("words", F.posexplode("parameters").alias("at", "value")).groupBy("at").agg(
            (F.sum(F.col("words") * F.col("value")) / F.sum("words")).alias("value")).toArrow()
        if mean.num_rows:
            model = model.with_values(mean["value"].to_numpy()[np.argsort(mean["at"].to_numpy())])
        shared.destroy()
    return model


def text_likelihoods(documents: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a recurrent model and under plain word counts.

    Both are learned from the rows that ``training`` selects (null: not
    selected). Returns one row for each input row: ``doc_id``, ``n_tokens``
    (words and the text's end), ``n_known`` (those that the training texts
    hold), ``train_tokens``, ``base_score`` and ``score``. Null and empty texts
    consist of their end. Repeated rows are learned and scored as often as they
    occur. Without training texts every word is unknown. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                             F.coalesce(training, F.lit(False)).alias("training"))
    counts = reliable_checkpoint(count_words(texts, "text", "training"), "word-counts")
    table = WordTable.of(counts, texts.where("training").count())
    shared = spark.sparkContext.broadcast((table, train_model(texts, "text", "training", table).p))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parameters = shared.value
        model = GatedModel(parameters)
        # One look-up for each word; what it leads to lies in arrays, whose last place is for words of no frequency.
        place_of = {w: n for n, w in enumerate(table.counts)}.get
        numbers = np.array([*(table.numbers.get(w, model.rare) for w in table.counts), model.rare])
        known = np.array([*(n > 0 for n in table.counts.values()), False])
        plain = np.array([*map(table.plain_share, table.counts.values()), 0.0])
        rare = np.array([*(0.0 if w in table.numbers else table.rare_share(n) for w, n in table.counts.items()), 0.0])

        def look_up(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
            places = np.fromiter((place_of(w, -1) for w in words), np.int32, len(words))
            return places, [words[n] for n in np.flatnonzero(places < 0)]

        for ids, held in _groups(batches, look_up):
            places, others = zip(*held)
            found = model.log_likelihoods([np.append(numbers[at], END) for at in places]) / math.log(10)
            rows = {
                "doc_id": pa.array(ids, batch_type),
                "n_tokens": [len(at) + 1 for at in places],
                "n_known": [int(known[at].sum()) + (table.ends > 0) for at in places],
                "base_score": [plain[at].sum() + table.plain_share(table.ends) for at in places],
                "score": found + [rare[at].sum() for at in places],
                "others": pa.array(others, pa.list_(pa.binary())),
            }
            yield pa.RecordBatch.from_pydict(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = texts.schema["doc_id"].dataType
    batch_type = to_arrow_type(id_type)
    schema = f"doc_id {id_type.simpleString()}, n_tokens long, n_known long, base_score double, score double, others array<binary>"
    scored = reliable_checkpoint(texts.select("doc_id", "text").mapInArrow(score, schema)
                                 .withColumn("_row", F.monotonically_increasing_id()), "scores")
    # Only words outside the broadcast table meet the full counts, so none of them is a hot key.
    n = F.coalesce("n_training", F.lit(0))
    share = lambda total: F.log10((n + 1) / F.lit(float(total + 1)))
    others = scored.select("_row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("_row").agg(
        F.count_if(n > 0).alias("more_known"), F.sum(share(table.tokens + table.types)).alias("more_base"),
        F.sum(share(table.rare_tokens + table.rare_types)).alias("more_score"))
    both = scored.join(others, "_row", "left").fillna(0, ["more_known", "more_base", "more_score"])
    return both.select("doc_id", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
                       F.lit(table.tokens).cast("long").alias("train_tokens"),
                       (F.col("base_score") + F.col("more_base")).alias("base_score"),
                       (F.col("score") + F.col("more_score")).alias("score"))


def _groups(batches: Iterator[pa.RecordBatch], look_up: Callable) -> Iterator[tuple[list, list[tuple]]]:
    """Ids and looked-up words of a bounded number of texts at a time."""
    ids, held, size = [], [], 0
    for batch in batches:
        for key, value in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            held.append(look_up(text_words(value.as_py())))
            size += len(held[-1][0])
            if len(held) >= _TEXTS_AT_ONCE or size >= _WORDS_AT_ONCE:
                yield ids, held
                ids, held, size = [], [], 0
    if ids:
        yield ids, held
