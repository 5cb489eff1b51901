"""Token counts of whole texts by a two-tier lookup, without moving pre-tokens between tasks.

First tier: a broadcast table of the corpus's most frequent pre-tokens and
their token counts. Second tier: each worker encodes the rest once and keeps
it in a bounded cache. A text's count is the sum over its pre-tokens, which
holds because no merge of the vocabulary crosses from a word into a space.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.llm.texts import WordCache, slices
from allelesieve.llm.vocabularies import read_shared_file

FREQUENT_WORDS = 50_000
_TASK_WORDS = 5_000
_LONGEST_WORD = 64
_SPACES = re.compile(" +[^ ]*")


def pre_tokens(text: str | None) -> Iterator[list[str]]:
    """Cut a text before each run of spaces, a slice at a time; a piece leaves out the first of its spaces.

    The library puts a space before every text and writes spaces as ``▁``, so
    both characters count as one.
    """
    for number, part in enumerate(slices((text or "").replace("▁", " "))):
        part = part if number or not part else " " + part
        if "  " in part:
            yield [run[1:] for run in _SPACES.findall(part)]
        elif part:
            yield part.split(" ")[1:]


@lru_cache(maxsize=2)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_proto=model)
    if any(re.search("[^▁]▁", loaded.id_to_piece(i)) for i in range(loaded.get_piece_size())):
        raise ValueError("this vocabulary merges across spaces, so texts can't be counted word by word")
    return loaded


def _lengths(model: bytes):
    """A function from pre-tokens to their token counts."""
    processor = _processor(model)
    lone_space = len(processor.encode("a ")) - len(processor.encode("a"))
    return lambda words: [len(ids) if word else lone_space
                          for word, ids in zip(words, processor.encode(words, num_threads=1))]


@lru_cache(maxsize=1)
def _word_lengths(model: bytes) -> WordCache:
    """One cache for all tasks that a worker runs."""
    return WordCache(_lengths(model))


def frequent_pre_tokens(texts: DataFrame, text: str = "text", size: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent pre-tokens of all texts, at most ``size``.

    Each task counts its own words and passes on its ``5,000`` most frequent,
    so what is merged is a bounded summary of each task. The list only decides
    what is looked up first; token counts don't depend on it.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for words in pre_tokens(value.as_py()):
                    counts.update(words)
                if len(counts) > 40 * _TASK_WORDS:
                    counts = Counter(dict(counts.most_common(10 * _TASK_WORDS)))
        top = [(w, n) for w, n in counts.most_common(_TASK_WORDS) if len(w) <= _LONGEST_WORD]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    summaries = texts.select(text).mapInArrow(summarise, "word string, n long")
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in merged.collect()]


def count_tokens(texts: DataFrame, model_file: str, text: str = "text") -> Column:
    """A column with the token count of each whole text (null and empty: 0).

    Counts equal ``SentencePieceProcessor.encode`` on the whole text, without
    begin and end tokens. ``texts`` supplies the frequent pre-tokens.
    """
    model = read_shared_file(model_file)
    frequent = frequent_pre_tokens(texts, text)
    table = texts.sparkSession.sparkContext.broadcast((model, dict(zip(frequent, _lengths(model)(frequent)))))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = table.value
        lengths = _word_lengths(model)
        lengths.known.update(known)
        for batch in batches:
            yield pa.array([sum(sum(lengths(words)) for words in pre_tokens(value.as_py())) for value in batch],
                           pa.int64())

    return n_tokens(F.col(text))
