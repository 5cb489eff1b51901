"""A quality classifier on supervised subword embeddings.

Words, word pairs and byte n-grams are hashed into a table of learned vectors. A document
is the mean of its features' vectors, and a softmax layer turns it into a
probability. Both layers are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from allelesieve.llm.samples import LabelledTexts
from allelesieve.llm.texts import byte_parts, gram_buckets

GRAM_SIZES = (3, 5)
BUCKET_BITS = 17
DIMENSIONS = 12
_ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    up, down = np.full(size, _ODD, np.uint64), np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_buckets(data: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hash buckets of the words, then of the word pairs, in ``data``.

    White space and zero bytes divide words. A pair's bucket comes from the
    difference of its words' hashes, so that a word said twice in a row has the
    same bucket whatever the word is.
    """
    inside = np.concatenate([[False], (data > 32), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up[: len(data)])])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    pairs = np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) ^ np.uint64(_ODD)
    return starts, *((h ^ h >> np.uint64(29)) * np.uint64(_ODD) >> np.uint64(64 - bits) for h in (hashes, pairs))


def features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Hash buckets of the words, word pairs and n-grams of each part of each text, with the text's number."""
    for data, parts in byte_parts(texts, max(GRAM_SIZES) - 1):
        padded = np.append(data, np.zeros(max(GRAM_SIZES) - 1, np.uint8))
        grams = [gram_buckets(padded, n, BUCKET_BITS) for n in GRAM_SIZES]
        starts, words, pairs = word_buckets(data, BUCKET_BITS)
        bounds = np.searchsorted(starts, [(start, end) for _, start, end in parts])
        for (number, start, end), (first, last) in zip(parts, bounds):
            yield number, np.concatenate([*(g[start:end] for g in grams), words[first:last].astype(np.int32),
                                          pairs[first:last].astype(np.int32)])


@dataclass(frozen=True)
class SubwordModel:
    """What each feature adds to the log-odds of the upper label, and the log-odds without any."""

    table: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of the upper label for each whole text.

        The mean of vectors times the softmax weights equals the mean of the
        vectors' products with them, so each feature is one number here.
        """
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for number, buckets in features(texts):
            total[number] += self.table[buckets].sum(dtype=np.float64)
            count[number] += len(buckets)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def fit_subwords(sample: LabelledTexts, epochs: int = 6, rate: float = 1.0) -> SubwordModel:
    """Train vectors and softmax layer on a balanced sample; the true shares of the labels set the bias."""
    labels = sorted(sample.totals)
    if len(labels) < 2:
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), 20.0 if labels and labels[0] else -20.0 if labels else 0.0)
    documents = []
    for _, parts in groupby(features(sample.texts), key=itemgetter(0)):
        ids, n = np.unique(np.concatenate([buckets for _, buckets in parts]), return_counts=True)
        documents.append((ids, (n / n.sum()).astype(np.float32)))
    targets = np.array([labels.index(label) for label in sample.labels])
    rng = np.random.default_rng(3)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    softmax = np.zeros((DIMENSIONS, 2), np.float32)
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for row in rng.permutation(len(documents)):
            ids, shares = documents[row]
            mean = shares @ vectors[ids]
            odds = np.exp(mean @ softmax)
            wrong = -odds / odds.sum()
            wrong[targets[row]] += 1
            step = rate * (1 - done / steps)
            back = softmax @ wrong
            softmax += step * np.outer(mean, wrong)
            # A feature's gradient is its share; shares are tiny, so they are scaled to the strongest one.
            vectors[ids] += step * np.outer(shares / shares.max(), back)
            done += 1
    drawn = np.bincount(targets, minlength=2)
    shift = np.log(sample.totals[labels[1]] / sample.totals[labels[0]]) - np.log(max(drawn[1], 1) / max(drawn[0], 1))
    return SubwordModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(shift))


def quality_column(spark: SparkSession, sample: LabelledTexts, text: Column) -> Column:
    """The probability that each whole text has the upper of two labels, learned from ``sample``.

    Null and empty texts get the share of that label among the labelled rows.
    With one label only, or none, every text gets the same score.
    """
    shared = spark.sparkContext.broadcast(fit_subwords(sample))

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.scores(batch.to_pylist()), pa.float64())

    return quality(text)
