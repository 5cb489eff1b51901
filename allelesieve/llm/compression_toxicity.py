"""Toxicity by compression distance: text is toxic if a toxic dictionary compresses it better.

Two zstandard dictionaries hold ordinary text. One of them also holds what
labelled toxic texts say and ordinary ones don't. Every window of a document
is compressed with both, and what the toxic one saves is the window's gain.
Ordinary windows gain about nothing, because both find the same matches.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from allelesieve.llm.samples import LabelledTexts
from allelesieve.llm.texts import slices

WINDOW_WORDS = 32
_LONGEST_WORD = 64
_TOXIC_BYTES, _ORDINARY_BYTES = 16_000, 120_000
_EVIDENCE = 20.0


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries' contents, and the calibration from a document's gains to log-odds."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each whole text is toxic."""
        return 1 / (1 + np.exp(-(document_gains(self.toxic, self.ordinary, texts) @ self.weights)))


@lru_cache(maxsize=2)
def _compressors(toxic: bytes, ordinary: bytes) -> list:
    # With the toxic part in front, the ordinary part lies at the same distance in both dictionaries.
    found = []
    for content in (ordinary, b" " + toxic + b" " + ordinary):
        settings = zstandard.ZstdCompressionParameters.from_level(
            12, source_size=256, dict_size=len(content), min_match=4, write_content_size=0)
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        found.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress)
    return found


def window_gains(toxic: bytes, ordinary: bytes, text: str | None) -> np.ndarray:
    """Bytes saved by the toxic dictionary on each window of 32 words of the whole text."""
    plain, informed = _compressors(toxic, ordinary)
    gains = []
    for part in slices(text or ""):
        words = part.encode("utf-8", "replace").lower().split()
        for at in range(0, len(words), WINDOW_WORDS):
            window = b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "
            gains.append(len(plain(window)) - len(informed(window)))
    return np.array(gains or [0], np.float64)


def document_gains(toxic: bytes, ordinary: bytes, texts: list[str | None]) -> np.ndarray:
    """What the calibration reads of each document: a constant, its best windows and their share."""
    rows = []
    for text in texts:
        gains = np.sort(window_gains(toxic, ordinary, text).clip(0, 24))[::-1]
        rows.append((1.0, gains[0] / 4, min(gains[0], 4.0), gains[:3].sum() / 8, np.minimum(gains.mean(), 4.0),
                     (gains >= 2).mean(), np.log(len(gains)) / 4))
    return np.array(rows, np.float64).reshape(-1, 7)


def _support(texts: list[str]) -> dict[bytes, int]:
    """For each word, in how many texts and before how many different words it stands, the lower of both.

    Copies of a text count as one for its words, because the same word follows.
    """
    followers, texts_with = defaultdict(set), Counter()
    for text in texts:
        words = text.encode("utf-8", "replace").lower().split()
        texts_with.update(set(words))
        for word, following in zip(words, [*words[1:], b""]):
            followers[word].add(following)
    return {word: min(len(after), texts_with[word]) for word, after in followers.items() if len(word) <= _LONGEST_WORD}


def _evidence(toxic: int, ordinary: int, share: float) -> float:
    """The log-likelihood ratio statistic for a word that is more common in toxic texts, else 0."""
    both = toxic + ordinary
    if toxic <= both * share:
        return 0.0
    rest = ordinary * np.log(ordinary / (both * (1 - share))) if ordinary else 0.0
    return 2 * (toxic * np.log(toxic / (both * share)) + rest)


def fit_dictionaries(sample: LabelledTexts) -> CompressionModel:
    """Fill the dictionaries from three quarters of the sample and calibrate on the rest."""
    if len(sample.totals) < 2:
        return CompressionModel(b"", b"", np.array([20.0 if sample.totals.get(1) else -20.0, *[0.0] * 6]))
    order = np.random.default_rng(9).permutation(len(sample.texts))
    cut = len(order) * 3 // 4
    by_label: dict = {0: [], 1: []}
    for row in order[:cut]:
        by_label[int(sample.labels[row])].append(sample.texts[row])
    toxic, ordinary = _support(by_label[1]), _support(by_label[0])
    share = len(by_label[1]) / max(cut, 1)
    telling = [w for w in toxic if len(w) > 3 and _evidence(toxic[w], ordinary.get(w, 0), share) >= _EVIDENCE]
    # Both ends of a dictionary work alike; when one is full, the rarest words are left out.
    content = [b" ".join(sorted(words, key=lambda w: (counts[w], w)))[-size:]
               for words, counts, size in ((telling, toxic, _TOXIC_BYTES), (ordinary, ordinary, _ORDINARY_BYTES))]
    rest = order[cut:]
    inputs = document_gains(*content, [sample.texts[row] for row in rest])
    targets = np.array([float(sample.labels[row]) for row in rest])
    weights = _logistic(inputs, targets)
    drawn = max(targets.sum(), 1) / max((1 - targets).sum(), 1)
    weights[0] += np.log(sample.totals[1] / sample.totals[0]) - np.log(drawn)
    return CompressionModel(*content, weights)


def _logistic(inputs: np.ndarray, targets: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton's steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (targets - chance) - ridge * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def toxicity_column(spark: SparkSession, sample: LabelledTexts, text: Column) -> Column:
    """The probability that each whole text is toxic, learned from ``sample``, whose labels are 1 and 0.

    Null and empty texts have no gain and score
    low. With one label only every text gets its side; with none, score 0.
    """
    shared = spark.sparkContext.broadcast(fit_dictionaries(sample))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([shared.value.scores([value.as_py()]) for value in batch] or [np.zeros(0)]))

    return toxicity(text)
