"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit of the codewords one binary
classifier reads hashed byte n-grams of the text. The language whose codeword
fits all the classifiers' margins best is chosen, so that a few wrong bits are
corrected. A text whose two best languages fit about equally well is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from allelesieve.llm.samples import LabelledTexts
from allelesieve.llm.texts import gram_counts

GRAM_SIZES = (1, 2, 3)
_BUCKET_BITS = 12
UNDETERMINED = "und"
AMBIGUOUS_GAP = 0.2
_SCHEMA = "language string, score double, ambiguous boolean"


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 a class, with rows far apart and no column that is constant.

    Up to five classes get every way to split them in two; more get the random
    code whose closest two rows differ most.
    """
    if classes <= 5:
        columns = [c for c in product((1, -1), repeat=classes) if c[0] == 1 and -1 in c]
        return np.array(columns, np.float32).reshape(-1, classes).T
    bits = 10 * int(np.ceil(np.log2(classes)))
    rng = np.random.default_rng(11)
    codes = (np.where(rng.random((classes, bits)) < 0.5, 1, -1).astype(np.float32) for _ in range(200))
    return max(codes, key=lambda c: -np.max(c @ c.T - bits * np.eye(classes) * 2))


@dataclass(frozen=True)
class CodeModel:
    """Weights of the bit classifiers, the codewords, and how far each bit is trusted."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, texts: list[str | None]) -> np.ndarray:
        """The weighted logistic loss of every language's codeword for each text."""
        margins = _features(texts) @ self.weights
        each = np.logaddexp(0, -margins[:, None, :] * self.codes[None])
        return (each * self.trust).sum(axis=2) / max(self.trust.sum(), 1e-9)


def _features(texts: list[str | None]) -> np.ndarray:
    vectors = gram_counts(texts, GRAM_SIZES, _BUCKET_BITS)
    np.sqrt(vectors, out=vectors)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors


def fit_codes(sample: LabelledTexts, epochs: int = 30, rate: float = 2.0) -> CodeModel:
    """Fit the bit classifiers by stochastic gradient descent; a tenth of the sample sets the bits' weights."""
    languages = sorted(sample.totals)
    codes = codewords(len(languages))
    # Short texts are rare in the corpus but hardest, so each text also trains by its opening.
    texts = sample.texts + [t[:60] for t in sample.texts]
    numbers = [languages.index(label) for label in sample.labels] * 2
    inputs, bits = _features(texts), codes[numbers]
    rng = np.random.default_rng(5)
    order = rng.permutation(len(texts))
    audit, order = order[: len(order) // 10], order[len(order) // 10 :]
    weights = np.zeros((inputs.shape[1], codes.shape[1]), np.float32)
    for epoch in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            wrong = bits[rows] / (1 + np.exp(bits[rows] * (inputs[rows] @ weights)))
            weights += rate * (1 - epoch / epochs) * (inputs[rows].T @ wrong) / np.sqrt(len(rows))
    missed = (inputs[audit] @ weights * bits[audit] <= 0).mean(axis=0) if len(audit) else np.zeros(codes.shape[1])
    return CodeModel(languages, codes, weights, np.log((1.01 - missed) / (0.01 + missed)).clip(0.01))


def identify(model: CodeModel, texts: list[str | None]) -> list[dict]:
    """Language, score and ambiguity of each text; without a letter it is undetermined, with score 0."""
    fit = -model.losses(texts) if model.languages else np.zeros((len(texts), 1))
    ranked = np.sort(fit, axis=1)
    share = np.exp(4 * (fit - ranked[:, -1:]))
    scores = 1 / share.sum(axis=1)
    gap = ranked[:, -1] - ranked[:, -2] if fit.shape[1] > 1 else np.ones(len(texts))
    lettered = [bool(model.languages and text and any(map(str.isalpha, text))) for text in texts]
    return [{"language": model.languages[best], "score": float(score), "ambiguous": bool(near < AMBIGUOUS_GAP)}
            if known else {"language": UNDETERMINED, "score": 0.0, "ambiguous": True}
            for best, score, near, known in zip(fit.argmax(axis=1), scores, gap, lettered)]


def language_column(spark: SparkSession, sample: LabelledTexts, text: Column) -> Column:
    """A struct of ``language``, ``score`` and ``ambiguous`` for each whole text, learned from ``sample``.

    Without labelled texts every result is undetermined. Null texts, and texts
    without a letter, are undetermined too.
    """
    model = fit_codes(sample) if sample.texts else CodeModel([], *[np.zeros((0, 0), np.float32)] * 3)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_SCHEMA)
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])
        for batch in batches:
            found = []
            for start in range(0, len(batch), 500):
                found += identify(shared.value, batch[start : start + 500].to_pylist())
            yield pa.array(found, kind)

    return language(text)
