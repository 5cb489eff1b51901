"""The recurrent word model and the scores of whole texts, on texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from allelesieve.llm.gated_model import GatedModel
from allelesieve.llm.text_likelihoods import WordTable, count_words, text_likelihoods, text_words, train_model
from allelesieve.runtime import reliable_checkpoint


@pytest.fixture(scope="module")
def small():
    """A model of six words and a class for others, with values away from their start and in double precision."""
    start = GatedModel.for_counts(np.array([3, 5, 2, 2, 1, 4]), 4, state=3, class_words=2)
    noise = np.random.default_rng(3)
    return GatedModel({name: np.where(abs(v) > 15, v, v + noise.normal(0, 0.3, v.shape)) for name, v in start.p.items()})


def test_gradient_equals_differences(small):
    texts = [np.array([1, 2, 6, 3, 0]), np.array([4, 1, 0])]
    found, words = small.gradients([(step, target) for _, step, _, target in small._read(texts)])
    full = np.zeros_like(small.p["inputs"])
    full[words] = found["inputs"]
    for name, gradient in (found | {"inputs": full}).items():
        values = small.p[name].reshape(-1)
        for at in range(values.size):
            kept, sides = values[at], []
            for step in (1e-5, -1e-5):
                values[at] = kept + step
                sides.append(small.log_likelihoods(texts).sum())
            values[at] = kept
            assert (sides[0] - sides[1]) / 2e-5 / 8 == pytest.approx(gradient.reshape(-1)[at], abs=1e-7)


def test_next_words_share_one_probability(small):
    whole = lambda last: small.log_likelihoods([np.array([2, 5, last])])[0] - small.log_likelihoods([np.array([2, 5])])[0]
    assert sum(math.exp(whole(word)) for word in range(7)) == pytest.approx(1)


def test_state_crosses_windows_and_batches(small, monkeypatch):
    texts = [np.array(random.Random(n).choices(range(7), k=40 * n + 1)) for n in range(5)]
    alone = [small.log_likelihoods([text])[0] for text in texts]
    monkeypatch.setattr("allelesieve.llm.gated_model._SCORED_TOKENS", 7)
    assert small.log_likelihoods(texts) == pytest.approx(alone)


def test_base_equals_brute_force_and_model_learns_order(spark):
    rng = random.Random(1)
    # Every second word follows from the one before it, which word counts can't tell.
    pairs = [f"a{n} b{n}" for n in range(20)]
    rows = [(n, " ".join(rng.choices(pairs, k=60)) + f" only{n}") for n in range(900)]
    odd = [(900, None), (901, ""), (902, " \t\n"), (903, "A1 B1 É"), (904, "x" * 5000), (905, "a1 b1 " * 20_000), (None, "a1"), (903, "A1 B1 É")]
    documents = spark.createDataFrame([(*row, "clash") for row in rows + odd], "doc_id long, text string, score string")
    found = text_likelihoods(documents, F.col("doc_id") % 5 != 0).collect()
    counts = Counter(w for i, text in rows + odd if i is not None and i % 5 for w in [*text_words(text), None])
    total = sum(counts.values())
    base = lambda text: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*text_words(text), None])
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == sorted(
        (i or -1, len(text_words(t)) + 1, sum(counts[w] > 0 for w in [*text_words(t), None]), total, round(base(t), 3))
        for i, t in rows + odd)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_every_training_word_is_learned_once(spark, monkeypatch):
    learned = []

    def kept(df, purpose):
        stored = reliable_checkpoint(df, purpose)
        learned.append(stored.agg(F.sum("words")).first()[0])
        return stored

    monkeypatch.setattr("allelesieve.llm.text_likelihoods.reliable_checkpoint", kept)
    documents = spark.createDataFrame([(n, "a " * n, n % 4 > 0) for n in range(200)], "doc_id long, text string, used boolean")
    table = WordTable.of(count_words(documents, "text", "used"), 150)
    train_model(documents, "text", "used", table)
    assert sum(learned) == table.tokens == sum(n + 1 for n in range(200) if n % 4)


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.n_known, r.train_tokens, r.base_score) for r in text_likelihoods(documents, F.lit(None).cast("boolean")).collect()] == [(0, 0, 0)] * 2
    assert text_likelihoods(documents.limit(0), F.lit(True)).count() == 0
