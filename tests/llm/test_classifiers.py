"""Language, quality and toxicity classifiers, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from allelesieve.llm.compression_toxicity import fit_dictionaries, toxicity_column
from allelesieve.llm.language_codes import codewords, fit_codes, identify, language_column
from allelesieve.llm.quality_embeddings import fit_subwords, quality_column
from allelesieve.llm.samples import LabelledTexts, balanced_sample

SYLLABLES = {"aa": "ba ke mi lo tu ran sel".split(), "bb": "schu wer gnt pfo zei ch".split(), "cc": "ción ñe rra oll ito".split()}
# Insults made up for the test.
INSULTS = ("grumblefop", "snazzlewit", "dorkelbrand")


def prose(rng: random.Random, kind: str = "aa", words: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 3))) for _ in range(words))


def sample(pairs: list) -> LabelledTexts:
    texts, labels = zip(*pairs)
    return LabelledTexts(list(texts), list(labels), {label: labels.count(label) for label in sorted(set(labels))})


def odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "ba ke mi " * 50_000), (4, "ba ke mi " * 50_000), (5, "12 34"), (None, "ba ke")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("a clashing column"))


@pytest.mark.parametrize("classes", [1, 2, 4, 5, 9, 30])
def test_codewords_differ(classes):
    codes = codewords(classes)
    assert codes.shape[0] == classes
    assert len({tuple(row) for row in codes.tolist()}) == classes
    if classes > 1:
        assert min(np.sum(a != b) for i, a in enumerate(codes) for b in codes[:i]) >= (1 if classes == 2 else 2)


def test_language_on_unseen_texts(spark):
    rng = random.Random(1)
    model = fit_codes(sample([(prose(rng, kind), kind) for kind in SYLLABLES for _ in range(60)]))
    unseen = [(prose(rng, kind, 20), kind) for kind in SYLLABLES for _ in range(50)]
    found = identify(model, [text for text, _ in unseen])
    assert np.mean([f["language"] == kind for f, (_, kind) in zip(found, unseen)]) >= 0.98
    assert all(0 <= f["score"] <= 1 for f in found)
    rows = odd_rows(spark)
    got = rows.select("doc_id", language_column(spark, sample([(prose(rng, k), k) for k in SYLLABLES] * 5), F.col("text")).alias("f")).collect()
    assert len(got) == 7
    assert {r.doc_id: r.f.language for r in got if r.doc_id in (1, 2, 3, 5)} == dict.fromkeys((1, 2, 3, 5), "und")
    assert rows.select(language_column(spark, LabelledTexts([], [], {}), F.col("text")).alias("f")).where("f.language != 'und'").isEmpty()


def test_quality_on_unseen_texts(spark):
    rng = random.Random(2)
    good = lambda: prose(rng)
    bad = lambda: rng.choice([prose(rng).upper() + "!!", " ".join(w for w in prose(rng, words=5).split() for _ in range(20))])
    fitted = sample([(good(), 1) for _ in range(150)] + [(bad(), 0) for _ in range(150)])
    model = fit_subwords(fitted)
    assert np.mean(model.scores([good() for _ in range(60)]) >= 0.5) >= 0.95
    assert np.mean(model.scores([bad() for _ in range(60)]) < 0.5) >= 0.95
    scores = [r.s for r in odd_rows(spark).select(quality_column(spark, fitted, F.col("text")).alias("s")).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    assert fit_subwords(sample([("ba", 1)])).scores([None])[0] > 0.99


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(3)
    calm = lambda: prose(rng, words=100)

    def rude() -> str:
        words = calm().split()
        for _ in range(4):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        return " ".join(words)

    fitted = sample([(rude(), 1) for _ in range(150)] + [(calm(), 0) for _ in range(150)])
    model = fit_dictionaries(fitted)
    assert np.mean(model.scores([rude() for _ in range(60)]) >= 0.5) >= 0.9
    assert np.mean(model.scores([calm() for _ in range(60)]) < 0.5) >= 0.9
    scores = [r.s for r in odd_rows(spark).select(toxicity_column(spark, fitted, F.col("text")).alias("s")).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    assert fit_dictionaries(LabelledTexts([], [], {})).scores(["ba"])[0] < 0.01


def test_sample_is_balanced_and_bounded(spark):
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    labels = documents.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    drawn = balanced_sample(documents, labels, "quality", most=400)
    assert drawn.totals == {0: 300, 1: 2700}
    assert 320 <= len(drawn.texts) <= 400 and 130 <= drawn.labels.count(0) <= 270
    assert balanced_sample(documents.limit(0), labels, "quality").texts == []


def test_sample_is_the_same_however_rows_are_partitioned(spark):
    rows = [(i // 2, f"text {i}") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(7, 0)], "doc_id int, label int")
    drawn = [balanced_sample(spark.createDataFrame(rows, "doc_id int, text string").repartition(n), labels.repartition(n), "label", most=50)
             for n in (1, 7)]
    assert drawn[0].texts == drawn[1].texts and drawn[0].labels == drawn[1].labels and 0 < len(drawn[0].texts) <= 50
