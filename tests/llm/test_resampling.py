"""Importance resampling against a plain Python version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from allelesieve.llm.target_resampling import draw_like_target, kth_key

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {n: n + 32 for n in range(65, 91)}


def features(text: str | None, longest: int) -> list[str]:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(rows: list, target: list, percent: int, min_words: int, longest: int, buckets: int = 10_000) -> dict:
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, text in rows for f in features(text, longest))
    t = Counter(bucket(f) for text in target for f in features(text, longest))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    found = {}
    for doc_id, text in rows:
        own = features(text, longest)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        found[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-found[i][2], i) for i, text in rows if len(features(text, 1)) >= min_words)
    for rank, (_, i) in enumerate(able[: len(able) * percent // 100], 1):
        found[i][3] = rank
    return found


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_brute_force(spark, longest):
    texts = [None, "", "!!! ...", "Éa ÉA x-ray X", "one word", "long " * 30_000]
    texts += [f"Alpha beta{n % 7} gamma {n} delta-{n % 3} omega" for n in range(200)]
    rows, target = list(enumerate(texts)), ["alpha beta3 omega", None, "gamma delta"]
    documents = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, score string")
    wanted = brute_force(rows, target, 30, 2, longest)
    found = draw_like_target(documents, spark.createDataFrame([(t,) for t in target], "text string"), 30, 2, longest_run=longest)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == wanted


def test_repeated_rows_null_ids_and_empty_tables(spark):
    target = spark.createDataFrame([("b c",)], "text string")
    documents = spark.createDataFrame([(1, "a b c d")] * 6 + [(None, "a b")] * 4, "doc_id long, text string")
    found = draw_like_target(documents, target, 50, 1).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 10
    assert draw_like_target(documents.limit(0), target, 50, 1).count() == 0
    assert draw_like_target(documents, target.limit(0), 50, 1).where("rank is not null").count() == 5


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 40), min_size=1, max_size=150), data=st.data())
def test_selection_finds_every_key(spark, values, data):
    k = data.draw(st.integers(1, len(values)))
    keys = spark.createDataFrame([(v,) for v in values], "v long").select(F.struct("v").alias("key"))
    assert keys.where(F.col("key") == kth_key(keys, k)).first().key.v == sorted(values)[k - 1]
    assert kth_key(keys, len(values) + 1) is None
