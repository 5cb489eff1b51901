"""Properties of the interval operators and the screen on generated input."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from allelesieve.operators import intervals as IV
from allelesieve.plans import screening

interval = st.tuples(st.sampled_from(["chr1", "chr2"]), st.integers(0, 120), st.integers(1, 25), st.sampled_from("ABCDE"))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(c, s, s + n, name) for c, s, n, name in rows]
    return spark.createDataFrame(data, "chrom string, start0 bigint, end bigint, name string")


def bases(rows):
    return {(c, b) for c, s, e in rows for b in range(s, e)}


@SETTINGS
@given(st.lists(interval, min_size=1, max_size=25))
def test_merge_keeps_bases_and_separates_rows(spark, rows):
    merged = [(r["chrom"], r["start0"], r["end"], r["names"]) for r in IV.merge_intervals(frame(spark, rows)).collect()]
    assert bases([(c, s, e) for c, s, e, _ in merged]) == bases([(c, s, s + n) for c, s, n, _ in rows])
    for chrom in {m[0] for m in merged}:
        spans = sorted((s, e) for c, s, e, _ in merged if c == chrom)
        assert all(prev[1] < nxt[0] for prev, nxt in zip(spans, spans[1:]))
    again = IV.merge_intervals(frame(spark, [(c, s, e - s, n) for c, s, e, n in merged])).collect()
    assert sorted((r["chrom"], r["start0"], r["end"]) for r in again) == sorted((c, s, e) for c, s, e, _ in merged)


@SETTINGS
@given(st.lists(interval, min_size=1, max_size=20), st.lists(interval, min_size=1, max_size=8))
def test_overlap_equals_brute_force(spark, left, targets):
    lf = frame(spark, left).withColumnRenamed("name", "shard_id")
    tf = frame(spark, targets)
    want = sorted(
        (name, c, s, s + n) for c, s, n, name in left
        if any(tc == c and ts < s + n and s < ts + tn for tc, ts, tn, _ in targets)
    )
    for bin_size in (16, 1000):
        got = IV.overlapping(lf, tf, bin_size=bin_size)
        assert sorted((r["shard_id"], r["chrom"], r["start0"], r["end"]) for r in got.collect()) == want


@SETTINGS
@given(st.lists(interval, min_size=1, max_size=20), st.lists(interval, min_size=1, max_size=6))
def test_region_coverage_equals_brute_force(spark, ranges, regions):
    merged = IV.merge_intervals(frame(spark, regions))
    region_rows = [(r["chrom"], r["start0"], r["end"]) for r in merged.collect()]
    rf = frame(spark, ranges).withColumnRenamed("name", "shard_id")
    want = {}
    for c, s, e in region_rows:
        hits = [(name, rs, rs + n) for rc, rs, n, name in ranges if rc == c and rs < e and s < rs + n]
        covered = {b for _, rs, re_ in hits for b in range(max(rs, s), min(re_, e))}
        want[(c, s, e)] = (len({h[0] for h in hits}), len(covered), e - s - len(covered))
    got = IV.region_coverage(merged, rf).collect()
    assert {(r["chrom"], r["start0"], r["end"]): (r["shards"], r["covered_bases"], r["uncovered_bases"]) for r in got} == want


def test_screen_does_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted((r["sample"], tuple(r["tags"])) for r in screening.screen_tables(spark, tables).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] and results[0]
