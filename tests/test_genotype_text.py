"""Genotype text rules checked against a direct statement of them on generated GTs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.operators.calls import allele_counts
from allelesieve.sources.vcf_writer import split_cells

token = st.sampled_from(["0", "1", "2", "10", "01", ".", ""])
sep = st.sampled_from(["/", "|"])


@st.composite
def gt_text(draw):
    n = draw(st.integers(1, 4))
    parts = [draw(token)]
    for _ in range(n - 1):
        parts += [draw(sep), draw(token)]
    return "".join(parts)


def printed(gt):
    if gt is None or gt == "":
        return ""
    alleles = re.split(r"[/|]", gt)
    if all(a in (".", "") for a in alleles):
        return "./."
    return ("|" if "|" in gt else "/").join(alleles)


def non_ref(gt):
    return gt is not None and any(a.isdigit() and int(a) > 0 for a in re.split(r"[/|]", gt))


def recoded(gt, k):
    if gt is None:
        return ""
    tokens = re.split(r"([/|])", gt)
    out = []
    for t in tokens:
        if t in ("/", "|"):
            out.append(t)
        elif t == str(k):
            out.append("1")
        elif t.isdigit() and t != "0":
            out.append("0")
        else:
            out.append(t)
    return "".join(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(gt_text(), min_size=1, max_size=40), st.integers(1, 3))
def test_gt_expressions_match_the_rules(spark, gts, k):
    df = spark.createDataFrame([(g,) for g in gts] + [(None,)], "gt string")
    got = df.select(
        "gt", G.print_gt(F.col("gt")).alias("p"), G.has_non_ref(F.col("gt")).alias("n"),
        G.recode_gt(F.col("gt"), F.lit(k)).alias("r"),
    ).collect()
    for row in got:
        assert row["p"] == printed(row["gt"]), row["gt"]
        assert row["n"] == non_ref(row["gt"]), row["gt"]
        assert row["r"] == recoded(row["gt"], k), row["gt"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(gt_text(), min_size=1, max_size=6), min_size=1, max_size=12), st.integers(1, 3),
       st.sampled_from(["GT", "GT:AD", "AD:GT"]))
def test_whole_line_recode_matches_cells(spark, lines, k, fmt):
    def cell(g):
        return {"GT": g, "GT:AD": f"{g}:3,4", "AD:GT": f"3,4:{g}"}[fmt]

    rows = [("\t".join(cell(g) for g in gts), fmt) for gts in lines]
    df = spark.createDataFrame(rows, "calls string, format string")
    got = df.select(G.recode_line_gts(F.col("calls"), F.col("format"), F.lit(k)).alias("r")).collect()
    for gts, row in zip(lines, got):
        assert row["r"] == [recoded(g, k) for g in gts]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["", "0", "./.", "0/1:3,4", "1|1", ":5"]), min_size=1, max_size=6),
                min_size=1, max_size=12))
def test_line_gt_texts_keep_every_cell(spark, lines):
    """Empty cells anywhere (also first) keep their place in the per-line GT list."""
    df = spark.createDataFrame([("\t".join(cells), "GT:AD") for cells in lines], "calls string, format string")
    got = df.select(G.line_gt_texts(F.col("calls"), F.col("format")).alias("g")).collect()
    for cells, row in zip(lines, got):
        assert row["g"] == [c.split(":")[0] for c in cells]


def test_cells_are_cut_to_one_alt_by_declared_number(spark):
    # Made up: plain lines that stay as they are, genotypes that one ALT doesn't explain, and a second ALT.
    cases = [("GT:AD:PL", 1, 1, "0/1:3,4:1,2,3\t./.", "0/1:3,4:1,2,3\t./."), ("GT:AD", 1, 1, "0/2:3,4\t1|10:5", "0/0:3,4\t1|0:5"),
             ("AD:GT", 1, 1, "3,4:2/1\t:0/0", "3,4:0/1\t:0/0"), ("GT:AD:PL", 2, 2, "1/2:3,4,5:1,2,3,4,5,6\t\t2", "0/1:3,5:1,4,6\t\t1")]
    rows = spark.createDataFrame(cases, "format string, k int, n int, calls string, wanted string")
    numbers = F.create_map(*map(F.lit, ("AD", "R", "PL", "G")))
    found = rows.select("wanted", split_cells(F.col("calls"), F.col("format"), numbers, F.col("k"), F.col("n")).alias("cut")).collect()
    assert [r.cut for r in found] == [r.wanted for r in found]


def test_genotypes_are_counted_as_whole_cells(spark):
    rows = spark.createDataFrame([("GT:AD", "\t1:1\t1/1:1\t11:1\t0|1"), ("AD:GT", "1:0/1\t1\t1:."), ("AD", "1"), ("GT", "")], "format string, calls string")
    one, missing = G.count_gts("calls", "format", r"(?:[^\t]*[/|])?1(?:[/|][^\t]*)?", "[.]")
    assert [tuple(r) for r in rows.select(one, missing).collect()] == [(3, 0), (1, 1), (0, 0), (0, 0)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.one_of(gt_text(), st.sampled_from(["..", "./..", "1\n"])), min_size=1, max_size=8), min_size=1, max_size=30),
       st.sampled_from(["GT:AD", "AD:GT"]))
def test_alleles_are_counted_over_a_whole_line(spark, lines, fmt):
    texts = ["\t".join(f"{g}:1" if fmt == "GT:AD" else f"1:{g}" for g in gts) for gts in lines]
    rows = [("a", i, fmt, text, ",".join("ACGTACGTAC")) for i, text in enumerate(texts)]
    records = spark.createDataFrame(rows, "shard_id string, line_no long, format string, calls string, alt string")
    counts = allele_counts(records, spark.createDataFrame([("a", "")], "shard_id string, sample_line string"), ("alt",))
    for r in counts.where("alt_idx in (1, 2, 10)").collect():
        cells = [re.split("[/|]", g) for g in lines[r.line_no]]
        copies = [c.count(str(r.alt_idx)) for c in cells]
        known = [sum(a not in (".", "") for a in c) for c in cells]
        assert (r.carrier_count, r.allele_count, r.called_samples, r.called_alleles) == (sum(map(bool, copies)), sum(copies), sum(map(bool, known)), sum(known))


def test_lines_without_genotypes_count_no_alleles(spark):
    rows = [("a", 1, "GT", None, "C"), ("a", 1, None, "0/1", "C"), ("a", 2, "AD", "1", "C"), ("b", 1, "GT", "", "C"), ("b", 1, "GT", "1", None)]
    records = spark.createDataFrame(rows, "shard_id string, line_no long, format string, calls string, alt string")
    counts = allele_counts(records, spark.createDataFrame([("a", "")], "shard_id string, sample_line string"), ("alt",))
    found = counts.select("carrier_count", "allele_count", "called_samples", "called_alleles", "total_samples").collect()
    assert sorted(map(tuple, found), key=str) == [(0, 0, 0, 0, 0)] * 3 + [(0, 0, 0, 0, None)]


def test_depths_and_numbers_read_missing_and_malformed_elements_as_zero(spark):
    texts = {"3,4": ([3, 4], 0), "12": ([12], 12), ".": ([0], 0), "": ([0], 0), "1,.": ([1, 0], 0), ",5": ([0, 5], 0), "x,2,.": ([0, 2, 0], 0),
             "1.5": ([0], 1), "-4,+5": ([-4, 5], 0), None: ([0], 0)}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", G.depth_list(F.col("t"), F.lit(True)).alias("ad"), G.int_field(F.col("t")).alias("n")).collect()
    assert {r.t: (r.ad, r.n) for r in got} == texts
