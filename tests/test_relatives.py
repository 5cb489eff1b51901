"""Relatives are found across blocks and shards, and left out of the counts. All rows are made up for the tests."""

from __future__ import annotations

import random

from allelesieve.operators import kinship
from allelesieve.operators.kinship import related_pairs
from allelesieve.plans.relatives import unrelated_prevalence
from allelesieve.sources.tables import CohortTables
from tests.cohort_fixture import SCHEMAS, annotation, list_rows, record, shard_row, write_tables

PEOPLE = ["amy", "bob", "cat", "dan", "eli", "same_as_bob", "unseen"]


def _kinship(a: list[str], b: list[str]) -> float:
    known = [(x, y) for x, y in zip(a, b) if "." not in x + y]
    hets = sum((x == "0/1") + (y == "0/1") for x, y in known)
    apart = sum({x, y} == {"0/0", "1/1"} for x, y in known)
    return (sum(x == y == "0/1" for x, y in known) - 2 * apart) / hets if hets else 0


def test_relatives_are_found_and_left_out(spark, scratch):
    draw = random.Random(5)
    lines = [[draw.choice(["0/0", "0/0", "0/1", "1/1", "./."]) for _ in PEOPLE] for _ in range(60)]
    for cells in lines:
        cells[5], cells[6] = cells[1], "./."
    records = [record("b" if n % 2 else "a", n, "chr1", 100 + n, "A", "G", ".", "GT", cells[::-1] if n % 2 else cells) for n, cells in enumerate(lines)]
    ignored = [record("a", 90, "chrX", 5, "A", "G", ".", "GT", ["0/1"] * 7), record("a", 91, "chr1", 5, "A", "G,T", ".", "GT", ["0/1"] * 7)]
    folder = write_tables(spark, scratch, cohort_records=records + ignored, cohort_shards=[shard_row("a", PEOPLE), shard_row("b", PEOPLE[::-1])],
                          annotation_records=[annotation(1, "1", 100, "A", "G", "Pathogenic", "BRCA1:672")], gene_lists=list_rows("panel", ["BRCA1"]))
    t = CohortTables(spark, folder)
    columns = {name: [cells[i] for cells in lines] for i, name in enumerate(PEOPLE)}
    for threshold in (0.177, 0.01):
        wanted = {(a, b): k for a in PEOPLE for b in PEOPLE if a < b and (k := _kinship(columns[a], columns[b])) >= threshold}
        assert ("bob", "same_as_bob") in wanted
        assert {(r["sample"], r.other): r.kinship for r in related_pairs(t.records, t.shards, threshold, size=2).collect()} == wanted

    [row] = unrelated_prevalence(t, f"{scratch}/out", threshold=0.4).collect()
    carried = [sum("1" in x for x in cells) for cells in (lines[0], lines[0][:5] + lines[0][6:])]
    assert (row.total_samples, row.total_unrelated) == (7, 6)
    assert [row.carrier_count, row.carriers_unrelated] == carried
    assert [(r["sample"], r.other) for r in spark.read.parquet(f"{scratch}/out/related_pairs").collect()] == [("bob", "same_as_bob")]


def test_lines_counted_in_parts(spark, monkeypatch):
    """Seven lines in four parts find the same relatives as in one."""
    lines = [record("a", i, "chr1", i, "A", "G", ".", "GT", [("0/1", "0/0", "1/1")[(i * k) % 3] for k in (1, 1, 2)]) for i in range(1, 8)]
    records, shards = (spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (
        ("cohort_records", lines), ("cohort_shards", [shard_row("a", ["p", "q", "r"])])))
    whole = kinship.related_pairs(records, shards, 0.01).collect()
    monkeypatch.setattr(kinship, "LINES", 2)
    assert kinship.related_pairs(records, shards, 0.01).collect() == whole and [(r["sample"], r.other) for r in whole] == [("p", "q")]
