"""Variants of panel genes: pairs on different copies, and disruptive ones no annotation lists. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from allelesieve.plans import disruptive, gene_pairs
from allelesieve.sources.tables import CohortTables
from tests.cohort_fixture import annotation, list_rows, record, shard_row, write_tables

PEOPLE = [f"p{i}" for i in range(70)]


def _feature(kind: str, start: int, end: int, transcript: str = "t1") -> tuple:
    return ("chr1", "x", kind, start, end, ".", "+", ".", f'gene_id "g"; transcript_id "{transcript}"; gene_name "MUTYH";')


def _cells(once: set[int], twice: set[int] = frozenset(), unknown: set[int] = frozenset()) -> list[str]:
    return ["./1" if i in unknown else "1/1" if i in twice else "0|1" if i in once else "0/0" for i in range(len(PEOPLE))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Shard b lists the same people backwards, and shard c lacks most of them."""
    lines = [
        record("a", 1, "chr1", 110, "A", "G", ".", "GT", _cells({0, 69}, {1})),
        record("b", 1, "chr1", 120, "C", "T,*", ".", "GT", _cells({0, 69}, {1})[::-1]),
        record("b", 2, "chr1", 130, "C", "T", ".", "GT", _cells({0, 5, 6, 7}, unknown={69})[::-1]),
        record("b", 2, "chr1", 130, "C", "T", ".", "GT", _cells({0, 5, 6, 7}, unknown={69})[::-1]),
        record("b", 3, "chr1", 900, "C", "T", ".", "GT", _cells({0})[::-1]),
        record("c", 1, "chr1", 140, "C", "CAA", ".", "GT", ["0/1"]),
        record("c", 2, "chr1", 200, "G", "GT", ".", "GT", ["0/1"]),
        record("c", 3, "chr1", 201, "G", "T", ".", "GT", ["0/1"]),
        record("c", 4, "chr1", 99, "G", "T", ".", "GT", ["0/1"]),
        record("c", 5, "chr1", 199, "GAC", "G", ".", "GT", ["./."]),
        record("c", 6, "chr1", 150, "CAAA", "C", ".", "GT", ["0/1"]),
        record("c", 7, "chr1", 160, "CA", "C", ".", "GT", ["0/1"]),
    ]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("gene-variants")), cohort_records=lines,
        cohort_shards=[shard_row("a", PEOPLE), shard_row("b", PEOPLE[::-1]), shard_row("c", ["p3"])],
        annotation_records=[annotation(1, "1", 160, "CA", "C", "Benign", "MUTYH:4595")], gene_lists=list_rows("panel", ["MUTYH"]),
        gene_features=[_feature("gene", 100, 800), _feature("exon", 100, 200), _feature("exon", 100, 200), _feature("exon", 300, 800)])


def test_pairs_carried_together(spark, folder):
    got = {(r.pos1, r.pos2): (r.people, r.p_trans) for r in gene_pairs.gene_pair_phase(spark, folder).where("pos2 < 140").collect()}
    # The first two variants always come together. The third is mostly carried without them.
    assert got.keys() == {(110, 120), (110, 130), (120, 130)}
    assert got[110, 120] == (2, 0.0)
    # Of 69 people with both genotypes known, one has one of each, one has the first twice and three have the second once.
    p = 0.5
    for _ in range(5000):
        apart, together = (2 + p) * (3 + p), (1 - p) * (138 - 2 - 2 - 3 + 1 - p)
        p = apart / (apart + together)
    assert got[110, 130] == got[120, 130] == (1, round(p, 2))


def test_small_tiles_give_the_same_pairs(spark, folder):
    t = CohortTables(spark, folder)
    found = [sorted(map(tuple, gene_pairs.pair_phase(t, *sizes).collect())) for sizes in ((512, 4096), (2, 16))]
    assert found[0] == found[1] and len(found[0]) > 3


def test_share_that_iteration_hardly_reaches():
    """Here each step is so much shorter than the last that the iteration seems to stand still before its end."""
    assert gene_pairs.trans_probability(*np.array([[2, 2, 0, 9, 1]], float).T)[0] < 1e-6


def test_trans_probability_follows_the_counts():
    certain = np.array([[0, 10, 0, 0, 4], [0, 10, 5, 5, 1], [10, 10, 3, 0, 2], [3, 3, 3, 3, 3]], float).T
    assert np.allclose(gene_pairs.trans_probability(*certain), [0, 1, 0, 0.5], atol=0.06)


def test_unlisted_disruptive_variants(spark, folder):
    found = disruptive.unlisted_disruptive_variants(spark, folder).collect()
    assert sorted((r.pos, r.alt, r.effect, r.carrier_count, r.called_samples) for r in found) == [
        (140, "CAA", "frameshift", 1, 1), (199, "G", "splice", 0, 0), (201, "T", "splice", 1, 1)]
