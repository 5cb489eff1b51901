"""Phase of compound hets, panel releases, selected exports and the stored cohort, on rows made up for the tests."""

from __future__ import annotations

import pytest

from allelesieve.plans import review, store
from allelesieve.sources.vcf_writer import split_record_lines
from tests.cohort_fixture import annotation, list_rows, record, rules_rows, shard_row, write_tables

SAMPLES = ["apart", "together", "unphased", "one_line", "other_block"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lines = [record("a", 1, "chr1", 100, "A", "G,T", "AC=3,1;MC=old", "GT:PS", ["0|1:7", "0|1:7", "0/1", "1/2", "0|1:7"]),
             record("a", 2, "chr1", 200, "C", "T", ".", "GT:PS", ["1|0:7", "0|1:7", "0/1", "0/0", "0|1:8"]),
             record("a", 3, "chr1", 50, "C", ".", ".", "GT:PS", ["0/0", "./.", ".", "0/0", "0/0"]),
             record("b", 1, "chr2", 100, "A", "G", ".", "GT", ["0/1"] * 5)]
    sites = [("1", 100, "A", "G"), ("1", 100, "A", "T"), ("1", 200, "C", "T"), ("2", 100, "A", "G")]
    gene = ("chr1", "x", "gene", 90, 210, ".", "+", ".", 'gene_id "g1"; gene_name "MUTYH";')
    rules = rules_rows([("MUTYH", "biallelic"), ("BRCA1", "any"), ("BRCA1", "any")])
    versions = ["2.0", "3", "none"]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("review")),
        cohort_shards=[shard_row(s, SAMPLES) for s in "abc"], cohort_records=lines,
        annotation_records=[annotation(i, *site, "Pathogenic", "BRCA1:672" if site[0] == "2" else "MUTYH:4595", "SO:0001587|nonsense")
                            for i, site in enumerate(sites)],
        shard_intervals=[("a", "chr1", 1, 1000, "+", "a"), ("b", "chr2", 1, 1000, "+", "b"), ("c", "chr1", 1, 1000, "+", "c")],
        gene_features=[gene], gene_lists=list_rows("panel", ["MUTYH", "BRCA1"]),
        gene_rules=[(*row[:7], version, row[8]) for row, version in zip(rules, versions)])


def test_phase_of_two_hets(spark, tables):
    got = {row["sample"]: row.phase for row in review.compound_het_phase(spark, tables).collect()}
    assert got == {"apart": "trans", "together": "cis", "unphased": "unknown", "one_line": "trans", "other_block": "unknown"}


def test_releases_count_new_people_once(spark, tables):
    got = sorted(tuple(row) for row in review.panel_version_impact(spark, tables).collect())
    assert got == [(2.0, 1, 0, 0, 0), (3.0, 1, 5, 5, 5)]


def test_stored_cohort_is_built_once(spark, tables, tmp_path):
    out = str(tmp_path / "store")
    first = sorted(tuple(row) for row in store.cohort_store_build(spark, tables, out).collect())
    assert first == [("a", 3, 4, 50, 200, 10, 2), ("b", 1, 1, 100, 100, 5, 0), ("c", 0, 0, None, None, 0, 0)]
    rows = {(row.line_no, row.alt_idx): (row.info, row.calls.split("\t")[3]) for row in store.read_store(spark, out).where("shard_id = 'a'").collect()}
    assert rows[1, 1] == ("AC=3;MC=old", "1/0") and rows[1, 2] == ("AC=1;MC=old", "0/1") and rows[3, 0] == (".", "0/0")
    assert sorted(tuple(row) for row in store.cohort_store_build(spark, tables, out).collect()) == first
    assert store.read_store(spark, out).count() == 5


def test_written_annotation_replaces_the_lines_own(spark, tables):
    from allelesieve.plans.pathogenic import pathogenic_alleles
    from allelesieve.sources.tables import CohortTables

    t = CohortTables(spark, tables)
    line = split_record_lines(pathogenic_alleles(t), t.shards).where("shard_id = 'a' and line_no = 1 and alt_idx = 1").first().line
    assert line.split("\t")[7] == "AC=3;CLNSIG=Pathogenic;GENEINFO=MUTYH:4595;MC=SO:0001587|nonsense"
