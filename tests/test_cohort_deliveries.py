"""Worked-out answers for lines with missing cells, haploid lists, own significance tests, redelivered shards and VCF releases.

All rows are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from allelesieve.operators.records import shard_digests
from allelesieve.plans import carrier_bitmaps, cohort, screening, vcf_release
from allelesieve.plans.release_impact import compare_releases
from allelesieve.plans.store import read_store, store_cohort
from allelesieve.sources.tables import CohortTables
from tests.cohort_fixture import HEADER, annotation, list_rows, record, rules_rows, shard_row, write_tables

PEOPLE = ["ann", "ben", "eve"]
HAPLOID = HEADER + '\n##FORMAT=<ID=PL,Number=G,Type=Integer,Description="">'


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Shard b lists the people in another order, shard c lists others, shard d is empty."""
    return write_tables(
        spark, str(tmp_path_factory.mktemp("deliveries")),
        cohort_shards=[shard_row("a", PEOPLE, HAPLOID), shard_row("b", ["eve", "ann", "ben"], HAPLOID),
                       shard_row("c", ["joe"], HAPLOID), shard_row("d", PEOPLE, HAPLOID)],
        cohort_records=[record("a", 1, "chr2", 100, "A", "G,T", "AN=7,9;AC=1,2", "GT:PL", ["2:0,10,20", "0/1:1,2,3,4,5,6"]),
                        record("b", 1, "chr1", 300, "C", "T", "AC=1", "GT", ["1/1", "0|1", "."]),
                        record("b", 2, "chr1", 200, "C", "T", ".", "GT", ["0/0", "0/1", "0/0"]),
                        record("c", 1, "chr1", 100, "G", "C", ".", "GT", ["0/1"])],
        annotation_records=[annotation(1, "2", 100, "A", "T", "Pathogenic", "BRCA1:672"),
                            annotation(2, "1", 300, "C", "T", "Pathogenic", "BRCA1:672", "SO:0001587|nonsense"),
                            annotation(3, "1", 200, "C", "T", "Uncertain_significance", "BRCA1:672", extra="CLNREVSTAT=expert"),
                            annotation(4, "1", 100, "G", "C", "Likely_pathogenic", "BRCA1:672")],
        gene_lists=list_rows("panel", ["BRCA1"]), gene_rules=rules_rows([("BRCA1", "single_site"), ("brca1 ", "any")]))


def test_haploid_lists_keep_two_genotypes(spark, folder, scratch):
    store_cohort(CohortTables(spark, folder), scratch)
    rows = read_store(spark, scratch).where("shard_id = 'a'").orderBy("alt_idx").select("calls").collect()
    assert [r.calls.split("\t") for r in rows] == [["0:0,10", "0/1:1,2,3"], ["1:0,20", "0/0:1,4,6"]]


def test_rule_comes_from_the_gene_s_last_row_in_any_case(spark, folder):
    # The last row, spelled in lower case, reports any carrier; the first one only a single site.
    found = {r["sample"] for r in screening.cohort_screen_findings(spark, folder).collect()}
    assert found == {"ann", "eve", "joe"}


def test_bitmaps_count_like_the_genotypes(spark, folder):
    wanted = sorted(map(tuple, cohort.allele_prevalence(spark, folder).collect()))
    columns = cohort.allele_prevalence(spark, folder).columns
    assert sorted(map(tuple, carrier_bitmaps.stored_allele_prevalence(spark, folder).select(*columns).collect())) == wanted
    # ann carries two alleles and counts once.
    assert [tuple(r) for r in carrier_bitmaps.gene_carrier_union(spark, folder).collect()] == [("BRCA1", 3, 3)]


def test_releases_are_compared_from_the_store(spark, folder, scratch):
    new = CohortTables(spark, folder)
    older = new.annotations.where("variation_id != 2").withColumn("info", F.regexp_replace("info", "Uncertain_significance", "Pathogenic"))
    old = CohortTables.from_frames(spark, {"annotation_records": older}, tables_dir=folder)
    store_cohort(new, f"{scratch}/store")
    found = compare_releases(old, new, f"{scratch}/store", f"{scratch}/out").collect()
    assert sorted((r["sample"], r.chrom, r.pos, r.change, r.CLNSIG_old, r.CLNSIG_new) for r in found) == [
        ("ann", "chr1", 200, "lost", "Pathogenic", "Uncertain_significance"), ("ann", "chr1", 300, "gained", None, "Pathogenic"),
        ("ann", "chr2", 100, "kept", "Pathogenic", "Pathogenic"), ("eve", "chr1", 300, "gained", None, "Pathogenic"),
        ("joe", "chr1", 100, "kept", "Likely_pathogenic", "Likely_pathogenic")]
    people = {r["sample"]: (r.gained, r.lost) for r in spark.read.parquet(f"{scratch}/out/people").collect()}
    assert people == {"ann": (1, 1), "eve": (1, 0)}


def test_release_files_open_as_they_are(spark, folder, scratch):
    t = CohortTables(spark, folder)
    combined = vcf_release.read_release(spark, vcf_release.release_vcfs(t, scratch))
    assert sorted((r.record_no, r.chrom, r.pos, r.alt, r.MC, r.gts) for r in combined.collect()) == [
        (1, "chr1", 300, "T", "SO:0001587|nonsense", ["0|1", ".", "1/1"]), (2, "chr2", 100, "T", None, ["1", "0/0", "./."])]
    files = {f for f in os.listdir(scratch) if f.endswith(".bgz")}
    assert files == {"a.vcf.bgz", "b.vcf.bgz", "c.vcf.bgz", "d.vcf.bgz", "combined_filtered.vcf.bgz"}
    lines = gzip.open(f"{scratch}/d.vcf.bgz", "rt").read().splitlines()
    assert lines[0] == "##fileformat=VCFv4.2" and lines[-1].startswith("#CHROM") and sum("ID=CLNSIG," in x for x in lines) == 1
    lines = gzip.open(f"{scratch}/combined_filtered.vcf.bgz", "rt").read().splitlines()
    assert lines[-3].split("\t")[9:] == PEOPLE and sum(x.startswith("##fileformat") for x in lines) == 1
    assert [r.shard_id for r in spark.read.parquet(f"{scratch}/left_out").collect()] == ["c"]
    written = {f: os.stat(f"{scratch}/{f}").st_mtime_ns for f in files}
    vcf_release.release_vcfs(t, scratch)
    assert {f for f in files if os.stat(f"{scratch}/{f}").st_mtime_ns != written[f]} == {"combined_filtered.vcf.bgz"}


def test_bits_are_set_at_their_places():
    block = carrier_bitmaps.BLOCK
    found = carrier_bitmaps.set_bits(pa.array([[0, 9, 9], [], [block - 1]], pa.list_(pa.int32())))
    assert [int.from_bytes(b.as_py(), "little") for b in found] == [1 | 1 << 9, 0, 1 << block - 1]
