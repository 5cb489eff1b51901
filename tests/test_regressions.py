"""Lines without genotypes, sites on many contigs, exports to file: paths, and stale exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from allelesieve.operators.pruning import bounded_site_ranges, range_predicate
from allelesieve.plans import cohort, screening
from allelesieve.runtime import bounded_broadcast
from tests.cohort_fixture import annotation, list_rows, record, rules_rows, shard_row, write_tables

SAMPLES = ["s1", "s2", "s3"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two kept lines in shard a, one of them without GT; nothing kept in shards b and c."""
    files = [(1, "a", "variants", "p", 2, None), (2, "a", "samples", "p", 3, None), (2, "a", "samples", "p", 3, None),
             (3, "b", "variants", "p", 0, None), (4, "b", "samples", "p", 0, None), (5, "c", "variants", "p", 0, None),
             (6, "gone", "variants", "p", None, None), (7, "gone", "samples", "p", 1, None)]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("regressions")),
        cohort_shards=[shard_row(s, SAMPLES) for s in "abc"],
        cohort_records=[record("a", 1, "chr1", 100, "A", "G", ".", "GT", ["0/1", "0/0", "./."]),
                        record("a", 2, "chr1", 200, "C", "T", ".", "AD", ["1,2", "3,4", "."]),
                        record("b", 1, "chr2", 100, "A", "G", ".", "GT", ["0/1", "0/0", "1/1"])],
        annotation_records=[annotation(1, "1", 100, "A", "G", "Pathogenic", "BRCA1:672", "SO:0001587|nonsense"),
                            annotation(2, "1", 200, "C", "T", "Pathogenic", "BRCA1:672", "SO:0001587|nonsense")],
        gene_lists=list_rows("panel", ["BRCA1"]) + list_rows("recessive", ["MUTYH"]),
        gene_rules=rules_rows([("BRCA1", "any")]), exported_files=files)


def test_line_without_genotypes_counts_zero(spark, tables):
    for job in (cohort.allele_prevalence, screening.pathogenic_prevalence):
        row = job(spark, tables).where("pos = 200").first()
        assert (row.carrier_count, row.called_samples, row.allele_count) == (0, 0, 0)
    row = cohort.allele_frequency(spark, tables).where("shard_id = 'a' and line_no = 2").first()
    assert (row.called_alleles, row.allele_freq) == (0, None)
    rates = {r["sample"]: (r.cells, r.called, r.non_ref) for r in cohort.sample_call_rate(spark, tables).collect()}
    assert rates == {"s1": (3, 2, 2), "s2": (3, 2, 0), "s3": (3, 1, 1)}


def test_sites_on_many_contigs_are_not_pruned(spark):
    sites = spark.range(300).select(F.concat(F.lit("contig"), "id").alias("chrom"), F.col("id").alias("pos"))
    assert bounded_site_ranges(sites) is None
    assert sites.where(range_predicate(None)).count() == 300
    assert sites.where(range_predicate(bounded_site_ranges(sites.limit(0)))).count() == 0
    assert sites.where(range_predicate(bounded_site_ranges(sites.limit(50)))).count() == 50


def test_broadcast_depends_on_stored_bytes(spark):
    plan = lambda df: df._jdf.queryExecution().analyzed().toString().lower()
    pairs = spark.range(2000).join(spark.range(2000).withColumnRenamed("id", "other"), F.col("id") == F.col("other"))
    assert "strategy=broadcast" in plan(bounded_broadcast(pairs))
    assert "strategy=broadcast" not in plan(bounded_broadcast(pairs, max_bytes=100))
