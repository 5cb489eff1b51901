"""What a caller's own significance tests would keep, and whose findings they would add or drop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.functions.clinical import COMPAT, REPORTABLE_SIGNIFICANCE, is_reportable_significance
from allelesieve.functions.vcf_fields import info_value
from allelesieve.operators import carriers as CA
from allelesieve.operators.filters import filter_panel
from allelesieve.operators.rules import attach_rules_with, gene_list
from allelesieve.plans.pathogenic import keyed_annotations, pathogenic_alleles
from allelesieve.plans.screening import rules_by_geneinfo
from allelesieve.runtime import reliable_checkpoint
from allelesieve.sources.tables import CohortTables

DEFAULT = "default"


def significance_tests() -> dict[str, Column]:
    """The P/LP test, and three others that laboratories use."""
    default = is_reportable_significance("CLNSIG", COMPAT)
    review, conflicts = info_value("info", "CLNREVSTAT"), F.col("CLNSIGCONF")
    return {
        DEFAULT: default,
        "combined": F.exists(F.split("CLNSIG", "[,/|]"), lambda e: e.isin(*REPORTABLE_SIGNIFICANCE)),
        "reviewed": default & review.isNotNull() & (review != "no_assertion_criteria_provided"),
        "conflicting": F.coalesce(default, F.lit(False)) | conflicts.contains("Pathogenic(") | conflicts.contains("Likely_pathogenic("),
    }


def compare_significance_tests(t: CohortTables, tests: dict[str, Column]) -> DataFrame:
    """Alleles, findings and people that each test keeps, and people gained and lost against ``default``.

    ``tests`` maps names to conditions on a matched annotation: its columns
    CLNSIG, CLNSIGCONF, GENEINFO and MC, or any field of its text ``info``. Each
    annotation is marked with the tests that it passes, so the cohort is read
    once for all of them. One row for each test, also if it keeps nothing.
    """
    passed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    marked = keyed_annotations(t, info=True).withColumn("tests", passed).where(F.size("tests") > 0).drop("info")
    reportable = reliable_checkpoint(filter_panel(marked, gene_list(t.gene_lists, "panel")), "tested-annotations")
    alleles = reliable_checkpoint(pathogenic_alleles(t, reportable=reportable), "tested-alleles")
    kept = alleles.select(F.explode("tests").alias("test")).groupBy("test").agg(F.count("*").alias("alleles"))

    ruled = attach_rules_with(alleles, rules_by_geneinfo(t, reportable=reportable))
    calls = reliable_checkpoint(CA.classify_calls(ruled, t.shards, keep=("tests",)), "tested-calls")
    # A het needs a partner that passes the same test, so each test resolves its own calls.
    found = reduce(DataFrame.unionByName, [
        CA.resolve_compound_hets(calls.where(F.array_contains("tests", name))).select(F.lit(name).alias("test"), "sample")
        for name in tests])
    per_person = reliable_checkpoint(found.groupBy("sample", "test").agg(F.count("*").alias("findings")), "tested-people")
    usual = per_person.where(F.col("test") == DEFAULT).select("sample", F.lit(True).alias("usual"))
    sums = per_person.join(usual, "sample", "left").groupBy("test").agg(
        F.sum("findings").alias("findings"), F.count("*").alias("people"), F.count_if(F.col("usual").isNull()).alias("people_added"))
    names = t.spark.createDataFrame([(name,) for name in tests], "test string")
    counts = names.join(kept, "test", "left").join(sums, "test", "left").fillna(0)
    before = F.lit(usual.count())
    return counts.withColumn("people_dropped", before + F.col("people_added") - F.col("people"))


def significance_test_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the P/LP test with three others on the cohort."""
    return compare_significance_tests(CohortTables(spark, tables_dir), significance_tests())
