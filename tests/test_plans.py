"""Plan shape: pruned scans, no per-row Python, filters below the sample explode."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from allelesieve.functions.clinical import COMPAT
from allelesieve.operators.calls import sample_table
from allelesieve.operators.samples import in_cohort_order
from allelesieve.plans import cohort, screening
from allelesieve.plans.cohort_changes import person_fingerprints
from allelesieve.plans.pathogenic import kept_lines, pathogenic_alleles
from allelesieve.sources.tables import CohortTables


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def cohort_read_schemas(text: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [re.search(r"ReadSchema: (.*)", b).group(1) for b in blocks
            if b.startswith("Scan parquet") and "cohort_records" in b]


def test_variant_table_reads_no_genotypes(spark, sf_small):
    schemas = cohort_read_schemas(plan_text(cohort.variant_table(spark, sf_small)))
    assert len(schemas) == 1 and "calls" not in schemas[0] and "format" not in schemas[0]


def test_screen_scans_cohort_once_without_python_rows(spark, sf_small):
    text = plan_text(screening.screen_tables(spark, sf_small))
    assert len(cohort_read_schemas(text)) == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_sites_are_filtered_before_samples_are_exploded(spark, sf_small):
    t = CohortTables(spark, sf_small)
    samples = sample_table(kept_lines(pathogenic_alleles(t, COMPAT)), t.shards, dense=True)
    tree = plan_text(samples, "simple")
    explode_cells = next(i for i, ln in enumerate(tree.splitlines()) if "posexplode(split(calls" in ln)
    site_join = next(i for i, ln in enumerate(tree.splitlines()) if "BroadcastHashJoin [chrom" in ln)
    assert explode_cells < site_join, "the cell explode must sit above (after) the site join"
    assert "BatchEvalPython" not in tree


def test_calls_are_named_by_line_and_typed_in_generated_code(spark, sf_small):
    tree = plan_text(cohort.sample_table_dense(spark, sf_small), "simple").splitlines()
    explode_cells = next(i for i, ln in enumerate(tree) if "posexplode(split(calls" in ln)
    assert not any("Join" in ln for ln in tree[:explode_cells]), "names are looked up once per line, before its cells are exploded"
    assert not any("lambda" in ln for ln in tree[:explode_cells])


@pytest.mark.parametrize("job", [cohort.allele_prevalence, cohort.allele_frequency])
def test_alleles_are_counted_without_a_step_for_each_genotype(spark, sf_small, job):
    tree = plan_text(job(spark, sf_small), "simple").splitlines()
    lines = next(i for i, ln in enumerate(tree) if "regexp_replace(calls" in ln)
    assert not any("lambda" in ln for ln in tree[:lines])


def test_reordering_splits_a_line_once_and_not_for_each_person(spark):
    lines = spark.createDataFrame([("0/1\t\t1/1", [2, 0, 1, 5])], "calls string, order array<int>")
    moved = lines.select(in_cohort_order(F.col("calls"), F.col("order")).alias("moved"))
    assert moved.first().moved == "1/1\t0/1\t./.\t./."
    assert plan_text(moved, "simple").count("split(calls") == 1


def test_fingerprints_hash_a_line_before_its_people_are_exploded(spark, sf_small):
    t = CohortTables(spark, sf_small)
    tree = plan_text(person_fingerprints(t.records, t.shards), "simple").splitlines()
    explode_people = next(i for i, ln in enumerate(tree) if "posexplode(split(gts" in ln)
    assert not any("alt#" in ln for ln in tree[: explode_people + 1])


def test_prevalence_broadcasts_the_annotation_side(spark, sf_small):
    text = plan_text(screening.panel_prevalence(CohortTables(spark, sf_small)))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text
    assert len(cohort_read_schemas(text)) == 1


def test_reportable_sites_reach_the_cohort_scan(spark, sf_small):
    text = plan_text(screening.panel_prevalence(CohortTables(spark, sf_small)))
    blocks = [b for b in re.split(r"\n\(\d+\) ", text) if b.startswith("Scan parquet") and "cohort_records" in b]
    pushed = re.search(r"PushedFilters: (.*)", blocks[0]).group(1)
    assert "GreaterThanOrEqual(pos" in pushed and "LessThanOrEqual(pos" in pushed
