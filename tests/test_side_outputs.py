"""Files the jobs write beside their results: BED, manifest, interval list, reports, side tables."""

from __future__ import annotations

import glob
import os

from allelesieve.plans import cohort, regions, screening


def text_of(folder: str) -> list[str]:
    parts = sorted(p for p in glob.glob(os.path.join(folder, "part-*")))
    return [ln for p in parts for ln in open(p).read().splitlines()]


def test_region_files(spark, sf_small, tmp_path):
    out = str(tmp_path / "regions")
    entries = regions.target_shard_manifest(spark, sf_small, out)
    bed = [ln.split("\t") for ln in text_of(os.path.join(out, "targets.bed"))]
    assert bed and bed == sorted(bed, key=lambda r: (r[0], int(r[1])))
    assert all(int(r[1]) < int(r[2]) for r in bed)
    manifest = text_of(os.path.join(out, "manifest.txt"))
    rows = entries.collect()
    assert len(manifest) == len(rows)
    data = [r["path"] for r in sorted(rows, key=lambda r: r["shard_id"]) if r["kind"] == "data"]
    assert manifest[: len(data)] == data and all(p.endswith(".tbi") for p in manifest[len(data):])

    regions.interval_list_export(spark, sf_small, str(tmp_path / "il"))
    listing = text_of(os.path.join(str(tmp_path / "il"), "targets.interval_list"))
    assert listing[0].startswith("@HD") and any(ln.startswith("@SQ\tSN:") for ln in listing)
    body = [ln.split("\t") for ln in listing if not ln.startswith("@")]
    assert body and all(len(r) == 5 and r[3] == "+" for r in body)


def test_report_files(spark, sf_small, tmp_path):
    out = str(tmp_path / "screen")
    by_sample = screening.cohort_screen_findings(spark, sf_small, out)
    report = text_of(os.path.join(out, "carrier_report.txt"))
    assert report[0] == f"carrier_count\t{by_sample.count()}"
    samples = [ln.split("\t")[0] for ln in report[1:]]
    assert samples == sorted(samples)

    screening.pathogenic_prevalence(spark, sf_small, str(tmp_path / "prev"))
    tsv = glob.glob(os.path.join(str(tmp_path / "prev"), "prevalence.tsv", "part-*"))
    header = open(tsv[0]).readline().rstrip("\n").split("\t")
    assert header[-4:] == ["carrier_count", "total_samples", "called_samples", "allele_count"]


def test_quarantine_and_clean_lines(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    out = str(tmp_path / "lines")
    bad = cohort.record_line_validation(spark, tables, out)
    from allelesieve.sources.tables import CohortTables

    t = CohortTables(spark, tables)
    clean = cohort.clean_lines(t, out)
    keys = {(r[0], r[1]) for r in bad.select("shard_id", "line_no").collect()}
    assert keys and not keys & {(r[0], r[1]) for r in clean.select("shard_id", "line_no").collect()}
    assert clean.count() + spark.read.parquet(os.path.join(out, "quarantine")).count() == t.records.count()


def test_list_files(spark, sf_small, tmp_path):
    from allelesieve.plans import reference_data

    ranked = screening.geneinfo_tag_list(spark, sf_small, str(tmp_path / "tags"))
    tags = text_of(os.path.join(str(tmp_path / "tags"), "geneinfo_tags.txt"))
    assert tags == [r["geneinfo"] for r in ranked.orderBy("ordinal").collect()] and tags == sorted(tags)
    panel = reference_data.gene_panel_list(spark, sf_small, str(tmp_path / "panel"))
    lines = text_of(os.path.join(str(tmp_path / "panel"), "panel_genes.txt"))
    assert lines == [r["entry"] for r in panel.collect()] and all(ln.endswith(":") for ln in lines)
