"""VCF text output: single-ALT lines with per-allele fields and an updated header."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from allelesieve.plans import vcf_output
from allelesieve.sources.vcf_writer import split_info
from tests.cohort_fixture import HEADER, annotation, list_rows, record, shard_row, write_tables

SAMPLES = ["S1", "S2", "S3"]


def test_split_lines_and_header(spark, tmp_path):
    records = [
        record("0001", 1, "chr1", 100, "A", "C,T", "AC=3,4;AN=9;DB", "GT:AD:GQ",
               ["0/1:9,8,0:40", "1/2:0,7,6:35", "2|2:0,0,9:30"]),
        record("0001", 2, "chr1", 200, "G", "A", ".", "GT", ["0/1", "0/0", "./."]),
    ]
    annotations = [
        annotation(7, "1", 100, "A", "T", "Pathogenic", "GENE1:11", "SO:0001589|frameshift_variant"),
        annotation(8, "1", 200, "G", "A", "Likely_pathogenic", "GENE1:11", None),
    ]
    folder = write_tables(
        spark, str(tmp_path / "in"), cohort_records=records, cohort_shards=[shard_row("0001", SAMPLES)],
        annotation_records=annotations, gene_lists=list_rows("panel", ["GENE1"]),
    )
    out = str(tmp_path / "out")
    summary = {r["shard_id"]: (r["header_lines"], r["records"]) for r in vcf_output.filtered_vcf_write(spark, folder, out).collect()}
    n_header = len(HEADER.split("\n")) + 4 + 1
    assert summary == {"0001": (n_header, 2)}
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "shard_id=0001", "part-*"))))
    lines = text.rstrip("\n").split("\n")
    assert lines[0] == "##fileformat=VCFv4.2"
    assert lines[n_header - 1].startswith("#CHROM\tPOS") and lines[n_header - 1].endswith("S1\tS2\tS3")
    assert any(ln.startswith("##INFO=<ID=CLNSIG,") for ln in lines[:n_header])
    first = lines[n_header].split("\t")
    assert first[:5] == ["chr1", "100", ".", "A", "T"]
    assert first[7] == "AC=4;AN=9;DB;CLNSIG=Pathogenic;GENEINFO=GENE1:11;MC=SO:0001589|frameshift_variant"
    assert first[9:] == ["0/0:9,0:40", "0/1:0,6:35", "1|1:0,9:30"]
    second = lines[n_header + 1].split("\t")
    assert second[7] == "CLNSIG=Likely_pathogenic;GENEINFO=GENE1:11" and second[9:] == ["0/1", "0/0", "./."]


def test_combined_equals_accepted_shards_in_order(spark, sf_small, tmp_path):
    from allelesieve.operators.samples import sample_list_check
    from allelesieve.sources.tables import CohortTables

    per = str(tmp_path / "per")
    vcf_output.filtered_vcf_write(spark, sf_small, per)
    combined = [r["line"] for r in vcf_output.combined_vcf_concat(spark, sf_small, str(tmp_path / "comb")).orderBy("line_no").collect()]
    accepted = sorted(r["shard_id"] for r in sample_list_check(CohortTables(spark, sf_small).shards).collect() if r["matches"])
    expected = []
    for shard in accepted:
        text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(per, f"shard_id={shard}", "part-*"))))
        expected += [ln for ln in text.splitlines() if not ln.startswith("#")]
    assert [ln for ln in combined if not ln.startswith("#")] == expected
    assert combined[0].startswith("##fileformat") and sum(ln.startswith("#CHROM") for ln in combined) == 1


def test_info_of_a_single_alt_is_passed_on_without_looking_fields_up(spark):
    infos = {"AC=1;DB;AF=0.5": "AC=1;DB;AF=0.5", ".": None, "": None}
    lines = spark.createDataFrame([(i, 1) for i in infos], "info string, n_alts int")
    never = F.raise_error(F.lit("looked up")).cast("map<string,string>")
    cut = lines.select("info", split_info(F.col("info"), never, F.lit(1), F.col("n_alts")).alias("cut")).collect()
    assert {r.info: r.cut for r in cut} == infos
