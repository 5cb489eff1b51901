"""Block-gzipped VCF files: ranges of one file read apart, and files written by several tasks."""

from __future__ import annotations

import gzip
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from allelesieve.sources.bgzf import EOF_BLOCK, compressed_block, range_lines, write_bgzf_files
from allelesieve.sources.vcf import read_vcf, read_vcf_lines

HEADER = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"


def blocked(text: bytes, size: int) -> bytes:
    return b"".join(compressed_block(text[at : at + size]) for at in range(0, len(text), size)) + EOF_BLOCK


@settings(max_examples=200, deadline=None)
@given(lines=st.lists(st.text("ab\r", max_size=12), max_size=30), block=st.integers(1, 40), span=st.integers(1, 300), ends=st.booleans())
def test_ranges_give_every_line_once(lines, block, span, ends):
    text = "\n".join(lines).encode() + b"\n" * ends
    data = blocked(text, block)
    found = [line for start in range(0, len(data), span) for line in range_lines(io.BytesIO(data), start, start + span)]
    wanted = text.split(b"\n")
    assert found == (wanted if wanted[-1] else wanted[:-1])


def test_all_kinds_of_files_agree(spark, tmp_path):
    """One text written four ways, with lines longer than a block and than a range."""
    wide = "\t".join(["0/1:30,2"] * 12_000)
    text = HEADER + "\t".join(f"S{i}" for i in range(12_000)) + "\n"
    text += "".join(f"chr1\t{n}\t.\tA\tC\t.\tPASS\tAC={n}\tGT:AD\t{wide}\n" for n in range(100, 109))
    files = {"plain.vcf": text.encode(), "zipped.VCF.GZ": gzip.compress(text.encode()),
             "blocked.vcf.bgz": blocked(text.encode(), 50_000), "not.vcf.bgz": blocked(b"a list\nof things\n", 5)}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    records, shards, rejected = read_vcf(spark, str(tmp_path), range_bytes=700)
    by_file: dict = {}
    for r in records.select("shard_id", "line_no", "pos", F.xxhash64("info", "calls").alias("rest")).collect():
        by_file.setdefault(r.shard_id, []).append((r.line_no, r.pos, r.rest))
    assert set(by_file) == {"plain", "zipped", "blocked"}
    assert sorted(by_file["plain"]) == sorted(by_file["zipped"]) == sorted(by_file["blocked"])
    assert [row[:2] for row in sorted(by_file["plain"])] == [(n + 1, 100 + n) for n in range(9)]
    assert [r.shard_id for r in rejected.collect()] == ["not"] and shards.count() == 3


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    text = HEADER + "S1\n" + "".join(f"chr1\t{n}\t.\tA\tC\t.\t.\t.\tGT\t0/{n % 2}\n" for n in range(5000))
    (tmp_path / "one.vcf.bgz").write_bytes(blocked(text.encode(), 3000))
    files = spark.createDataFrame([(str(tmp_path / "one.vcf.bgz"), "one")], "path string, shard_id string")
    lines = read_vcf_lines(files, range_bytes=2000)
    assert sorted((r.line_no, int(r.line.split("\t")[1])) for r in lines.collect()) == [(n + 1, n) for n in range(5000)]
    assert lines.groupBy(F.spark_partition_id()).count().count() > 4


@pytest.mark.parametrize("partitions", [1, 5])
def test_files_written_in_parallel_are_whole(spark, tmp_path, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(30_000).select(
            F.when(F.col("id") % 10 == 0, "small.txt.bgz").otherwise("large.txt.bgz").alias("file"), "id",
            F.concat_ws(" ", F.lit("line"), "id").alias("line"))
        written = write_bgzf_files(rows, str(tmp_path), ["id"])
        assert sorted(r.file for r in written.collect()) == sorted(os.listdir(tmp_path)) == ["large.txt.bgz", "small.txt.bgz"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    with gzip.open(tmp_path / "large.txt.bgz", "rt") as fh:
        assert fh.read().splitlines() == [f"line {n}" for n in range(30_000) if n % 10]
    assert (tmp_path / "large.txt.bgz").read_bytes().endswith(EOF_BLOCK)
