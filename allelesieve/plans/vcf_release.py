"""Publish the P/LP panel cohort as VCF files that other tools open as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.functions.clinical import COMPAT
from allelesieve.functions.vcf_fields import contig_rank, info_value
from allelesieve.operators.samples import cohort_cell_order, in_cohort_order, sample_list_check
from allelesieve.plans.pathogenic import pathogenic_alleles
from allelesieve.runtime import bounded_broadcast, fresh_dir, reliable_checkpoint
from allelesieve.sources.bgzf import without_file, write_bgzf_files
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables
from allelesieve.sources.vcf import read_vcf
from allelesieve.sources.vcf_writer import ANNOTATION_INFO, header_lines, split_record_lines

COMBINED = "combined_filtered.vcf.bgz"
SUFFIX = ".vcf.bgz"
_ORDER = ["_rank", "chrom", "pos", "ref", "alt", "shard_id", "line_no", "alt_idx"]


def _record_lines(alleles: DataFrame, shards: DataFrame, file: Column) -> DataFrame:
    """Each allele's VCF line with its ``file`` and its place there."""
    # What a line itself says under an annotation's key isn't the annotation's.
    own = F.filter(F.split("info", ";"), lambda e: ~F.substring_index(e, "=", 1).isin(*ANNOTATION_INFO))
    alleles = alleles.withColumn("info", F.coalesce(F.nullif(F.array_join(own, ";"), F.lit("")), F.lit(".")))
    lines = split_record_lines(alleles, shards, keep=("chrom", "pos", "ref", "alt"))
    return lines.select(file.alias("file"), F.lit(1).alias("_section"), contig_rank("chrom").alias("_rank"), *_ORDER[1:], "line")


def _header(lines: DataFrame, file: Column) -> DataFrame:
    nothing = [F.lit(None).cast("string").alias(c) for c in ("ref", "alt", "shard_id")]
    return lines.select(file.alias("file"), F.lit(0).alias("_section"), F.lit(0).alias("_rank"), F.lit("").alias("chrom"),
                        F.col("header_no").cast("long").alias("pos"), *nothing,
                        F.lit(0).cast("long").alias("line_no"), F.lit(0).alias("alt_idx"), "line")


def combined_header(shards: DataFrame) -> DataFrame:
    """``header_no, line``: what any of the ``shards`` declares, once for each name, and the cohort's sample line."""
    order = sample_list_check(shards).where("matches").agg(F.min("shard_id").alias("shard_id"))
    lines = header_lines(shards)
    declared = lines.where(F.col("line").startswith("##"))
    name = F.regexp_extract("line", r"^##\w+=<ID=[^,>]*", 0)
    once = declared.groupBy(F.when(name == "", F.col("line")).otherwise(name)).agg(
        F.min(F.struct("header_no", "shard_id", "line")).alias("first"))
    samples = lines.where(F.col("line").startswith("#CHROM")).join(order, "shard_id").select("header_no", "line")
    return once.select("first.header_no", "first.line").unionByName(samples)


def release_vcfs(t: CohortTables, out_dir: str, mode: str = COMPAT) -> str:
    """Write one block-compressed VCF for each shard and one combined, and return the combined one's path.

    A shard keeps its own sample order in its own file; in the combined file all
    genotypes stand in the cohort order. Shards with other names than the
    cohort's stay out of it and are listed in ``left_out``. Shards whose file is
    finished are skipped; the combined file is written anew, as it may have
    gained shards. Records lie in order of contig and position.
    """
    out_dir = out_dir.rstrip("/")
    alleles = reliable_checkpoint(pathogenic_alleles(t, mode), "release-alleles")
    file = F.concat("shard_id", F.lit(SUFFIX))
    pending = reliable_checkpoint(without_file(t.shards.select("shard_id", file.alias("file")), out_dir).select("shard_id"), "pending")
    own = alleles.join(bounded_broadcast(pending), "shard_id", "left_semi")
    heads = header_lines(t.shards.join(bounded_broadcast(pending), "shard_id", "left_semi"))
    write_bgzf_files(_header(heads, file).unionByName(_record_lines(own, t.shards, file)), out_dir, ["_section", *_ORDER])

    order = reliable_checkpoint(cohort_cell_order(t.shards), "cell-order")
    left_out = t.shards.join(order, "shard_id", "left_anti").select("shard_id")
    write_parquet(left_out, f"{out_dir}/left_out", mode="append")
    joined = alleles.join(bounded_broadcast(order), "shard_id")
    # A line without genotypes gets missing ones, so that every record has a cell for each person.
    cells = F.when(F.col("format") != "", F.col("calls")).otherwise("")
    joined = joined.withColumns({"calls": in_cohort_order(cells, F.col("order")),
                                 "format": F.when(F.col("format") != "", F.col("format")).otherwise("GT")}).drop("order")
    head = combined_header(t.shards.join(order.select("shard_id"), "shard_id", "left_semi"))
    combined = F.lit(COMBINED)
    lines = _header(head, combined).unionByName(_record_lines(joined, t.shards, combined))
    write_bgzf_files(lines, out_dir, ["_section", *_ORDER])
    return f"{out_dir}/{COMBINED}"


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """The records of a combined file, with everyone's genotypes in its sample order."""
    records, _, _ = read_vcf(spark, spark.createDataFrame([(path,)], "path string"))
    slot = G.key_slot("format", "GT")
    genotype = lambda cell: F.coalesce(F.nullif(G.cell_field(cell, slot), F.lit("")), F.lit("./."))
    return records.select(F.col("line_no").alias("record_no"), "chrom", "pos", "ref", "alt",
                          *[info_value("info", key).alias(key) for key in ("CLNSIG", "GENEINFO", "MC")],
                          F.transform(G.cell_list("calls"), genotype).alias("gts"))


def cohort_vcf_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the P/LP panel records as VCF files and return the combined file's records."""
    out_dir = out_dir or fresh_dir(spark, "vcf-release")
    return read_release(spark, release_vcfs(CohortTables(spark, tables_dir), out_dir))
