"""Jobs over the raw cohort records: parsing, typing, unpivoting and counting.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allelesieve.operators import alleles as A
from allelesieve.operators import calls as C
from allelesieve.operators import records as R
from allelesieve.operators import samples as S
from allelesieve.runtime import fresh_dir
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables


def vcf_record_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed site fields of every line, INFO as a map, the sample tail unparsed."""
    return R.parse_records(CohortTables(spark, tables_dir).records)


def variant_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-allele table of the standard INFO fields, typed and defaulted."""
    return A.variant_table(CohortTables(spark, tables_dir).records)


def sample_table_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call of every line, with printed GT and typed FORMAT fields."""
    t = CohortTables(spark, tables_dir)
    return C.sample_table(t.records, t.shards, dense=True)


def sample_table_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the calls holding a non-reference allele."""
    t = CohortTables(spark, tables_dir)
    return C.sample_table(t.records, t.shards, dense=False).select("shard_id", "line_no", "sample", "gt", "ad", "gq")


def split_multiallelic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-ALT rows with every sample's GT and AD recoded to that ALT."""
    return A.split_multiallelic(CohortTables(spark, tables_dir).records)


def allele_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers, cohort size, called samples and allele copies of every allele."""
    t = CohortTables(spark, tables_dir)
    return C.prevalence(t.records, t.shards)


def allele_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allele frequency among called alleles and carrier rate among called samples."""
    t = CohortTables(spark, tables_dir)
    return C.allele_frequency(t.records, t.shards)


def sample_call_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample over all lines: cells, called cells, non-reference cells and call rate (QC)."""
    t = CohortTables(spark, tables_dir)
    return C.sample_call_rates(t.records, t.shards)


def multiallelic_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per shard by ALT count, with spanning-deletion lines, for split planning."""
    return R.multiallelic_summary(CohortTables(spark, tables_dir).records)


def write_quarantine(t: CohortTables, out_dir: str) -> str:
    """Write every line with a layout problem, whole and with its codes, to ``out_dir/quarantine``."""
    _, quarantined = R.validate_records(t.records, t.shards)
    return write_parquet(quarantined, f"{out_dir.rstrip('/')}/quarantine")


def clean_lines(t: CohortTables, out_dir: str) -> DataFrame:
    """The lines that passed validation: all lines but those in ``out_dir/quarantine``.

    Reads back the (small) quarantine table instead of re-running the
    checks, so the clean stream costs one scan of the records.
    """
    bad = t.spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").select("shard_id", "line_no").distinct()
    return t.records.join(bad, ["shard_id", "line_no"], "left_anti")


def record_line_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that break the VCF layout, with their sorted problem codes.

    The quarantined lines are written to a side table under ``out_dir`` (a
    fresh folder by default); ``clean_lines`` passes the rest on.
    """
    out_dir = out_dir or fresh_dir(spark, "line-validation")
    write_quarantine(CohortTables(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").select("shard_id", "line_no", "problems")


def shard_sample_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shard's samples in column order."""
    return S.shard_sample_index(CohortTables(spark, tables_dir).shards)


def header_field_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INFO and FORMAT declarations (Number, Type) of each shard header."""
    return S.header_field_spec(CohortTables(spark, tables_dir).shards)


def sample_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each shard lists the cohort's samples in the cohort's order."""
    return S.sample_list_check(CohortTables(spark, tables_dir).shards)


def concat_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All records of the shards sharing the cohort sample order.

    Shards left out are reported in ``out_dir/refused_shards`` (a fresh
    folder by default) with whether they at least hold the same samples.
    """
    t = CohortTables(spark, tables_dir)
    accepted, refused = R.concat_shards(t.records, t.shards)
    write_parquet(refused, f"{(out_dir or fresh_dir(spark, 'concat')).rstrip('/')}/refused_shards")
    return accepted.select("shard_id", "line_no", "chrom", "pos", "ref", "alt", "info", "format", "calls")


def shard_content_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of each shard's content, by which an export notices shards that were delivered again with changes."""
    t = CohortTables(spark, tables_dir)
    return R.shard_digests(t.records, t.shards)


def refused_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards left out of the combined stream because their sample list differs,
    with ``same_set`` telling whether they hold the cohort's samples in another order."""
    t = CohortTables(spark, tables_dir)
    _, refused = R.concat_shards(t.records, t.shards)
    return refused
