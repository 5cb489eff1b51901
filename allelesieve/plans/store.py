"""The stored cohort: every shard flattened once into single-ALT rows that later jobs read.

Layout under ``store_dir``::

    rows/run_id=<run>/shard_id=<shard>/*.parquet    in order of contig and position
    _done/*.parquet                                 shard_id, run_id

A shard counts as stored once ``_done`` lists it, which happens after its rows
are written. A run that dies leaves its shards to the next one, and readers
never see what it left behind.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.runtime import bounded_broadcast, fresh_dir, reliable_checkpoint
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables
from allelesieve.sources.vcf_writer import field_numbers, split_cells, split_info

ROW_SCHEMA = ("line_no bigint, alt_idx int, chrom string, pos bigint, id string, ref string, alt string, qual string, "
              "filter string, info string, format string, calls string")
_ROW_COLUMNS = [field.split()[0] for field in ROW_SCHEMA.split(", ")]
DONE_SCHEMA = "shard_id string, run_id string"


def single_alt_rows(records: DataFrame, shards: DataFrame) -> DataFrame:
    """One row for each ALT of each line, with INFO, FORMAT values and genotypes cut to that ALT.

    A line without ALT stays as it is, with ``alt_idx`` 0.
    """
    alts = records.withColumnRenamed("alt", "alts").select(
        "*", F.size(F.split("alts", ",")).alias("n_alts"), F.posexplode(F.split("alts", ",")).alias("at", "alt"))
    rows = alts.withColumn("alt_idx", F.when(F.col("alts") == ".", 0).otherwise(F.col("at") + 1).cast("int"))
    rows = rows.join(bounded_broadcast(field_numbers(shards)), "shard_id", "left")
    k, n = F.col("alt_idx"), F.col("n_alts")
    info = F.coalesce(split_info(F.col("info"), F.col("info_numbers"), k, n), F.lit("."))
    calls = split_cells(F.col("calls"), F.col("format"), F.col("format_numbers"), k, n)
    cut = {"info": F.when(k > 0, info).otherwise(F.col("info")), "calls": F.when(k > 0, calls).otherwise(F.col("calls"))}
    return rows.withColumns(cut).select("shard_id", *_ROW_COLUMNS)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored rows of all complete shards."""
    store_dir = store_dir.rstrip("/")
    rows = _read(spark, f"{store_dir}/rows", f"{ROW_SCHEMA}, run_id string, shard_id string")
    # Two runs at a time may both store a shard; one of them counts.
    done = _read(spark, f"{store_dir}/_done", DONE_SCHEMA).groupBy("shard_id").agg(F.min("run_id").alias("run_id"))
    return rows.join(bounded_broadcast(done), ["run_id", "shard_id"], "left_semi").select("shard_id", *_ROW_COLUMNS)


def stored_alleles(rows: DataFrame) -> DataFrame:
    """Stored rows that hold an ALT, in the form that annotation joins and screens take."""
    return rows.where(F.col("alt_idx") > 0).withColumns({"alts": F.col("alt"), "n_alts": F.lit(1)})


def store_cohort(t: CohortTables, store_dir: str) -> None:
    """Store every listed shard that isn't stored yet."""
    store_dir, run_id = store_dir.rstrip("/"), uuid.uuid4().hex
    done = _read(t.spark, f"{store_dir}/_done", DONE_SCHEMA).select("shard_id").distinct()
    pending = reliable_checkpoint(t.shards.select("shard_id").distinct().join(done, "shard_id", "left_anti"), "pending")
    if pending.isEmpty():
        return
    # Lines are dealt out before they are split, so that only the compact ones are shuffled.
    lines = t.records.join(bounded_broadcast(pending), "shard_id", "left_semi").repartitionByRange("shard_id", "chrom", "pos")
    rows = single_alt_rows(lines, t.shards).sortWithinPartitions("shard_id", "chrom", "pos", "line_no", "alt_idx")
    write_parquet(rows, f"{store_dir}/rows/run_id={run_id}", ["shard_id"])
    write_parquet(pending.withColumn("run_id", F.lit(run_id)), f"{store_dir}/_done", mode="append")


def cohort_store_build(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the cohort as single-ALT rows and summarise each shard from what is stored."""
    t = CohortTables(spark, tables_dir)
    store_dir = store_dir or fresh_dir(spark, "cohort-store")
    store_cohort(t, store_dir)
    carriers, missing = G.count_gts("calls", "format", r"(?:[^\t]*[/|])?1(?:[/|][^\t]*)?", r"[.](?:[/|][.])*")
    per_shard = read_store(spark, store_dir).groupBy("shard_id").agg(
        F.count_if(F.col("alt_idx") <= 1).alias("lines"),
        F.count("*").alias("stored_rows"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.sum(F.when(F.col("alt_idx") > 0, carriers).otherwise(0)).alias("carrier_calls"),
        F.sum(missing).alias("missing_calls"))
    listed = t.shards.select("shard_id").distinct()
    return listed.join(per_shard, "shard_id", "left").fillna(0, ["lines", "stored_rows", "carrier_calls", "missing_calls"])
