"""Session-level helpers: size-checked broadcasts and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size of a table that is broadcast, as Spark estimates it from the
# stored files. Above it the join is left to the planner.
BROADCAST_MAX_BYTES = 16 << 20


def _planned_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it takes at most ``max_bytes``.

    The planner's size is used where it is already small enough. Otherwise
    ``df`` is computed once into the shared folder and its stored size decides;
    the join then reads what was stored, so nothing is computed twice.
    """
    if _planned_bytes(df) <= max_bytes:
        return F.broadcast(df)
    stored = reliable_checkpoint(df, "small-side")
    return F.broadcast(stored) if _planned_bytes(stored) <= max_bytes else stored


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own, which is then set on the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="allelesieve-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "allelesieve", purpose, uuid.uuid4().hex)


def reliable_checkpoint(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage like ``DataFrame.checkpoint``, which however computes an
    unpersisted plan twice (once for its eager count, once to save it); one
    write computes it once. The table survives lost executors, and reading
    it back gives the planner exact sizes for later broadcast decisions.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, order_by: list, name: str = "row_number") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order_by`` order.

    The frame is range-partitioned and sorted by Spark and checkpointed, so
    the order is fixed. Each row's index inside its partition comes from
    ``monotonically_increasing_id`` (partition number in the high bits) and
    a tiny table of partition sizes supplies the offsets. No single task
    sees the whole frame and no row leaves the JVM.
    """
    from pyspark.sql import Window

    ordered = reliable_checkpoint(df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part.alias("_nr_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_nr_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(bounded_broadcast(offsets), part == F.col("_nr_part"))
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop("_mid", "_nr_part", "_offset")
