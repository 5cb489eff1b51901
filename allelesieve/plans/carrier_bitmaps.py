"""Who carries each stored allele, as bitmaps that counts can be taken from without genotype text.

Layout under ``store_dir``, beside the stored rows::

    people/run_id=<run>/*.parquet      sample, person           numbers from 0
    carriers/run_id=<run>/*.parquet    one row per stored allele and block of people

A bit stands for a person. Bitmaps come in blocks of 32,768 people, and blocks
without a carrier aren't stored, so a rare allele takes a few bytes however
large the cohort is.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.functions.genotype_arrays import carriers_of_alt
from allelesieve.operators.alleles import ALLELE_KEY
from allelesieve.operators.annotate import SITE_KEY, annotate
from allelesieve.operators.rules import attach_rules_with
from allelesieve.operators.samples import list_sample_index, shard_sample_lists
from allelesieve.plans.pathogenic import stored_reportable_annotations
from allelesieve.plans.screening import rules_by_geneinfo
from allelesieve.plans.store import read_store, store_cohort
from allelesieve.runtime import bounded_broadcast, fresh_dir, number_rows
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables

BLOCK = 1 << 15


def set_bits(places: pa.Array) -> pa.Array:
    """A bitmap of a block for each list of places in it, as Spark's bitmap functions read them."""
    size = BLOCK // 8
    bits = np.zeros((len(places), size), np.uint8)
    rows, at = pc.list_parent_indices(places).to_numpy(), pc.list_flatten(places).to_numpy()
    np.bitwise_or.at(bits, (rows, at >> 3), (1 << (at & 7)).astype(np.uint8))
    return pa.array([row.tobytes() for row in bits], pa.binary())


def build_carrier_bitmaps(t: CohortTables, store_dir: str) -> str:
    """Write the bitmaps of all stored alleles and return the folder of this run's."""
    spark, store_dir, run_id = t.spark, store_dir.rstrip("/"), uuid.uuid4().hex
    lists = shard_sample_lists(t.shards)
    names = list_sample_index(t.shards)
    people = number_rows(names.select("sample").distinct(), ["sample"], "person").select("sample", (F.col("person") - 1).alias("person"))
    write_parquet(people, f"{store_dir}/people/run_id={run_id}")
    people = spark.read.parquet(f"{store_dir}/people/run_id={run_id}")
    numbered = names.join(bounded_broadcast(people), "sample").groupBy("list_key").agg(
        F.sort_array(F.collect_list(F.struct("sample_idx", "person"))).alias("listed"))
    numbers = lists.select("shard_id", "list_key", "n_samples").join(
        bounded_broadcast(numbered.select("list_key", F.col("listed.person").alias("numbers"))), "list_key", "left")

    alleles = read_store(spark, store_dir).where(F.col("alt_idx") > 0)
    # Copies of a line are alike in every column, so each row gets a number by which its blocks belong together.
    rows = alleles.select(*ALLELE_KEY, *SITE_KEY, F.monotonically_increasing_id().alias("row"),
                          F.arrow_udf(carriers_of_alt, "called long, copies long, cells array<int>")(G.joined_gts("calls", "format")).alias("found"))
    carriers = F.filter(F.transform("found.cells", lambda i: F.get("numbers", i)), lambda p: p.isNotNull())
    counted = rows.join(bounded_broadcast(numbers), "shard_id").select(
        "row", *ALLELE_KEY, *SITE_KEY, F.col("n_samples").alias("total_samples"), F.col("found.called").alias("called_samples"),
        F.col("found.copies").alias("allele_count"), carriers.alias("carriers"))
    # All carriers of a row are at hand, so its bitmaps are made in place, without a row for each of them.
    block_of = lambda person: F.floor(person / BLOCK) + 1
    blocks = counted.select("*", F.explode_outer(F.array_distinct(F.transform("carriers", block_of))).alias("block"))
    places = F.transform(F.filter("carriers", lambda p: block_of(p) == F.col("block")), lambda p: (p % BLOCK).cast("int"))
    blocks = blocks.withColumn("people", F.arrow_udf(set_bits, "binary")(places)).drop("carriers")
    write_parquet(blocks.sortWithinPartitions("chrom", "pos"), f"{store_dir}/carriers/run_id={run_id}")
    return f"{store_dir}/carriers/run_id={run_id}"


def bitmap_prevalence(bitmaps: DataFrame) -> DataFrame:
    """Carriers, cohort size, called samples and allele copies of every allele."""
    facts = [*ALLELE_KEY, *SITE_KEY, "total_samples", "called_samples", "allele_count"]
    counts = bitmaps.groupBy("row", *facts).agg(F.sum(F.bitmap_count("people")).alias("carrier_count"))
    return counts.select(*ALLELE_KEY, *SITE_KEY, "carrier_count", "total_samples", "called_samples", "allele_count")


def gene_carriers(t: CohortTables, bitmaps: DataFrame) -> DataFrame:
    """``gene, alleles, carriers``: for each ruled gene its different P/LP alleles and the people with any of them.

    People are united block by block, so someone who carries several alleles counts once.
    """
    reportable = stored_reportable_annotations(t)
    kept = attach_rules_with(annotate(bitmaps, reportable, how="inner"), rules_by_geneinfo(t, reportable=reportable))
    alleles = kept.groupBy("gene").agg(F.count_distinct(*SITE_KEY).alias("alleles"))
    united = kept.groupBy("gene", "block").agg(F.bitmap_or_agg("people").alias("people"))
    people = united.groupBy("gene").agg(F.sum(F.bitmap_count("people")).alias("carriers"))
    return alleles.join(people, "gene")


def _bitmaps(spark: SparkSession, tables_dir: str, store_dir: str | None) -> tuple[CohortTables, DataFrame]:
    t, store_dir = CohortTables(spark, tables_dir), store_dir or fresh_dir(spark, "cohort-store")
    store_cohort(t, store_dir)
    return t, spark.read.parquet(build_carrier_bitmaps(t, store_dir))


def stored_allele_prevalence(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The prevalence of every cohort allele, counted from carrier bitmaps."""
    return bitmap_prevalence(_bitmaps(spark, tables_dir, store_dir)[1])


def gene_carrier_union(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """How many people carry any P/LP allele of each ruled gene, whatever the gene's rule makes of it."""
    return gene_carriers(*_bitmaps(spark, tables_dir, store_dir))
