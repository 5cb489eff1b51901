"""Jobs that write the P/LP panel records back as VCF text.

``write_filtered_vcfs`` writes one VCF per listed shard: its header with the
annotation fields declared, then its kept alleles as single-ALT lines in
line order (a shard with nothing kept still gets its header).
``write_combined_vcf`` first refuses shards whose sample list differs from
the cohort's, then writes one VCF of all remaining shards in shard order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.functions.clinical import COMPAT
from allelesieve.operators.records import concat_shards
from allelesieve.plans.pathogenic import pathogenic_alleles
from allelesieve.runtime import bounded_broadcast, fresh_dir, number_rows, reliable_checkpoint
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables
from allelesieve.sources.vcf_writer import header_lines, split_record_lines, write_vcf_by_shard, write_vcf_combined


def write_filtered_vcfs(t: CohortTables, out_dir: str, mode: str = COMPAT, compression: str | None = None) -> str:
    alleles = pathogenic_alleles(t, mode)
    return write_vcf_by_shard(header_lines(t.shards), split_record_lines(alleles, t.shards), out_dir, compression)


def written_vcf_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """``shard_id, header_lines, records`` of a per-shard VCF output, read back."""
    text = spark.read.schema("value string, shard_id string").text(out_dir)
    is_header = F.col("value").startswith("#")
    return text.groupBy("shard_id").agg(
        F.count_if(is_header).alias("header_lines"), F.count_if(~is_header).alias("records")
    )


def filtered_vcf_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the P/LP panel records as one VCF per shard; return what was written per shard."""
    out_dir = out_dir or fresh_dir(spark, "filtered-vcf")
    write_filtered_vcfs(CohortTables(spark, tables_dir), out_dir)
    return written_vcf_summary(spark, out_dir)


def write_combined_vcf(t: CohortTables, out_dir: str, mode: str = COMPAT, single_file: bool = False) -> DataFrame:
    """Write ``out_dir/combined.vcf`` and ``out_dir/refused``; return the ordered lines.

    The header is that of the first accepted shard (all accepted shards share
    its sample list) with the annotation fields declared.
    """
    out_dir = out_dir.rstrip("/")
    accepted, refused = concat_shards(t.records, t.shards)
    write_parquet(refused, f"{out_dir}/refused")
    alleles = pathogenic_alleles(t, mode, records=accepted)
    data = reliable_checkpoint(split_record_lines(alleles, t.shards))
    accepted_ids = t.shards.join(bounded_broadcast(accepted.select("shard_id").distinct()), "shard_id", "left_semi")
    first = accepted_ids.agg(F.min("shard_id").alias("shard_id"))
    header = reliable_checkpoint(header_lines(t.shards.join(first, "shard_id", "left_semi")))
    write_vcf_combined(header, data, f"{out_dir}/combined.vcf", single_file=single_file)
    lines = header.select(F.lit(0).alias("_section"), F.lit("").alias("_shard"), F.col("header_no").cast("bigint").alias("_o1"),
                          F.lit(0).cast("bigint").alias("_o2"), "line").unionByName(
        data.select(F.lit(1).alias("_section"), F.col("shard_id").alias("_shard"), F.col("line_no").cast("bigint").alias("_o1"),
                    F.col("alt_idx").cast("bigint").alias("_o2"), "line")
    )
    numbered = number_rows(lines, ["_section", "_shard", "_o1", "_o2"], "line_no")
    return numbered.select("line_no", "line")


def combined_vcf_concat(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one combined VCF of all shards with the cohort sample order; return its lines."""
    out_dir = out_dir or fresh_dir(spark, "combined-vcf")
    return write_combined_vcf(CohortTables(spark, tables_dir), out_dir)
