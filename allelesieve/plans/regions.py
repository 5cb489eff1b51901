"""Region jobs: from gene models and the panel to the shards worth reading.

One lazy plan: parse GTF gene rows, keep panel genes, flank, merge, and
semi-join shard intervals against the (broadcast) merged targets. Only
the manifest is written; shards are then read where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.functions.vcf_fields import contig_rank
from allelesieve.operators import intervals as IV
from allelesieve.operators.progress import done_shards
from allelesieve.operators.rules import gene_list
from allelesieve.operators.samples import contig_lengths
from allelesieve.runtime import bounded_broadcast, fresh_dir, reliable_checkpoint
from allelesieve.sources.sinks import write_ordered_lines
from allelesieve.sources.tables import CohortTables

INDEX_SUFFIX = ".tbi"


def gtf_gene_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene spans with name and identifier from the gene-model rows."""
    return IV.parse_gtf_genes(CohortTables(spark, tables_dir).gene_features)


def selected_genes(t: CohortTables) -> DataFrame:
    genes = IV.parse_gtf_genes(t.gene_features)
    return IV.select_genes(genes, gene_list(t.gene_lists, "panel")).select("chrom", "start", "end", "gene_name")


def panel_gene_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene-model rows of the panel genes; fails when there are none."""
    return IV.require_rows(selected_genes(CohortTables(spark, tables_dir)), "panel gene selection")


def targets(t: CohortTables, bp: int = IV.DEFAULT_FLANK) -> DataFrame:
    return IV.flank(IV.require_rows(selected_genes(t), "panel gene selection"), bp)


def gene_flank(spark: SparkSession, tables_dir: str, bp: int = IV.DEFAULT_FLANK) -> DataFrame:
    """Panel genes widened by ``bp`` as 0-based half-open targets."""
    return targets(CohortTables(spark, tables_dir), bp)


def merged_targets(t: CohortTables, bp: int = IV.DEFAULT_FLANK) -> DataFrame:
    return IV.merge_intervals(targets(t, bp))


def merge_intervals(spark: SparkSession, tables_dir: str, bp: int = IV.DEFAULT_FLANK, out_dir: str | None = None) -> DataFrame:
    """Merged target regions as BED rows naming the genes they hold; also written as ``targets.bed``."""
    merged = merged_targets(CohortTables(spark, tables_dir), bp)
    write_bed(merged, f"{(out_dir or fresh_dir(spark, 'targets')).rstrip('/')}/targets.bed")
    return merged


def write_bed(merged: DataFrame, path: str) -> str:
    """Write merged targets as BED, sorted by contig as text, then start."""
    lines = merged.select(
        "chrom", "start0", F.concat_ws("\t", "chrom", F.col("start0").cast("string"), F.col("end").cast("string"), "names").alias("line")
    )
    return write_ordered_lines(lines, path, ["chrom", "start0"])


def shard_interval_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard interval lists as 0-based half-open ranges tagged with their shard."""
    return IV.read_interval_rows(CohortTables(spark, tables_dir).shard_intervals)


def overlapping_intervals(t: CohortTables, bp: int = IV.DEFAULT_FLANK, merged: DataFrame | None = None) -> DataFrame:
    shard_ranges = IV.read_interval_rows(t.shard_intervals).select("shard_id", "chrom", "start0", "end")
    return IV.overlapping(shard_ranges, merged_targets(t, bp) if merged is None else merged)


def overlapping_shard_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole shard intervals sharing a base with a merged target."""
    return overlapping_intervals(CohortTables(spark, tables_dir))


def manifest(t: CohortTables, bp: int = IV.DEFAULT_FLANK, merged: DataFrame | None = None) -> DataFrame:
    """``shard_id, kind, path``: data and index paths of every selected shard."""
    selected = overlapping_intervals(t, bp, merged).select("shard_id").distinct()
    paths = t.shards.select("shard_id", "path").join(selected, "shard_id", "left_semi")
    kinds = F.array(
        F.struct(F.lit("data").alias("kind"), F.col("path").alias("path")),
        F.struct(F.lit("index").alias("kind"), F.concat("path", F.lit(INDEX_SUFFIX)).alias("path")),
    )
    return paths.select("shard_id", F.inline(kinds))


def target_shard_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort shards near a panel gene, with data and index paths.

    Runs the whole region job: the merged target BED and the manifest text
    are written under ``out_dir`` (a fresh folder by default).
    """
    return target_shards(spark, tables_dir, out_dir or fresh_dir(spark, "target-shards"))


def write_manifest(entries: DataFrame, path: str) -> str:
    """One path per line: data paths then index paths, each in shard order."""
    lines = entries.select("kind", "shard_id", F.col("path").alias("line"))
    return write_ordered_lines(lines, path, ["kind", "shard_id"])


def target_shards(spark: SparkSession, tables_dir: str, out_dir: str, bp: int = IV.DEFAULT_FLANK) -> DataFrame:
    """The full region job: write the merged target BED and the shard manifest.

    Returns the manifest frame read from the plan (not collected).
    """
    t = CohortTables(spark, tables_dir)
    # The merged targets feed the BED, the size check and the overlap join;
    # materialising them once keeps the gene-model pass from running three times.
    merged = reliable_checkpoint(merged_targets(t, bp))
    write_bed(merged, f"{out_dir.rstrip('/')}/targets.bed")
    entries = reliable_checkpoint(manifest(t, bp, merged))
    write_manifest(entries, f"{out_dir.rstrip('/')}/manifest.txt")
    return entries


def interval_list_rows(t: CohortTables, bp: int = IV.DEFAULT_FLANK) -> DataFrame:
    merged = merged_targets(t, bp)
    return merged.select(
        "chrom", (F.col("start0") + 1).alias("start"), "end", F.lit("+").alias("strand"), F.col("names").alias("name")
    )


def interval_list_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged targets as 1-based closed interval-list rows; also written as an interval list file."""
    t = CohortTables(spark, tables_dir)
    write_interval_list(t, f"{(out_dir or fresh_dir(spark, 'interval-list')).rstrip('/')}/targets.interval_list")
    return interval_list_rows(t)


def write_interval_list(t: CohortTables, path: str, bp: int = IV.DEFAULT_FLANK) -> str:
    """Write an interval list: ``@HD``, ``@SQ`` lines from shard headers, then rows."""
    rows = interval_list_rows(t, bp)
    sq = contig_lengths(t.shards).select(
        F.lit(1).alias("_part"),
        contig_rank("chrom").alias("_rank"),
        "chrom",
        F.lit(0).cast("bigint").alias("start"),
        F.concat(F.lit("@SQ\tSN:"), F.col("chrom"), F.lit("\tLN:"), F.col("length").cast("string")).alias("line"),
    )
    hd = sq.limit(1).select(
        F.lit(0).alias("_part"), F.lit(0).alias("_rank"), F.lit("").alias("chrom"), F.lit(0).cast("bigint").alias("start"),
        F.lit("@HD\tVN:1.6").alias("line"),
    )
    body = rows.select(
        F.lit(2).alias("_part"),
        contig_rank("chrom").alias("_rank"),
        "chrom",
        "start",
        F.concat_ws("\t", "chrom", F.col("start").cast("string"), F.col("end").cast("string"), "strand", "name").alias("line"),
    )
    return write_ordered_lines(hd.unionByName(sq).unionByName(body), path, ["_part", "_rank", "chrom", "start"])


def panel_region_coverage(spark: SparkSession, tables_dir: str, bp: int = IV.DEFAULT_FLANK) -> DataFrame:
    """Per merged target region: shards reaching it, and bases their intervals cover and miss."""
    t = CohortTables(spark, tables_dir)
    ranges = IV.read_interval_rows(t.shard_intervals)
    return IV.region_coverage(merged_targets(t, bp), ranges)


def shard_selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards listed, selected, excluded, already exported and still to do."""
    t = CohortTables(spark, tables_dir)
    listed = t.shards.select("shard_id").distinct()
    selected = bounded_broadcast(manifest(t).select("shard_id").distinct().withColumn("_sel", F.lit(True)))
    done = bounded_broadcast(done_shards(t.export_log).withColumn("_done", F.lit(True)))
    marked = listed.join(selected, "shard_id", "left").join(done, "shard_id", "left")
    return marked.agg(
        F.count("*").alias("shards"),
        F.count_if(F.col("_sel").isNotNull()).alias("selected"),
        F.count_if(F.col("_sel").isNull()).alias("excluded"),
        F.count_if(F.col("_sel").isNotNull() & F.col("_done").isNotNull()).alias("done"),
    ).withColumn("todo", F.col("selected") - F.col("done"))
