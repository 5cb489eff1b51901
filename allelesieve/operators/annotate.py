"""Clinical annotation operators: contig renaming, keying, and the allele join.

The annotation side is a sites-only VCF with one ALT per row. It is renamed
to cohort contig names (the small side is renamed, not the cohort), reduced
to one row per (chrom, pos, ref, alt) keeping the lowest id, and only then
joined to cohort alleles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.clinical import consequence_ids, gene_symbols, TRUNCATING_SO_IDS
from allelesieve.functions.vcf_fields import info_value
from allelesieve.runtime import bounded_broadcast

SITE_KEY = ("chrom", "pos", "ref", "alt")
ANNOTATION_FIELDS = ("CLNSIG", "CLNSIGCONF", "GENEINFO", "MC")


def rename_contigs(df: DataFrame, aliases: DataFrame, column: str = "chrom") -> DataFrame:
    """Map contig names through an alias table (``src -> dst``); unmapped names pass through."""
    lookup = bounded_broadcast(aliases.select(F.col("src").alias("_src"), F.col("dst").alias("_dst")))
    return (
        df.join(lookup, F.col(column) == F.col("_src"), "left")
        .withColumn(column, F.coalesce(F.col("_dst"), F.col(column)))
        .drop("_src", "_dst")
    )


def annotation_sites(annotations: DataFrame, aliases: DataFrame, fields: tuple[str, ...] = ANNOTATION_FIELDS) -> DataFrame:
    """Renamed annotation rows with the named INFO fields extracted as columns."""
    renamed = rename_contigs(annotations, aliases)
    return renamed.select(
        "variation_id", *SITE_KEY, "info", *[info_value("info", key).alias(key) for key in fields]
    )


def trim_shared_suffix(ref: F.Column, alt: F.Column) -> tuple[F.Column, F.Column]:
    """Drop trailing bases shared by REF and ALT while both keep at least one.

    ``ATT>AT`` becomes ``AT>A``; SNVs and already-minimal alleles are unchanged.
    """
    most = F.least(F.length(ref), F.length(alt)) - 1
    same = F.transform(F.sequence(F.lit(1), F.greatest(most, F.lit(1))), lambda i: F.substring(ref, -i, 1) == F.substring(alt, -i, 1))
    first_diff = F.array_position(same, False)
    trimmed = F.when(most < 1, F.lit(0)).when(first_diff == 0, most).otherwise(first_diff - 1).cast("int")
    return F.substring(ref, 1, F.length(ref) - trimmed), F.substring(alt, 1, F.length(alt) - trimmed)


def key_annotations(sites: DataFrame, key: tuple[str, ...] = SITE_KEY) -> DataFrame:
    """One row per key, keeping the lowest ``variation_id``; ``dropped`` counts the rest.

    A single aggregation with map-side combine, so a hot key costs no more
    than one partial row per partition.
    """
    value_cols = [c for c in sites.columns if c not in key and c != "variation_id"]
    kept = sites.groupBy(*key).agg(
        F.min("variation_id").alias("variation_id"),
        F.min_by(F.struct(*value_cols), "variation_id").alias("_v"),
        (F.count("*") - 1).alias("dropped"),
    )
    return kept.select(*key, "variation_id", *[F.col(f"_v.{c}").alias(c) for c in value_cols], "dropped")


def annotate(alleles: DataFrame, keyed: DataFrame, how: str = "left", key: tuple[str, ...] = SITE_KEY) -> DataFrame:
    """Copy annotation columns onto alleles by exact key.

    ``left`` keeps every allele (row count unchanged since ``keyed`` is unique
    on the key); ``inner`` keeps matches only. The annotation side is
    broadcast when its size allows, so the wide cohort rows are not shuffled.
    """
    return alleles.join(bounded_broadcast(keyed), list(key), how)


def with_trimmed_key(df: DataFrame) -> DataFrame:
    tref, talt = trim_shared_suffix(F.col("ref"), F.col("alt"))
    return df.withColumn("key_ref", tref).withColumn("key_alt", talt)


def annotation_arrays(sites: DataFrame) -> DataFrame:
    """Gene symbols, consequence SO ids and a truncating flag per annotation row."""
    empty = F.array().cast("array<string>")
    symbols = F.when(F.col("GENEINFO").isNull(), empty).otherwise(gene_symbols("GENEINFO"))
    consequences = F.when(F.col("MC").isNull(), empty).otherwise(consequence_ids("MC"))
    return sites.select(
        "variation_id",
        symbols.alias("symbols"),
        consequences.alias("consequences"),
        F.arrays_overlap(consequences, F.array(*[F.lit(s) for s in TRUNCATING_SO_IDS])).alias("truncating"),
    )


def key_conflicts(sites: DataFrame, key: tuple[str, ...] = SITE_KEY) -> DataFrame:
    """Site keys held by more than one annotation, and whether their significance differs.

    ``annotations`` rows at the key, the ``kept_variation_id`` (lowest, the
    one the join uses), its ``kept_significance``, the number of distinct
    significance texts and ``disagree``. Counts only, so a key held by very
    many rows costs a partial aggregate, not a list.
    """
    grouped = sites.groupBy(*key).agg(
        F.count("*").alias("annotations"),
        F.min("variation_id").alias("kept_variation_id"),
        F.min_by("CLNSIG", "variation_id").alias("kept_significance"),
        F.count_distinct(F.coalesce("CLNSIG", F.lit(""))).alias("significances"),
    )
    return grouped.where(F.col("annotations") > 1).withColumn("disagree", F.col("significances") > 1)
