"""Allele-level operators: one row per (line, ALT allele).

Exploding ALTs touches only the short ALT text, so it is cheap and needs no
shuffle. Genotype work on the exploded rows reads the line's ``calls`` once
per allele and never explodes samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.functions.genotype_arrays import depths_of_alt, gts_of_alt
from allelesieve.functions.vcf_fields import PER_SITE_INFO_FIELDS, VARIANT_INFO_FIELDS, alt_list, typed_info_field

ALLELE_KEY = ("shard_id", "line_no", "alt_idx")


def explode_alleles(records: DataFrame) -> DataFrame:
    """One row per ALT of each line: ``alt_idx`` (1-based), ``alt`` (one allele).

    The line's ALT text moves to ``alts`` and its count to ``n_alts``. A line
    whose ALT is ``.`` gives no row; ``*`` is an allele like any other.
    Every other column is carried along unchanged.
    """
    renamed = records.withColumnRenamed("alt", "alts")
    alts = alt_list("alts")
    return (
        renamed.select("*", F.size(alts).cast("int").alias("n_alts"), F.posexplode(alts).alias("_alt_pos", "alt"))
        .withColumn("alt_idx", (F.col("_alt_pos") + 1).cast("int"))
        .drop("_alt_pos")
    )


def typed_info_columns(info: str = "info", per_site: frozenset[str] = PER_SITE_INFO_FIELDS) -> list:
    """The variants table's typed INFO fields for an exploded allele row."""
    return [
        typed_info_field(info, key, kind, F.col("n_alts"), F.col("alt_idx"), per_site).alias(key)
        for key, kind in VARIANT_INFO_FIELDS
    ]


def variant_table(records: DataFrame) -> DataFrame:
    """Flat per-allele table with the standard INFO fields typed and defaulted."""
    alleles = explode_alleles(records.select("shard_id", "line_no", "chrom", "pos", "ref", "alt", "info"))
    return alleles.select(*ALLELE_KEY, "chrom", "pos", "ref", "alt", *typed_info_columns())


def split_multiallelic(records: DataFrame) -> DataFrame:
    """Split lines into single-ALT rows and recode each sample to that ALT.

    ``gts``: every sample's GT with ``alt_idx`` as 1 and other ALTs as 0,
    keeping reference, missing alleles, separators and phase. ``ad``: every
    sample's depths for REF and this ALT.
    """
    alleles = explode_alleles(
        records.select("shard_id", "line_no", "chrom", "pos", "ref", "alt", "format", "calls")
    ).withColumn("_ad_slot", G.key_slot("format", "AD"))
    no_gts = F.regexp_replace("calls", "[^\t]+", "")
    gts = F.arrow_udf(gts_of_alt, "array<string>")(F.coalesce(G.joined_gts("calls", "format"), no_gts), F.col("alt_idx"))
    ads = F.arrow_udf(depths_of_alt, "array<array<bigint>>")(F.col("calls"), F.col("_ad_slot"), F.col("alt_idx"))
    return alleles.select(*ALLELE_KEY, "chrom", "pos", "ref", "alt", gts.alias("gts"), ads.alias("ad"))
