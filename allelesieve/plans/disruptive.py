"""Variants that probably destroy a panel gene's product although no annotation lists them.

The annotation only knows variants that somebody has reported. A variant that
shifts the reading frame of an exon, or hits the two bases beside one where the
transcript is spliced, deserves a look even if it is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allelesieve.operators.alleles import ALLELE_KEY, explode_alleles
from allelesieve.operators.annotate import SITE_KEY, rename_contigs
from allelesieve.operators.calls import with_carrier_counts
from allelesieve.operators.intervals import gtf_attribute, overlap_pairs
from allelesieve.operators.rules import gene_list
from allelesieve.runtime import bounded_broadcast, reliable_checkpoint
from allelesieve.sources.tables import CohortTables

FRAMESHIFT, SPLICE = "frameshift", "splice"
# Exons are short, so narrow bins keep the number of exons that an allele meets small.
_BIN = 10_000


def panel_exons(t: CohortTables) -> DataFrame:
    """Exons of panel genes, and whether their transcript goes on before and after them."""
    panel = gene_list(t.gene_lists, "panel").select("gene").distinct()
    exons = t.gene_features.where("feature = 'exon'").select(
        F.col("seqname").alias("chrom"), "start", "end", gtf_attribute("attributes", "gene_name").alias("gene"),
        gtf_attribute("attributes", "transcript_id").alias("transcript")).join(bounded_broadcast(panel), "gene", "left_semi")
    # A window partition holds one transcript's exons.
    whole = Window.partitionBy("chrom", "transcript")
    goes_on = lambda further: F.coalesce(F.col("transcript").isNotNull() & further, F.lit(False))
    return exons.select("chrom", "start", "end", "gene",
                        goes_on(F.min("start").over(whole) < F.col("start")).alias("before"),
                        goes_on(F.max("end").over(whole) > F.col("end")).alias("after")).distinct()


def effect_regions(exons: DataFrame) -> DataFrame:
    """``chrom, start0, end, gene, effect``: exons for frameshifts, and the two bases at each splice site."""
    region = lambda first, last, effect: F.struct((first - 1).alias("start0"), last.alias("end"), F.lit(effect).alias("effect"))
    start, end = F.col("start"), F.col("end")
    regions = F.array(region(start, end, FRAMESHIFT), F.when(F.col("before"), region(start - 2, start - 1, SPLICE)),
                      F.when(F.col("after"), region(end + 1, end + 2, SPLICE)))
    return exons.select("chrom", "gene", F.explode(F.filter(regions, lambda r: r.isNotNull())).alias("r")).select(
        "chrom", "r.start0", "r.end", "gene", "r.effect").distinct()


def disruptive_sites(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """``chrom, pos, ref, alt, gene, effect`` of the variants among ``sites`` that have an effect.

    A base that REF and ALT share at their start isn't touched if their lengths
    differ. An insertion touches no base and lies between two.
    """
    longer = F.length("alt") - F.length("ref")
    anchored = (longer != 0) & (F.substring("ref", 1, 1) == F.substring("alt", 1, 1))
    first = F.col("pos") - 1 + anchored.cast("int")
    last = F.col("pos") - 1 + F.length("ref")
    placed = sites.select(*SITE_KEY, (longer % 3 != 0).alias("shifts"), (first == last).alias("between"),
                          F.when(first == last, first - 1).otherwise(first).alias("start0"), F.when(first == last, last + 1).otherwise(last).alias("end"))
    met = overlap_pairs(placed, regions, _BIN)
    inside = (F.col("r_start0") <= F.col("start0")) & (F.col("end") <= F.col("r_end"))
    effect = F.when(F.col("r_effect") == FRAMESHIFT, F.col("shifts") & inside).otherwise(~F.col("between"))
    return met.where(effect).select(*SITE_KEY, F.col("r_gene").alias("gene"), F.col("r_effect").alias("effect")).distinct()


def unlisted_disruptive(t: CohortTables) -> DataFrame:
    """Disruptive cohort alleles without an annotation, with their carriers; repeated lines keep a row each.

    Sites are judged first, from their own columns alone. Genotypes are read only for those that remain.
    """
    regions = reliable_checkpoint(effect_regions(panel_exons(t)), "exon-regions")
    sites = explode_alleles(t.records.select("chrom", "pos", "ref", "alt")).where("alt != '*'").select(*SITE_KEY)
    listed = rename_contigs(t.annotations.select(*SITE_KEY), t.contig_aliases)
    new = reliable_checkpoint(disruptive_sites(sites, regions).join(listed, [*SITE_KEY], "left_anti"), "unlisted-sites")
    lines = t.records.select("shard_id", "line_no", "chrom", "pos", "ref", "alt", "format", "calls")
    kept = explode_alleles(lines).join(bounded_broadcast(new), [*SITE_KEY])
    return with_carrier_counts(kept).select(*ALLELE_KEY, *SITE_KEY, "gene", "effect", "carrier_count", "called_samples")


def unlisted_disruptive_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort variants in panel genes that no annotation lists but that probably destroy the gene's product."""
    return unlisted_disruptive(CohortTables(spark, tables_dir))
