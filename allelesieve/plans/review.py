"""Jobs for the people who act on findings: evidence to check, phase, and what a panel release changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.functions.clinical import STRICT, strip_text
from allelesieve.operators import carriers as CA
from allelesieve.operators.alleles import ALLELE_KEY
from allelesieve.operators.annotate import ANNOTATION_FIELDS
from allelesieve.operators.calls import with_carrier_counts
from allelesieve.plans.screening import findings, ruled_alleles
from allelesieve.runtime import bounded_broadcast, reliable_checkpoint
from allelesieve.sources.tables import CohortTables

REVIEW_FIELDS = (*ANNOTATION_FIELDS, "CLNREVSTAT", "CLNDN")


def _call_field(key: str) -> Column:
    """The text of one FORMAT field of a classified call."""
    return G.cell_field(F.col("cell"), G.key_slot("format", key))


def finding_review_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported finding with the evidence a reviewer needs to confirm it.

    The call as it was made (unsplit genotype, depths, quality, filters), what
    the annotation says, and how common the allele is in the cohort. The
    evidence travels with each call through the screen, so that the cohort is
    read once and repeated lines keep a row each.
    """
    t = CohortTables(spark, tables_dir)
    ruled = with_carrier_counts(ruled_alleles(t, fields=REVIEW_FIELDS))
    carried = ("format", "filter", "CLNSIG", "CLNREVSTAT", "CLNDN", "carrier_count", "called_samples")
    found = CA.resolve_compound_hets(CA.classify_calls(ruled, t.shards, keep=carried))
    depths = F.split(_call_field("AD"), ",")
    return found.select(
        *ALLELE_KEY, "sample", "gene", "chrom", "pos", "ref", "alt", "status",
        G.print_gt(_call_field("GT")).alias("gt"),
        F.get(depths, F.lit(0)).try_cast("bigint").alias("ref_depth"),
        F.get(depths, F.col("alt_idx")).try_cast("bigint").alias("alt_depth"),
        G.int_field(_call_field("GQ")).alias("gq"),
        F.coalesce(_call_field("FT"), F.lit("")).alias("ft"),
        "filter", "CLNSIG", "CLNREVSTAT", "CLNDN", "carrier_count", "called_samples")


def phase_of_hets(hets: DataFrame) -> DataFrame:
    """Whether a person's single hits in one gene lie on different copies of it.

    ``hets`` are classified calls with their ``format``. A variant seen on
    several lines counts once, by its first line. Returns ``sample, gene,
    variants, phase`` where there are two variants or more. ``trans``: some
    two lie on different copies. ``cis``: all lie on one copy. ``unknown``:
    phasing doesn't tell. Only genotypes phased in the same block of a contig
    can be compared, but two alleles of one genotype always lie apart.
    """
    gt = _call_field("GT")
    calls = hets.select(
        "sample", "gene", "chrom", "pos", "ref", "alt",
        F.struct(*ALLELE_KEY).alias("at"),
        F.when(gt.contains("|"), F.struct("chrom", G.int_field(_call_field("PS")).alias("ps"))).alias("block"),
        F.array_position(G.gt_alleles(gt), F.col("alt_idx").cast("string")).alias("place"))
    variants = calls.groupBy("sample", "gene", "chrom", "pos", "ref", "alt").agg(
        F.min_by(F.struct("at", "block", "place"), "at").alias("v")).select("sample", "gene", "v.*")
    # Counts of distinct values tell what comparing all pairs would.
    counted = variants.groupBy("sample", "gene").agg(
        F.count("*").alias("variants"),
        F.count_distinct(F.struct("at.shard_id", "at.line_no")).alias("lines"),
        F.count("block").alias("phased"),
        F.count_distinct("block").alias("blocks"),
        F.count_distinct(F.when(F.col("block").isNotNull(), F.struct("block", "place"))).alias("copies"))
    apart = (F.col("lines") < F.col("variants")) | (F.col("copies") > F.col("blocks"))
    together = (F.col("phased") == F.col("variants")) & (F.col("blocks") == 1)
    phase = F.when(apart, "trans").when(together, "cis").otherwise("unknown")
    return counted.where("variants >= 2").select("sample", "gene", "variants", phase.alias("phase"))


def compound_het_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For people with several single hits in a recessive gene, whether both copies of the gene are hit."""
    t = CohortTables(spark, tables_dir)
    calls = CA.classify_calls(ruled_alleles(t, STRICT), t.shards, STRICT, keep=("format",))
    return phase_of_hets(calls.where(F.col("status") == CA.HET))


def gene_versions(gene_rules: DataFrame) -> DataFrame:
    """``gene, version``: the first release of the gene list that has the gene."""
    text = strip_text("sf_version")
    number = F.when(text.rlike(r"^[0-9]+([.][0-9]*)?$"), text.try_cast("double"))
    versions = gene_rules.groupBy(strip_text("gene").alias("gene")).agg(F.min(number).alias("version"))
    return versions.where("version is not null")


def panel_version_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each release of the gene list added: genes, and people with a finding only because of them."""
    t = CohortTables(spark, tables_dir)
    versions = gene_versions(t.gene_rules)
    held = reliable_checkpoint(
        findings(t).join(bounded_broadcast(versions), "gene").select("sample", "version").distinct(), "versions")
    people = held.groupBy("version").agg(F.count("*").alias("people"))
    first = held.groupBy("sample").agg(F.min("version").alias("version"))
    new = first.groupBy("version").agg(F.count("*").alias("new_people"))
    releases = versions.groupBy("version").agg(F.count("*").alias("genes"))
    joined = releases.join(people, "version", "left").join(new, "version", "left").fillna(0, ["people", "new_people"])
    # One row a release, so this window is small.
    so_far = F.sum("new_people").over(Window.orderBy("version"))
    return joined.select("version", "genes", "people", "new_people", so_far.alias("people_so_far"))
