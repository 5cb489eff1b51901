"""Carrier screening: classify calls under gene rules and resolve compound hets.

Only calls holding the allele can be findings, so cells are exploded and
immediately reduced to those with at least one copy; sample names are
joined after that filter. The one shuffle of the screen is by sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.functions.clinical import COMPAT, SINGLE_SITE_CHROM, SINGLE_SITE_POS, check_mode, is_truncating
from allelesieve.operators.samples import attach_sample_names

HIT = "hit"
HET = "het"
CALL_COLUMNS = ("shard_id", "line_no", "alt_idx", "chrom", "pos", "ref", "alt", "GENEINFO", "MC", "gene", "rule", "rule_name")


def verdict(rule: Column, n: Column, ploidy: Column, mc: Column, chrom: Column, pos: Column, mode: str = COMPAT) -> Column:
    """``hit``, ``het`` or null for one call under its gene's rule.

    ``n`` counts the call's copies of the allele; ``ploidy`` counts its
    allele slots, missing ones included (so ``./1`` is a het, not a hemi).
    """
    strict = check_mode(mode) != COMPAT
    at_site = (chrom == SINGLE_SITE_CHROM) & (pos == SINGLE_SITE_POS)
    biallelic = F.when(n == 2, F.lit(HIT))
    if strict:
        biallelic = biallelic.when(n == 1, F.lit(HET))
    single_site = F.when(((n == 2) if strict else (n >= 1)) & at_site, F.lit(HIT))
    return (
        F.when(rule.isin("any", "xl_any"), F.when(n >= 1, F.lit(HIT)))
        .when(
            rule == "xl_recessive",
            F.when((n == 2) | ((n == 1) & (ploidy == 1)), F.lit(HIT)).when((n == 1) & (ploidy > 1), F.lit(HET)),
        )
        .when(rule == "biallelic", biallelic)
        .when(rule == "truncating", F.when((n >= 1) & is_truncating(mc, mode), F.lit(HIT)))
        .when(rule == "single_site", single_site)
    )


def classify_calls(ruled: DataFrame, shards: DataFrame, mode: str = COMPAT, keep: tuple[str, ...] = (),
                   allele: Column | None = None) -> DataFrame:
    """One row per (ruled allele, sample) whose call is a ``hit`` or ``het``.

    ``ruled`` holds alleles with their line's ``format`` and ``calls`` and
    the columns of ``attach_rules``. Adds ``sample``, ``status`` and ``tag``
    (GENEINFO in compat, the gene in strict; ``_het`` appended for hets), and
    ``cell``, the call's own text. ``keep`` names more columns to carry.
    ``allele`` is how genotypes spell the row's ALT: its number among the line's
    ALTs if nothing is given.
    """
    columns = (*CALL_COLUMNS, *keep)
    lines = ruled.select(*columns, G.key_slot("format", "GT").alias("_gt_slot"), "calls")
    cells = lines.select(*columns, "_gt_slot", F.posexplode(G.cell_list("calls")).alias("sample_idx", "cell"))
    alleles = G.gt_alleles(G.cell_field(F.col("cell"), F.col("_gt_slot")))
    allele = F.col("alt_idx").cast("string") if allele is None else allele
    counted = cells.select(
        *columns,
        "cell",
        F.col("sample_idx").cast("int").alias("sample_idx"),
        G.count_allele(alleles, allele).alias("n"),
        G.ploidy(alleles).alias("ploidy"),
    ).where(F.col("n") >= 1)
    status = verdict(F.col("rule_name"), F.col("n"), F.col("ploidy"), F.col("MC"), F.col("chrom"), F.col("pos"), mode)
    labelled = counted.withColumn("status", status).where(F.col("status").isNotNull())
    base_tag = F.col("GENEINFO") if check_mode(mode) == COMPAT else F.col("gene")
    tagged = labelled.withColumn("tag", F.when(F.col("status") == HET, F.concat(base_tag, F.lit("_het"))).otherwise(base_tag))
    return attach_sample_names(tagged, shards).drop("sample_idx", "n", "ploidy")


def resolve_compound_hets(classified: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Keep every hit, and a het only when its sample has two or more hets in the group.

    The group is GENEINFO in compat and the gene in strict. Repeated lines
    count. Phase is ignored. One window over (sample, group) counts the
    hets; a window partition holds one person's calls in one gene, which
    the panel's sites bound, and the calls pass through once.
    """
    group = "GENEINFO" if check_mode(mode) == COMPAT else "gene"
    hets = F.count_if(F.col("status") == HET).over(Window.partitionBy("sample", group))
    counted = classified.withColumn("_hets", hets)
    return counted.where((F.col("status") == HIT) | (F.col("_hets") >= 2)).drop("_hets")


def findings_by_sample(findings: DataFrame) -> DataFrame:
    """``sample, tags``: each sample's tags ordered by chrom, pos, alt; repeats kept.

    A sample's findings are bounded by the panel's reportable sites it
    carries, so gathering them per sample is small.
    """
    ordered = F.array_sort(
        F.collect_list(F.struct("chrom", "pos", "alt", "ref", "tag", "shard_id", "line_no", "alt_idx"))
    )
    return findings.groupBy("sample").agg(F.transform(ordered, lambda f: f["tag"]).alias("tags"))


def carrier_count(findings: DataFrame) -> DataFrame:
    """Exact number of distinct samples with a finding."""
    return findings.agg(F.count_distinct("sample").alias("carrier_count"))
