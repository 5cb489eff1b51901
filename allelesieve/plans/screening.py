"""Cohort screening jobs: rules, verdicts, findings, counts and reports.

The screen works on the P/LP panel alleles only. Rules attach once per
distinct GENEINFO; cells are exploded only for those alleles and reduced
to calls holding the allele before anything is shuffled. The per-person
steps (compound hets, tag lists) shuffle by sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.functions.clinical import COMPAT, STRICT
from allelesieve.functions.vcf_fields import contig_rank
from allelesieve.operators import carriers as CA
from allelesieve.operators.alleles import ALLELE_KEY
from allelesieve.operators.annotate import ANNOTATION_FIELDS
from allelesieve.operators.calls import prevalence_of_alleles
from allelesieve.operators.rules import attach_rules_with, load_rules, rule_lookup
from allelesieve.plans.pathogenic import (
    pathogenic_alleles,
    reportable_annotations,
    sorted_tags_input,
    stored_reportable_annotations,
    variant_rows,
)
from allelesieve.runtime import bounded_broadcast, fresh_dir, number_rows, reliable_checkpoint
from allelesieve.sources.sinks import write_ordered_lines, write_tsv
from allelesieve.sources.tables import CohortTables

# Relative standard deviation of the distinct-count sketch used for the
# approximate per-gene carrier counts.
APPROX_RSD = 0.01


def rules_by_geneinfo(t: CohortTables, select_mode: str = COMPAT, match_mode: str = COMPAT,
                      reportable: DataFrame | None = None) -> DataFrame:
    """Gene and rule per GENEINFO string of the reportable annotations.

    Built from the small annotation side, which holds every GENEINFO a kept
    allele can have, so attaching rules needs no extra pass over the cohort.
    """
    reportable = reportable_annotations(t, select_mode) if reportable is None else reportable
    return rule_lookup(reportable, load_rules(t.gene_rules, any_case=match_mode == COMPAT), match_mode)


def ruled_alleles(t: CohortTables, mode: str = COMPAT, fields: tuple[str, ...] = ANNOTATION_FIELDS,
                  significance: Column | None = None) -> DataFrame:
    """P/LP panel alleles with the gene and rule that apply to them, and the annotation's INFO ``fields``."""
    reportable = stored_reportable_annotations(t, mode, fields, significance)
    alleles = pathogenic_alleles(t, mode, reportable=reportable)
    return attach_rules_with(alleles, rules_by_geneinfo(t, mode, mode, reportable))


def classified_calls(t: CohortTables, mode: str = COMPAT, significance: Column | None = None) -> DataFrame:
    return CA.classify_calls(ruled_alleles(t, mode, significance=significance), t.shards, mode)


def resolved_findings(t: CohortTables, mode: str = COMPAT, significance: Column | None = None) -> DataFrame:
    """Findings after compound-het resolution: one row per kept call."""
    return CA.resolve_compound_hets(classified_calls(t, mode, significance), mode)


def attach_gene_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P/LP panel alleles with their first-match substring rule gene."""
    ruled = ruled_alleles(CohortTables(spark, tables_dir), COMPAT)
    return ruled.select(*ALLELE_KEY, "GENEINFO", "gene", "rule")


def attach_gene_rules_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P/LP panel alleles with their rule gene by exact symbol (compat P/LP panel set)."""
    t = CohortTables(spark, tables_dir)
    reportable = stored_reportable_annotations(t, COMPAT)
    ruled = attach_rules_with(pathogenic_alleles(t, COMPAT, reportable=reportable), rules_by_geneinfo(t, COMPAT, STRICT, reportable))
    return ruled.select(*ALLELE_KEY, "GENEINFO", "gene", "rule")


def classify_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ruled allele's calls labelled ``hit`` or ``het``."""
    calls = classified_calls(CohortTables(spark, tables_dir), COMPAT)
    return calls.select(*ALLELE_KEY, "sample", "gene", "status")


def compound_het_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, plus hets with a second het of the same tag in the same person."""
    kept = resolved_findings(CohortTables(spark, tables_dir), COMPAT)
    return kept.select(*ALLELE_KEY, "sample", "tag", "status")


def findings(t: CohortTables, mode: str = COMPAT) -> DataFrame:
    """Every reported finding with its person, gene, site and verdict."""
    kept = resolved_findings(t, mode)
    return kept.select(*ALLELE_KEY, "sample", "gene", "chrom", "pos", "ref", "alt", "status")


def findings_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported finding as a row: person, gene, site and verdict."""
    return findings(CohortTables(spark, tables_dir), COMPAT)


def screen(t: CohortTables, mode: str = COMPAT, significance: Column | None = None) -> DataFrame:
    """``sample, tags`` for every person with at least one finding.

    ``significance`` is a caller's own test in place of the P/LP test (see ``reportable_annotations``).
    """
    return CA.findings_by_sample(resolved_findings(t, mode, significance))


def screen_tables(spark: SparkSession, tables_dir: str, mode: str = COMPAT) -> DataFrame:
    """``sample, tags`` of the screen over the tables in ``tables_dir``, without writing a report."""
    return screen(CohortTables(spark, tables_dir), mode)


def cohort_screen_findings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per person, gene tags of reportable findings (literal reading of the rules).

    The result is materialised once; the carrier report text is written from
    it to ``out_dir/carrier_report.txt`` (a fresh folder by default).
    """
    by_sample = reliable_checkpoint(screen(CohortTables(spark, tables_dir), COMPAT))
    write_carrier_report(by_sample, f"{(out_dir or fresh_dir(spark, 'screen')).rstrip('/')}/carrier_report.txt")
    return by_sample


def cohort_screen_findings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, gene tags of findings under the rule table's wording."""
    return screen(CohortTables(spark, tables_dir), STRICT)


def carrier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct people with a finding."""
    return CA.carrier_count(resolved_findings(CohortTables(spark, tables_dir), COMPAT))


def carrier_count_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct people with a finding under the strict reading."""
    return CA.carrier_count(resolved_findings(CohortTables(spark, tables_dir), STRICT))


def report_lines(by_sample: DataFrame) -> DataFrame:
    """The carrier report as ``line_no, line``.

    Line 1 is ``carrier_count<TAB>N``; then one line per sample in ascending
    order, the sample followed by its tags, tab-separated.
    """
    header = by_sample.agg(F.count("*").alias("n")).select(
        F.lit(0).alias("_part"), F.lit("").alias("sample"), F.concat(F.lit("carrier_count\t"), F.col("n").cast("string")).alias("line")
    )
    body = by_sample.select(
        F.lit(1).alias("_part"), "sample", F.concat_ws("\t", F.col("sample"), F.array_join("tags", "\t")).alias("line")
    )
    numbered = number_rows(header.unionByName(body), ["_part", "sample"], "line_no")
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "line")


def write_carrier_report(by_sample: DataFrame, path: str) -> str:
    """Write the carrier report as one text file."""
    return write_ordered_lines(report_lines(by_sample), path, ["line_no"])


def carrier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text report: a carrier count line, then one tag line per person."""
    return report_lines(reliable_checkpoint(screen(CohortTables(spark, tables_dir), COMPAT)))


def gene_carrier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gene: distinct carriers, findings and het findings."""
    found = findings(CohortTables(spark, tables_dir), COMPAT)
    return found.groupBy("gene").agg(
        F.count_distinct("sample").alias("carriers"),
        F.count("*").alias("findings"),
        F.count_if(F.col("status") == CA.HET).alias("het_findings"),
    )


def approx_gene_carrier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gene, distinct carriers estimated with a HyperLogLog++ sketch.

    The sketch merges map-side, so a gene carried by a large share of the
    cohort costs one small sketch per partition instead of a distinct set.
    """
    found = findings(CohortTables(spark, tables_dir), COMPAT)
    return found.groupBy("gene").agg(F.approx_count_distinct("sample", APPROX_RSD).cast("long").alias("carriers_est"))


def findings_with_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finding joined to every disease row of its gene (kept once if none)."""
    t = CohortTables(spark, tables_dir)
    found = findings(t, COMPAT)
    diseases = bounded_broadcast(
        t.gene_rules.select(
            F.regexp_replace("gene", r"^\s+|\s+$", "").alias("gene"),
            F.col("row_no").cast("int"),
            "disease",
            "phenotype_category",
            "inheritance",
        )
    )
    return found.join(diseases, "gene", "left").select(
        *ALLELE_KEY, "sample", "gene", "row_no", "disease", "phenotype_category", "inheritance"
    )


def sample_finding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: findings, distinct genes and hits."""
    found = findings(CohortTables(spark, tables_dir), COMPAT)
    return found.groupBy("sample").agg(
        F.count("*").alias("findings"),
        F.count_distinct("gene").alias("genes"),
        F.count_if(F.col("status") == CA.HIT).alias("hits"),
    )


def panel_prevalence(t: CohortTables, mode: str = COMPAT) -> DataFrame:
    """Carriers, cohort size, called samples and allele copies of each P/LP panel allele."""
    return prevalence_of_alleles(pathogenic_alleles(t, mode), t.shards)


def pathogenic_prevalence(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carriers, cohort size, called samples and allele copies of each P/LP panel allele.

    Also written as a TSV report with a header to ``out_dir/prevalence.tsv``.
    """
    counts = reliable_checkpoint(panel_prevalence(CohortTables(spark, tables_dir), COMPAT))
    write_prevalence(counts, f"{(out_dir or fresh_dir(spark, 'prevalence')).rstrip('/')}/prevalence.tsv")
    return counts


def tag_counts(t: CohortTables, mode: str = COMPAT) -> DataFrame:
    """``sample, tag, n``: how many of a person's findings carry each tag.

    The long form of the per-person tag lists; a partial aggregation, so a
    person or tag with many findings is combined before the shuffle.
    """
    return resolved_findings(t, mode).groupBy("sample", "tag").agg(F.count("*").alias("n"))


def write_prevalence(prevalence: DataFrame, path: str) -> str:
    """Write the prevalence table as a TSV with a header, in genomic order."""
    ordered = [contig_rank("chrom"), "chrom", "pos", "ref", "alt", "shard_id", "line_no"]
    return write_tsv(prevalence, path, ordered)


def geneinfo_tag_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct GENEINFO strings of the P/LP panel alleles, ranked by byte order.

    Also written as a text list, one string per line, to ``out_dir/geneinfo_tags.txt``.
    """
    tags = sorted_tags_input(pathogenic_alleles(CohortTables(spark, tables_dir), COMPAT))
    numbered = number_rows(tags, ["geneinfo"], "ordinal")
    ranked = numbered.select(F.col("ordinal").cast("int").alias("ordinal"), "geneinfo")
    out = (out_dir or fresh_dir(spark, "geneinfo-tags")).rstrip("/")
    write_ordered_lines(ranked.select("ordinal", F.col("geneinfo").alias("line")), f"{out}/geneinfo_tags.txt", ["ordinal"])
    return ranked


def genomic_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P/LP panel alleles ranked in natural contig order, then position and alleles."""
    variants = variant_rows(pathogenic_alleles(CohortTables(spark, tables_dir), COMPAT))
    order = [contig_rank("chrom"), "chrom", "pos", "ref", "alt", "shard_id", "line_no", "alt_idx"]
    ranked = number_rows(variants.select(*ALLELE_KEY, "chrom", "pos", "ref", "alt"), order, "rank")
    return ranked.select("rank", *ALLELE_KEY, "chrom", "pos")
