"""The reduction at the heart of every export and screen: P/LP alleles in panel genes.

Plan shape: the annotation side is renamed, keyed and filtered to
reportable panel sites first (all of that reads annotation columns only);
the cohort then explodes its ALTs and meets that small table in one
broadcast hash join. Nothing about genotypes is parsed before the join, so
the cost of a line that fails is one scan of its site columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.clinical import COMPAT
from allelesieve.operators.alleles import ALLELE_KEY, explode_alleles, typed_info_columns
from allelesieve.operators.annotate import ANNOTATION_FIELDS, SITE_KEY, annotate, annotation_sites, key_annotations
from allelesieve.operators.filters import filter_panel, filter_significance
from allelesieve.operators.rules import gene_list
from allelesieve.operators.pruning import bounded_site_ranges, range_predicate
from allelesieve.runtime import reliable_checkpoint
from allelesieve.sources.tables import CohortTables


def keyed_annotations(tables: CohortTables, fields: tuple[str, ...] = ANNOTATION_FIELDS, info: bool = False) -> DataFrame:
    """Annotations renamed to cohort contigs, one row per site key (lowest id), with the INFO ``fields``.

    ``info`` keeps the whole INFO text as well.
    """
    sites = annotation_sites(tables.annotations, tables.contig_aliases, fields)
    return key_annotations(sites if info else sites.drop("info"))


def reportable_annotations(tables: CohortTables, mode: str = COMPAT, panel: DataFrame | None = None,
                           fields: tuple[str, ...] = ANNOTATION_FIELDS, significance: Column | None = None) -> DataFrame:
    """Keyed annotations that are P/LP and name a panel gene.

    Keying comes first: the lowest id decides a site even if another id at
    that site would pass the filters. ``significance`` replaces the P/LP test;
    it may use the INFO ``fields`` and, for any other, the text ``info``.
    """
    panel = gene_list(tables.gene_lists, "panel") if panel is None else panel
    keyed = keyed_annotations(tables, fields, info=significance is not None)
    return filter_panel(filter_significance(keyed, mode, significance).drop("info"), panel, mode)


def stored_reportable_annotations(tables: CohortTables, mode: str = COMPAT, fields: tuple[str, ...] = ANNOTATION_FIELDS,
                                  significance: Column | None = None) -> DataFrame:
    """``reportable_annotations`` computed once and kept in the shared checkpoint folder.

    For jobs that use the small annotation side more than once (the allele
    join, its size check, the rule lookup): the annotation pass then runs
    once instead of once per use.
    """
    return reliable_checkpoint(reportable_annotations(tables, mode, fields=fields, significance=significance))


def pathogenic_alleles(
    tables: CohortTables,
    mode: str = COMPAT,
    records: DataFrame | None = None,
    panel: DataFrame | None = None,
    reportable: DataFrame | None = None,
    prune: bool = True,
) -> DataFrame:
    """Cohort alleles matching a reportable annotation, with the line's fields.

    Carries ``info``, ``format``, ``calls`` and the ALT text ``alts`` for
    later genotype work, plus the annotation's CLNSIG, CLNSIGCONF,
    GENEINFO, MC and variation_id. ``reportable`` passes an annotation side
    already computed (see ``stored_reportable_annotations``). ``prune``
    states the reportable sites as position ranges on the record scan, so
    Parquet can skip row groups away from them (on a stream the predicate is
    applied as a filter).
    """
    records = tables.records if records is None else records
    if reportable is None:
        # Used twice when pruning (the ranges and the join), so computed once.
        reportable = reportable_annotations(tables, mode, panel)
        reportable = reliable_checkpoint(reportable, "reportable") if prune else reportable
    if prune:
        records = records.where(range_predicate(bounded_site_ranges(reportable)))
    return annotate(explode_alleles(records), reportable, how="inner", key=SITE_KEY)


def variant_rows(alleles: DataFrame) -> DataFrame:
    """The variants table: one row per allele with annotation and typed INFO fields.

    Here a list of as many values as ALTs is read per allele for every field.
    """
    return alleles.select(*ALLELE_KEY, "chrom", "pos", "ref", "alt", "CLNSIG", "GENEINFO", "MC",
                          *typed_info_columns(per_site=frozenset()))


def kept_lines(alleles: DataFrame) -> DataFrame:
    """Lines with at least one kept allele, each once, back in unsplit form."""
    return alleles.dropDuplicates(["shard_id", "line_no"]).select(
        "shard_id", "line_no", "chrom", "pos", "ref", "alts", "info", "format", "calls"
    )


def sorted_tags_input(alleles: DataFrame) -> DataFrame:
    """Distinct non-empty GENEINFO strings of the kept alleles."""
    return alleles.select(F.col("GENEINFO").alias("geneinfo")).where(
        F.col("geneinfo").isNotNull() & (F.col("geneinfo") != "")
    ).distinct()
