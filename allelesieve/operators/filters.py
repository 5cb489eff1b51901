"""Site filters: clinical significance, gene panel, and the reportable catalog.

All of them read annotation columns only, so they can run on the small,
keyed annotation side before it meets the cohort. Gene lists are tiny and
broadcast after a size check; the substring tests of the compat reading
become a broadcast nested-loop semi-join against that list, the exact
tests of the strict reading an equi-join on exploded symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.clinical import (
    COMPAT,
    REPORTABLE_SIGNIFICANCE,
    SINGLE_SITE_POS,
    TRUNCATING_LABELS,
    TRUNCATING_SO_IDS,
    check_mode,
    consequence_ids,
    gene_symbols,
    is_reportable_significance,
)
from allelesieve.runtime import bounded_broadcast

PANEL_GENE = "_panel_gene"


def filter_significance(df: DataFrame, mode: str = COMPAT, predicate: Column | None = None) -> DataFrame:
    """Keep rows whose CLNSIG is pathogenic or likely pathogenic.

    ``predicate`` replaces the built-in test with any boolean Column.
    """
    test = predicate if predicate is not None else is_reportable_significance("CLNSIG", mode)
    return df.where(test)


def _gene_list(genes: DataFrame) -> DataFrame:
    return bounded_broadcast(genes.select(F.col("gene").alias(PANEL_GENE)).distinct())


def mentions_any(df: DataFrame, text: str, genes: DataFrame, how: str = "left_semi", extra: Column | None = None) -> DataFrame:
    """Semi- (or anti-) join rows whose ``text`` contains ``SYMBOL:`` of a listed gene.

    Each row is returned once however many genes match. ``extra`` adds a
    further condition to the match.
    """
    cond = F.col(text).contains(F.concat(F.col(PANEL_GENE), F.lit(":")))
    if extra is not None:
        cond = cond & extra
    return df.join(_gene_list(genes), cond, how)


def lists_any_symbol(df: DataFrame, symbols: Column, genes: DataFrame, key: list[str], how: str = "left_semi") -> DataFrame:
    """Semi- (or anti-) join rows whose symbol array holds a listed gene exactly.

    Symbols are exploded with the row's ``key`` and matched by an equi-join,
    so the cost is linear in the rows. Rows sharing a key must share their
    symbols (true for copies of one line).
    """
    exploded = df.select(*key, F.explode(symbols).alias(PANEL_GENE))
    hits = exploded.join(_gene_list(genes), PANEL_GENE, "left_semi").select(*key).distinct()
    return df.join(hits, key, how)


def filter_panel(df: DataFrame, genes: DataFrame, mode: str = COMPAT, key: tuple[str, ...] = ("chrom", "pos", "ref", "alt")) -> DataFrame:
    """Keep rows whose GENEINFO names a panel gene.

    compat: ``SYMBOL:`` as a case-sensitive substring, so ``KREMEN1:`` passes
    for MEN1. strict: a GENEINFO symbol equals a panel gene. Null fails.
    """
    if check_mode(mode) == COMPAT:
        return mentions_any(df.where(F.col("GENEINFO").isNotNull()), "GENEINFO", genes)
    return lists_any_symbol(df.where(F.col("GENEINFO").isNotNull()), gene_symbols("GENEINFO"), genes, list(key))


def _contains_any(text: str, words: tuple[str, ...]) -> Column:
    test = None
    for word in words:
        hit = F.col(text).contains(word)
        test = hit if test is None else test | hit
    return test


def reportable_catalog(sites: DataFrame, panel: DataFrame, recessive: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Reportable annotations for the panel, judged on annotation text alone.

    compat, six tests on the raw INFO text: no ``Conflicting``; mentions
    ``Pathogenic`` or ``Likely_pathogenic``; names a panel ``SYMBOL:``; no
    ``KREMEN1``; a recessive gene needs a truncating consequence label; an
    ``HFE:`` row must sit at the C282Y position.

    strict: significance split on ``,``, ``/`` or ``|`` must hold P or LP
    and no element starting with ``Conflicting``; genes are exact GENEINFO
    symbols; no KREMEN1 test; the recessive test reads MC SO ids and exempts
    the HFE row at the C282Y position.
    """
    if check_mode(mode) == COMPAT:
        base = sites.where(
            ~F.col("info").contains("Conflicting")
            & _contains_any("info", REPORTABLE_SIGNIFICANCE)
            & ~F.col("info").contains("KREMEN1")
            & (~F.col("info").contains("HFE:") | (F.col("pos") == SINGLE_SITE_POS))
        )
        in_panel = mentions_any(base, "info", panel)
        return mentions_any(in_panel, "info", recessive, how="left_anti", extra=~_contains_any("info", TRUNCATING_LABELS))

    elements = F.split(F.coalesce(F.col("CLNSIG"), F.lit("")), "[,/|]")
    symbols = F.when(F.col("GENEINFO").isNull(), F.array().cast("array<string>")).otherwise(gene_symbols("GENEINFO"))
    truncating = F.coalesce(
        F.arrays_overlap(consequence_ids("MC"), F.array(*[F.lit(s) for s in TRUNCATING_SO_IDS])), F.lit(False)
    )
    is_hfe = F.array_contains(symbols, "HFE")
    exempt = is_hfe & (F.col("pos") == SINGLE_SITE_POS)
    base = sites.withColumn("_symbols", symbols).where(
        F.exists(elements, lambda e: e.isin(*REPORTABLE_SIGNIFICANCE))
        & ~F.exists(elements, lambda e: e.startswith("Conflicting"))
        & (~is_hfe | (F.col("pos") == SINGLE_SITE_POS))
    )
    in_panel = lists_any_symbol(base, F.col("_symbols"), panel, ["variation_id"])
    needs_truncating = in_panel.where(~truncating & ~exempt)
    failing = lists_any_symbol(needs_truncating, F.col("_symbols"), recessive, ["variation_id"]).select("variation_id")
    return in_panel.join(failing, "variation_id", "left_anti").drop("_symbols")
