"""Column expressions over clinical annotation text and gene names.

Two readings exist for several tests. ``compat`` applies the literal
tests (substring tests on raw text); ``strict`` follows the
wording of the gene rule table (exact symbols, split significance, SO ids).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPAT = "compat"
STRICT = "strict"
MODES = (COMPAT, STRICT)

# Significance values that make an annotation reportable.
REPORTABLE_SIGNIFICANCE = ("Pathogenic", "Likely_pathogenic")

# Consequence labels the compat screen treats as truncating (substring test).
TRUNCATING_LABELS = ("splice_donor_variant", "splice_acceptor_variant", "stop_gained", "frameshift_variant")
# The same consequences as Sequence Ontology ids, used by the strict reading:
# splice donor, splice acceptor, stop gained, frameshift.
TRUNCATING_SO_IDS = ("SO:0001575", "SO:0001574", "SO:0001587", "SO:0001589")

# The single site the C282Y rule reports, in cohort contig naming.
SINGLE_SITE_CHROM = "chr6"
SINGLE_SITE_POS = 26092913

# Rule texts of the gene rule table, with our short names, in the order the
# table introduces them.
RULE_NAMES: tuple[tuple[str, str], ...] = (
    ("All P and LP", "any"),
    ("All hemi, het, homozygous P and LP", "xl_any"),
    ("All hemi or homozygous P and LP or 2 het. P/LP variants", "xl_recessive"),
    ("P and LP (2 variants)", "biallelic"),
    ("P and LP (truncating variants only)", "truncating"),
    ("p.C282Y homozygotes only", "single_site"),
)


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(text: Column | str) -> Column:
    """Trim white space at both ends, carriage returns included."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def rule_name(rule_text: Column | str) -> Column:
    """Short name of a trimmed rule text, null for unknown texts."""
    rule_text = _col(rule_text)
    expr = None
    for text, name in RULE_NAMES:
        expr = (F.when if expr is None else expr.when)(rule_text == text, F.lit(name))
    return expr


def list_symbol(entry: Column | str) -> Column:
    """Gene symbol of one gene-list line: trimmed, one trailing ``:`` removed.

    Blank lines and ``#`` comments give null.
    """
    text = strip_text(entry)
    return F.when((text != "") & ~text.startswith("#"), F.regexp_replace(text, ":$", ""))


def gene_symbols(geneinfo: Column | str) -> Column:
    """GENEINFO symbols in order: split on ``|``, each before its first ``:``."""
    return F.transform(F.split(_col(geneinfo), "[|]"), lambda g: F.substring_index(g, ":", 1))


def consequence_ids(mc: Column | str) -> Column:
    """MC SO ids in order: split on ``,``, each before its first ``|``."""
    return F.transform(F.split(_col(mc), ","), lambda m: F.substring_index(m, "|", 1))


def _any_element_in(elements: Column, values: tuple[str, ...]) -> Column:
    return F.coalesce(F.exists(elements, lambda e: e.isin(*values)), F.lit(False))


def is_reportable_significance(clnsig: Column | str, mode: str = COMPAT) -> Column:
    """P/LP test on CLNSIG.

    compat: some ``,``-separated element equals Pathogenic or
    Likely_pathogenic, so ``Pathogenic/Likely_pathogenic`` fails.
    strict: elements split on ``,``, ``/`` or ``|``. Null always fails.
    """
    pattern = "," if check_mode(mode) == COMPAT else "[,/|]"
    return _any_element_in(F.split(_col(clnsig), pattern), REPORTABLE_SIGNIFICANCE)


def is_truncating(mc: Column | str, mode: str = COMPAT) -> Column:
    """Truncating consequence: label substring (compat) or SO id (strict)."""
    mc = _col(mc)
    if check_mode(mode) == COMPAT:
        test = None
        for label in TRUNCATING_LABELS:
            hit = mc.contains(label)
            test = hit if test is None else test | hit
        return F.coalesce(test, F.lit(False))
    return _any_element_in(consequence_ids(mc), TRUNCATING_SO_IDS)
