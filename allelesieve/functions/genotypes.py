"""Column expressions over the per-sample cells of a VCF record.

A record keeps its sample cells as one tab-joined string (``calls``). The
helpers here either work on the whole string per line (counting alleles
without exploding samples) or on one exploded cell. A cell splits on ``:``
and lines up with the FORMAT keys; trailing keys may be missing. GT alleles
split on ``/`` or ``|``; ``.`` is a missing allele and ``|`` marks phase.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GT_SEPARATORS = "[/|]"
# First field of every cell of a tab-joined line. The cell start is a
# lookbehind, not a consumed tab, so an empty first cell cannot make the
# matcher step over the next cell's tab.
CELL_FIRST_FIELD = "(?:^|(?<=\t))([^:\t]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def format_keys(fmt: Column | str) -> Column:
    return F.split(_col(fmt), ":")


def cell_list(calls: Column | str) -> Column:
    """The per-sample cells of a line, in sample-column order."""
    return F.split(_col(calls), "\t")


def key_slot(fmt: Column | str, key: str) -> Column:
    """0-based position of ``key`` among the FORMAT keys, or -1 when absent."""
    return F.array_position(format_keys(fmt), F.lit(key)).cast("int") - 1


def cell_field(cell: Column, slot: Column) -> Column:
    """Field at ``slot`` of one cell; null when the slot is -1 or past the end."""
    return F.get(F.split(cell, ":"), slot)


def line_gt_texts(calls: Column | str, fmt: Column | str) -> Column:
    """GT text of every cell of a line, as one array, without exploding samples.

    When GT is the first FORMAT key (the VCF rule) one regex pass over the
    whole line extracts all of them; otherwise each cell is split.
    """
    calls, fmt = _col(calls), _col(fmt)
    slot = key_slot(fmt, "GT")
    first = F.regexp_extract_all(calls, F.lit(CELL_FIRST_FIELD), F.lit(1))
    general = F.transform(cell_list(calls), lambda c: cell_field(c, slot))
    return F.when(slot == 0, first).when(slot > 0, general)


def joined_gts(calls: Column | str, fmt: Column | str) -> Column:
    """GT text of every cell of a line, joined by tabs; null for a line whose FORMAT has no GT."""
    calls, fmt = _col(calls), _col(fmt)
    slot = key_slot(fmt, "GT")
    per_cell = F.transform(cell_list(calls), lambda c: F.coalesce(cell_field(c, slot), F.lit("")))
    return F.when(slot == 0, F.regexp_replace(calls, ":[^\t]*+", "")).when(slot > 0, F.array_join(per_cell, "\t"))


def count_gts(calls: Column | str, fmt: Column | str, *patterns: str) -> list[Column]:
    """For each pattern how many of a line's cells have a GT that it matches as a whole.

    A pattern is a regex that matches neither an empty text nor a tab.
    """
    joined = joined_gts(calls, fmt)
    return [F.coalesce(F.regexp_count(joined, F.lit(rf"(?:^|\t)(?:{p})(?=\t|$)")), F.lit(0)) for p in patterns]


def gt_alleles(gt: Column) -> Column:
    """Allele tokens of one GT text (``.`` stays ``.``); null when GT is absent."""
    return F.when(gt.isNotNull() & (gt != ""), F.split(gt, GT_SEPARATORS))


def is_present_allele(token: Column) -> Column:
    return (token != ".") & (token != "")


def print_gt(gt: Column) -> Column:
    """Printed genotype: alleles joined by ``|`` if phased else ``/``.

    All-missing prints ``./.`` whatever its ploidy; no GT prints ``''``.
    Stated on the text itself (no split, no lambda), so it stays inside
    generated code: a GT of only ``.``, ``/`` and ``|`` is all-missing, and a
    phased GT prints every separator as ``|``.
    """
    return (
        F.when(gt.isNull() | (gt == ""), F.lit(""))
        .when(gt.rlike(r"^[./|]*$"), F.lit("./."))
        .when(F.instr(gt, "|") > 0, F.translate(gt, "/", "|"))
        .otherwise(gt)
    )


NON_REF_TOKEN = r"(^|[/|])0*[1-9][0-9]*([/|]|$)"


def has_non_ref(gt: Column) -> Column:
    """True when some allele index of the GT is above 0 (a token that is a positive integer)."""
    return F.coalesce(gt.rlike(NON_REF_TOKEN), F.lit(False))


def count_allele(alleles: Column, allele: Column) -> Column:
    """Copies of ``allele`` (text) among allele tokens; 0 for a null array."""
    return F.coalesce(F.size(F.filter(alleles, lambda a: a == allele)), F.lit(0))


def ploidy(alleles: Column) -> Column:
    """Number of allele slots, missing ones included."""
    return F.coalesce(F.size(alleles), F.lit(0))


def recode_gt(gt: Column, alt_idx: Column) -> Column:
    """GT text recoded to one ALT: ``alt_idx`` becomes 1, other ALTs 0.

    Reference (0) and missing alleles, separators and phase are kept, so
    ``1/2`` at ALT 2 prints ``0/1`` and ``./2`` prints ``./1``.
    """
    target = alt_idx.cast("string")
    tokens = F.split(gt, GT_SEPARATORS)
    seps = F.concat(F.array(F.lit("")), F.regexp_extract_all(gt, F.lit("([/|])"), F.lit(1)))
    recoded = F.transform(
        tokens,
        lambda a: F.when(a == target, F.lit("1")).when(a.rlike("^[0-9]+$") & (a != "0"), F.lit("0")).otherwise(a),
    )
    # Most genotypes hold nothing but 0 and missing alleles, which stay.
    return F.when(gt.isNull(), F.lit("")).when(~gt.rlike("[1-9]|[0-9]{2}"), gt).otherwise(
        F.array_join(F.zip_with(seps, recoded, lambda s, a: F.concat(s, a)), "")
    )


def _token(pattern: Column | str) -> Column:
    """Regex for a whole GT token equal to ``pattern``, inside a tab-joined run of GTs."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.concat(F.lit("(?<=^|[/|\t])"), pattern, F.lit("(?=[/|\t]|$)"))


def recode_line_gts(calls: Column | str, fmt: Column | str, alt_idx: Column) -> Column:
    """Every cell's GT recoded to one ALT (as ``recode_gt``), for a whole line at once.

    When GT is the first FORMAT key, the line's GTs are pulled out in one
    regex pass, joined by tabs, and recoded with two replacements on that
    one string (other numeric tokens to 0, then ``alt_idx`` to 1), so no
    per-cell lambda runs. Other lines fall back to recoding cell by cell.
    """
    calls, fmt = _col(calls), _col(fmt)
    slot = key_slot(fmt, "GT")
    k = alt_idx.cast("string")
    joined = F.array_join(F.regexp_extract_all(calls, F.lit(CELL_FIRST_FIELD), F.lit(1)), "\t")
    others = F.concat(F.lit("(?!0(?=[/|\t]|$))(?!"), k, F.lit("(?=[/|\t]|$))[0-9]+"))
    step1 = F.regexp_replace(joined, _token(others), F.lit("0"))
    step2 = F.regexp_replace(step1, _token(k), F.lit("1"))
    whole_line = F.split(step2, "\t")
    per_cell = F.transform(cell_list(calls), lambda c: recode_gt(cell_field(c, slot), alt_idx))
    return F.when(slot == 0, whole_line).otherwise(per_cell)


PLAIN_NUMBERS = "^[0-9]{1,18}(?:,[0-9]{1,18})*+$"
# An element of a comma list that doesn't read as a number.
NOT_A_NUMBER = r"(?<![^,])(?!\s*[+-]?[0-9]{1,18}\s*(?:,|$))[^,]*"


def depth_list(ad_text: Column, ad_listed: Column) -> Column:
    """AD of one cell as longs for the unsplit table.

    Missing elements are 0. AD absent from FORMAT gives ``[]``; listed in
    FORMAT but absent or ``.`` in the cell gives ``[0]``. Missing elements are
    replaced in the text, so that no lambda runs and it stays inside generated code.
    """
    text = F.coalesce(ad_text, F.lit("."))
    numbers = F.when(text.rlike(PLAIN_NUMBERS), text).otherwise(F.regexp_replace(text, NOT_A_NUMBER, "0"))
    return F.when(ad_listed, F.split(numbers, ",").try_cast("array<bigint>")).otherwise(F.array().cast("array<bigint>"))


def split_depths(ad_text: Column, alt_idx: Column) -> Column:
    """AD of one cell restricted to REF and one ALT: ``[ad[0], ad[alt_idx]]``.

    Missing elements are 0; an AD absent from FORMAT or the cell gives ``[]``.
    """
    elems = F.split(ad_text, ",")

    def pick(i: Column) -> Column:
        return F.coalesce(F.get(elems, i).try_cast("bigint"), F.lit(0).cast("bigint"))

    return F.when(ad_text.isNull(), F.array().cast("array<bigint>")).otherwise(F.array(pick(F.lit(0)), pick(alt_idx)))


def int_field(text: Column) -> Column:
    """Integer FORMAT value or 0; anything but a plain number goes through a double, so decimals truncate.

    Missing values are told apart first, because a failed cast takes long.
    """
    number = F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    return F.coalesce(F.when(~text.isin(".", ""), number), F.lit(0).cast("bigint"))
