"""Column expressions over the text fields of a VCF record.

Everything here builds plain Spark SQL expressions (regex, split, try_cast),
so the work stays in the JVM and inside whole-stage code generation where
Spark allows it. None of these functions trigger a job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# INFO fields typed into the variants table: (name, kind). Every field but
# AN carries one value per ALT allele.
VARIANT_INFO_FIELDS: tuple[tuple[str, str], ...] = (
    ("AF", "double"),
    ("AN", "long"),
    ("AC", "long"),
    ("QUALapprox", "long"),
    ("AS_QUALapprox", "long"),
    ("SCORE", "double"),
)
PER_SITE_INFO_FIELDS = frozenset({"AN"})


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def info_value(info: Column | str, key: str) -> Column:
    """Text of the first ``key`` entry of a ``;``-joined INFO string.

    The value is what follows the entry's first ``=``. A bare flag gives
    ``''`` and an absent key gives null. A repeated key keeps its first value.
    """
    pattern = f"(?:^|;){re.escape(key)}(?:=([^;]*))?(?=;|$)"
    return F.get(F.regexp_extract_all(_col(info), F.lit(pattern), F.lit(1)), 0)


def info_map(info: Column | str) -> Column:
    """INFO as ``map<string,string>``: flags map to ``''``; first value wins.

    ``str_to_map`` rejects repeated keys, so entries are de-duplicated by
    keeping each key's first position before the map is built.
    """
    entries = F.transform(
        F.split(_col(info), ";"),
        lambda e: F.struct(
            F.substring_index(e, "=", 1).alias("key"),
            F.when(F.instr(e, "=") > 0, F.regexp_extract(e, "^[^=]*=(.*)$", 1)).otherwise(F.lit(""))
            .alias("value"),
        ),
    )
    return F.map_from_entries(
        F.filter(
            entries,
            lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1,
        )
    )


def allele_value(raw: Column, n_alts: Column, alt_idx: Column) -> Column:
    """Pick ALT ``alt_idx``'s element of a per-ALT INFO value.

    A comma list as long as the ALT list gives element ``alt_idx`` (1-based);
    a single value serves every ALT; any other list gives null.
    """
    parts = F.split(raw, ",")
    return (
        F.when(F.size(parts) == n_alts, F.get(parts, alt_idx - 1))
        .when(F.size(parts) == 1, F.get(parts, 0))
    )


def lenient_long(text: Column, default: int | None = 0) -> Column:
    """Integer from text through a double, so ``3.7`` is 3; bad text gives ``default``."""
    value = text.try_cast("double").try_cast("bigint")
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def lenient_double(text: Column, default: float | None = 0.0) -> Column:
    """Double from text; empty, ``.`` or non-numeric text gives ``default``."""
    value = text.try_cast("double")
    return value if default is None else F.coalesce(value, F.lit(default).cast("double"))


def typed_info_field(info: Column | str, key: str, kind: str, n_alts: Column, alt_idx: Column,
                     per_site: frozenset[str] = PER_SITE_INFO_FIELDS) -> Column:
    """One typed INFO field of one ALT allele, defaulted to 0 when unusable. A list is no value for a ``per_site`` field."""
    raw = info_value(info, key)
    if key not in per_site:
        raw = allele_value(raw, n_alts, alt_idx)
    else:
        raw = F.when(F.size(F.split(raw, ",")) == 1, raw)
    return lenient_double(raw) if kind == "double" else lenient_long(raw)


def alt_list(alt: Column | str) -> Column:
    """ALT alleles as an array; ``.`` (no ALT) gives an empty array."""
    alt = _col(alt)
    return F.when(alt == ".", F.array().cast("array<string>")).otherwise(F.split(alt, ","))


def dot_list(text: Column | str, sep: str) -> Column:
    """Split ``text`` on a literal separator; ``.`` gives an empty array."""
    text = _col(text)
    return F.when(text == ".", F.array().cast("array<string>")).otherwise(F.split(text, re.escape(sep)))


def qual_value(qual: Column | str) -> Column:
    """QUAL as a double; ``.`` or unparsable text is null."""
    return _col(qual).try_cast("double")


def contig_rank(chrom: Column | str) -> Column:
    """Natural contig order: chr1..chr22 numerically, then X, Y, M; others last."""
    chrom = _col(chrom)
    bare = F.regexp_replace(chrom, "^chr", "")
    return (
        F.when(bare.rlike("^[0-9]+$"), bare.try_cast("int"))
        .when(bare == "X", F.lit(23))
        .when(bare == "Y", F.lit(24))
        .when(bare.isin("M", "MT"), F.lit(25))
        .otherwise(F.lit(1000))
    )
