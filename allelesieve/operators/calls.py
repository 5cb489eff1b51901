"""Per-sample operators: unpivoting cells and counting alleles over them.

Counting (prevalence, frequency) works on each line's GT text in place,
with no sample explode and no shuffle. Unpivoting explodes cells and should
run after site filters, since its output is sites x samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.operators.alleles import ALLELE_KEY, explode_alleles
from allelesieve.operators.samples import attach_name_lists, list_sample_index, shard_sample_lists
from allelesieve.runtime import bounded_broadcast

FORMAT_SLOTS = ("GT", "AD", "GQ", "PS", "RGQ", "FT")


def explode_cells(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per line and sample with ``sample`` and the cell's split ``fields``.

    ``names`` lists the samples of the line's shard; one without a cell gets an
    empty cell, and cells beyond the list are dropped. FORMAT slots are computed
    once per line, before the explode.
    """
    slots = [G.key_slot("format", key).alias(f"_{key.lower()}_slot") for key in FORMAT_SLOTS]
    cells = F.length("calls") - F.length(F.replace("calls", F.lit("\t"), F.lit(""))) + 1
    missing = F.greatest(F.size("names") - cells, F.lit(0))
    slot_cols = [f"_{key.lower()}_slot" for key in FORMAT_SLOTS]
    with_slots = lines.select(*keep, "names", F.concat("calls", F.repeat(F.lit("\t"), missing)).alias("calls"), *slots)
    exploded = with_slots.select(*keep, "names", *slot_cols, F.posexplode(G.cell_list("calls")).alias("_at", "_cell"))
    return exploded.where(F.col("_at") < F.size("names")).select(
        *keep, *slot_cols, F.get("names", F.col("_at")).alias("sample"), F.split("_cell", ":").alias("_fields"))


def _slot(key: str) -> F.Column:
    return F.get(F.col("_fields"), F.col(f"_{key.lower()}_slot"))


def sample_table(lines: DataFrame, shards: DataFrame, dense: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot lines to one row per (line, sample) with printed GT and typed FORMAT.

    ``dense`` keeps every call; otherwise only calls with an allele index
    above 0 are kept. Sample names are looked up once per line, not per call.
    ``keep`` names extra line columns to carry (such as chrom or pos).
    """
    base_keep = ("shard_id", "line_no", *keep)
    cells = explode_cells(attach_name_lists(lines, shards), base_keep)
    gt_text = _slot("GT")
    if not dense:
        cells = cells.where(G.has_non_ref(gt_text))
    return cells.select(
        *base_keep,
        "sample",
        G.print_gt(gt_text).alias("gt"),
        G.depth_list(_slot("AD"), F.col("_ad_slot") >= 0).alias("ad"),
        G.int_field(_slot("GQ")).alias("gq"),
        G.int_field(_slot("PS")).alias("ps"),
        G.int_field(_slot("RGQ")).alias("rgq"),
        F.coalesce(_slot("FT"), F.lit("")).alias("ft"),
    )


def _line_alleles(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Lines with ``_gts``: every cell's GT, joined by tabs."""
    return records.select(*keep, _cell_alleles().alias("_gts"))


def _cell_alleles() -> F.Column:
    """Every cell's GT as one text, over which alleles are counted without a step for each cell; empty without any GT."""
    return F.coalesce(G.joined_gts("calls", "format"), F.lit(""))


def _matches(text: F.Column, pattern: F.Column) -> F.Column:
    return F.regexp_count(text, pattern).cast("long")


def _count_of(text: F.Column, *characters: str) -> F.Column:
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def _called_samples(gts: F.Column) -> F.Column:
    """All cells but those with only missing alleles, of which there are few. A cell's first character rules most out."""
    cells = F.concat(F.lit("\t"), gts)
    return _count_of(cells, "\t") - _matches(cells, F.lit(r"\t(?![^./|\t])[.]?(?:[/|][.]?)*+(?![^\t])"))


def _called_alleles(gts: F.Column) -> F.Column:
    """All alleles but missing ones. Each has a tab or separator before it."""
    cells = F.concat(F.lit("\t"), gts)
    return _count_of(cells, "\t", "/", "|") - _matches(cells, F.lit(r"[/|\t](?![^./|\t])[.]?(?![^/|\t])"))


def _whole_allele(allele: F.Column) -> F.Column:
    """Regex for ``allele`` as a whole. It starts with the digits and looks back from them, since most places don't have them."""
    return F.concat(allele, F.lit(r"(?<![^/|\t]"), allele, F.lit(r")(?![^/|\t])"))


def _carriers(gts: F.Column, allele: F.Column) -> F.Column:
    return _matches(gts, F.concat(_whole_allele(allele), F.lit(r"[^\t]*+")))


def _copies(gts: F.Column, allele: F.Column) -> F.Column:
    return _matches(gts, _whole_allele(allele))


def allele_counts(records: DataFrame, shards: DataFrame, keep: tuple[str, ...] = ("chrom", "pos", "ref", "alt")) -> DataFrame:
    """Per ALT allele: carriers, cohort size, called samples, allele copies, called alleles.

    A sample is called when any GT allele is present, and carries ALT ``k``
    when any allele equals ``k`` (so ``1/2`` carries both ALTs). Line-level
    counts are computed before the ALT explode and shared by its alleles.
    """
    line_cols = tuple(dict.fromkeys(("shard_id", "line_no", *[c for c in keep if c != "alt"], "alt")))
    lines = _line_alleles(records, line_cols).select(
        "*", _called_samples(F.col("_gts")).alias("called_samples"), _called_alleles(F.col("_gts")).alias("called_alleles")
    )
    alleles = explode_alleles(lines)
    allele = F.col("alt_idx").cast("string")
    counted = alleles.select(
        *ALLELE_KEY,
        *keep,
        _carriers(F.col("_gts"), allele).alias("carrier_count"),
        "called_samples",
        _copies(F.col("_gts"), allele).alias("allele_count"),
        "called_alleles",
    )
    sizes = bounded_broadcast(shard_sample_lists(shards).select("shard_id", F.col("n_samples").alias("total_samples")))
    return counted.join(sizes, "shard_id", "left")


def prevalence(records: DataFrame, shards: DataFrame, keep: tuple[str, ...] = ("chrom", "pos", "ref", "alt")) -> DataFrame:
    """``carrier_count, total_samples, called_samples, allele_count`` per allele."""
    counts = allele_counts(records, shards, keep)
    return counts.select(*ALLELE_KEY, *keep, "carrier_count", "total_samples", "called_samples", "allele_count")


def with_carrier_counts(alleles: DataFrame) -> DataFrame:
    """Exploded alleles with ``carrier_count`` and ``called_samples`` of their line added."""
    counted = alleles.withColumn("_gts", _cell_alleles())
    return counted.withColumns({"carrier_count": _carriers(F.col("_gts"), F.col("alt_idx").cast("string")),
                                "called_samples": _called_samples(F.col("_gts"))}).drop("_gts")


def prevalence_of_alleles(alleles: DataFrame, shards: DataFrame, keep: tuple[str, ...] = ("chrom", "pos", "ref", "alt")) -> DataFrame:
    """Prevalence counts for already exploded alleles (with their line's ``format`` and ``calls``).

    Meant for a filtered allele set, where counting per allele row is cheaper
    than going back to the lines.
    """
    allele = F.col("alt_idx").cast("string")
    counted = alleles.select(*ALLELE_KEY, *keep, _cell_alleles().alias("_gts")).select(
        *ALLELE_KEY,
        *keep,
        _carriers(F.col("_gts"), allele).alias("carrier_count"),
        _called_samples(F.col("_gts")).alias("called_samples"),
        _copies(F.col("_gts"), allele).alias("allele_count"),
    )
    sizes = bounded_broadcast(shard_sample_lists(shards).select("shard_id", F.col("n_samples").alias("total_samples")))
    return counted.join(sizes, "shard_id", "left").select(
        *ALLELE_KEY, *keep, "carrier_count", "total_samples", "called_samples", "allele_count"
    )


def allele_frequency(records: DataFrame, shards: DataFrame) -> DataFrame:
    """Frequency among called alleles and carrier rate among called samples.

    Each ratio is null when its divisor is 0.
    """
    counts = allele_counts(records, shards, keep=())
    return counts.select(
        *ALLELE_KEY,
        "called_alleles",
        F.try_divide(F.col("allele_count").cast("double"), F.col("called_alleles")).alias("allele_freq"),
        F.try_divide(F.col("carrier_count").cast("double"), F.col("called_samples")).alias("carrier_rate"),
    )


def sample_call_rates(records: DataFrame, shards: DataFrame) -> DataFrame:
    """Per sample: cells, called cells, cells with a non-reference allele, call rate.

    A line whose FORMAT has no GT counts as not called. Cells are counted per
    sample list and column first, which combines map-side, so that names are
    joined onto one row per list and column instead of one per cell.
    """
    lists = bounded_broadcast(shard_sample_lists(shards).select("shard_id", "list_key"))
    gts = F.coalesce(G.line_gt_texts("calls", "format"), F.transform(F.split("calls", "\t"), lambda _: F.lit(".")))
    cells = records.join(lists, "shard_id").select("list_key", F.posexplode(gts).alias("sample_idx", "_gt"))
    alleles = G.gt_alleles(F.col("_gt"))
    flags = cells.select(
        "list_key",
        F.col("sample_idx").cast("int").alias("sample_idx"),
        F.coalesce(F.exists(alleles, G.is_present_allele), F.lit(False)).cast("int").alias("_called"),
        G.has_non_ref(F.col("_gt")).cast("int").alias("_non_ref"),
    )
    per_column = flags.groupBy("list_key", "sample_idx").agg(
        F.count("*").alias("cells"), F.sum("_called").alias("called"), F.sum("_non_ref").alias("non_ref")
    )
    named = per_column.join(list_sample_index(shards), ["list_key", "sample_idx"])
    per_sample = named.groupBy("sample").agg(
        F.sum("cells").cast("long").alias("cells"),
        F.sum("called").cast("long").alias("called"),
        F.sum("non_ref").cast("long").alias("non_ref"),
    )
    return per_sample.withColumn("call_rate", F.try_divide(F.col("called").cast("double"), F.col("cells")))
