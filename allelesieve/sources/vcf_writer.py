"""Write allele rows back as VCF text: per shard or as one combined output.

Each kept allele becomes one single-ALT line. Fields declared with
``Number=A``, ``R`` or ``G`` keep the elements of that ALT (A: its own; R:
REF and its own; G: the genotypes over REF and that ALT, three or, of a haploid
call, two); other fields are copied. GT is recoded so the ALT is 1 and other ALTs 0.
The annotation fields copied onto the allele are appended to INFO and
declared in the header.

Output layout: a VCF "file" is a folder of ordered part files whose
concatenation in name order is the VCF (header first). The lines are range
partitioned on (shard, section, line order), so a large shard spreads over
several writer tasks instead of one, and Spark's part numbering keeps the
order. ``single_file`` asks for one part instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.genotype_arrays import cells_of_alt
from allelesieve.operators.samples import header_field_spec
from allelesieve.runtime import bounded_broadcast

ANNOTATION_INFO = ("CLNSIG", "CLNSIGCONF", "GENEINFO", "MC")
# Header declarations for the annotation fields appended to INFO.
ANNOTATION_DECLARATIONS = (
    '##INFO=<ID=CLNSIG,Number=.,Type=String,Description="Clinical significance of the matched annotation">',
    '##INFO=<ID=CLNSIGCONF,Number=.,Type=String,Description="Conflicting significance counts of the matched annotation">',
    '##INFO=<ID=GENEINFO,Number=1,Type=String,Description="Gene symbols and ids of the matched annotation">',
    '##INFO=<ID=MC,Number=.,Type=String,Description="Molecular consequences of the matched annotation">',
)


def subset_value(value: Column, number: Column, alt_idx: Column, n_alts: Column) -> Column:
    """The elements of one ALT of a comma list, by the field's declared Number.

    A list whose length does not fit the declaration is copied unchanged;
    a missing element prints ``.``.
    """
    parts = F.split(value, ",")
    n = F.size(parts)

    def at(i: Column) -> Column:
        return F.coalesce(F.get(parts, i), F.lit("."))

    tri = (alt_idx * (alt_idx + 1) / 2).cast("int")
    return (
        F.when((number == "A") & (n == n_alts), at(alt_idx - 1))
        .when((number == "R") & (n == n_alts + 1), F.concat_ws(",", at(F.lit(0)), at(alt_idx)))
        .when(
            (number == "G") & (n == ((n_alts + 1) * (n_alts + 2) / 2).cast("int")),
            F.concat_ws(",", at(F.lit(0)), at(tri), at(tri + alt_idx)),
        )
        .when((number == "G") & (n == n_alts + 1), F.concat_ws(",", at(F.lit(0)), at(alt_idx)))
        .otherwise(value)
    )


def split_info(info: Column, numbers: Column, alt_idx: Column, n_alts: Column) -> Column:
    """INFO cut to one ALT by each field's declared Number; null where nothing is left.

    With a single ALT, as on most lines, every field stays as it is and none is taken apart.
    """
    entries = F.split(info, ";")

    def one(entry: Column) -> Column:
        key = F.substring_index(entry, "=", 1)
        value = F.regexp_extract(entry, "^[^=]*=(.*)$", 1)
        number = F.coalesce(F.try_element_at(numbers, key), F.lit("."))
        return F.when(F.instr(entry, "=") > 0, F.concat(key, F.lit("="), subset_value(value, number, alt_idx, n_alts))).otherwise(entry)

    cut = F.when(n_alts == 1, info).otherwise(F.array_join(F.transform(entries, one), ";"))
    return F.when(~info.isin(".", ""), F.nullif(cut, F.lit("")))


def _annotation_info() -> Column:
    return F.concat_ws(";", *[F.when(F.col(k).isNotNull(), F.concat(F.lit(f"{k}="), F.col(k))) for k in ANNOTATION_INFO])


def split_cells(calls: Column, fmt: Column, numbers: Column, alt_idx: Column, n_alts: Column) -> Column:
    """A line's sample cells cut to one ALT, with GT recoded to it.

    Most lines have one ALT and genotypes of single digits 0 and 1. Cutting
    changes nothing in them, so their cells are passed on as they are.
    """
    declared = F.array_join(F.transform(F.split(fmt, ":"), lambda key: F.when(key == "GT", key).otherwise(
        F.coalesce(F.try_element_at(numbers, key), F.lit(".")))), ":")
    # The tab marks the start of a genotype. After alleles that stay as they are nothing else may come.
    recoded = F.concat(F.lit("\t"), calls).rlike(r"\t[01.]?+(?:[/|][01.]?+)*+[^:\t]")
    changed = (calls != "") & ((n_alts > 1) | fmt.rlike(":GT(:|$)") | recoded)
    return F.coalesce(F.arrow_udf(cells_of_alt, "string")(F.when(changed, calls), declared, alt_idx, n_alts), calls)


def field_numbers(shards: DataFrame) -> DataFrame:
    """``shard_id, info_numbers, format_numbers``: declared Number per field name."""
    spec = header_field_spec(shards)

    def numbers(kind: str) -> Column:
        entries = F.filter(F.collect_list(F.struct("kind", "field", "number")), lambda e: e["kind"] == kind)
        return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["field"], e["number"])))

    return spec.groupBy("shard_id").agg(numbers("INFO").alias("info_numbers"), numbers("FORMAT").alias("format_numbers"))


def split_record_lines(alleles: DataFrame, shards: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``shard_id, line_no, alt_idx, line`` and the columns to ``keep``: one single-ALT VCF line per allele row.

    ``alleles`` holds exploded alleles with their line's columns (``id``,
    ``qual``, ``filter``, ``info``, ``format``, ``calls``, ``n_alts``) and
    the annotation columns to append.
    """
    numbers = bounded_broadcast(field_numbers(shards))
    rows = alleles.join(numbers, "shard_id", "left")
    k, n = F.col("alt_idx"), F.col("n_alts")
    # The matched annotation replaces what the line said under the same key.
    replaced = F.array_compact(F.array(*[F.when(F.col(key).isNotNull(), F.lit(key)) for key in ANNOTATION_INFO]))
    own = F.filter(F.split("info", ";"), lambda e: ~F.array_contains(replaced, F.substring_index(e, "=", 1)))
    info = split_info(F.array_join(own, ";"), F.col("info_numbers"), k, n)
    added = _annotation_info()
    full_info = F.coalesce(
        F.when((info.isNull()) & (added == ""), F.lit(".")),
        F.when(info.isNull(), added),
        F.when(added == "", info),
        F.concat(info, F.lit(";"), added),
    )
    cells = split_cells(F.col("calls"), F.col("format"), F.col("format_numbers"), k, n)
    fixed = [F.col("chrom"), F.col("pos").cast("string"), F.col("id"), F.col("ref"), F.col("alt"), F.col("qual"), F.col("filter")]
    line = F.concat_ws("\t", *fixed, full_info, F.col("format"), cells)
    sites_only = F.concat_ws("\t", *fixed, full_info)
    return rows.select(
        "shard_id", "line_no", "alt_idx", *keep, F.when(F.col("format") == "", sites_only).otherwise(line).alias("line")
    )


def header_lines(shards: DataFrame, extra: tuple[str, ...] = ANNOTATION_DECLARATIONS) -> DataFrame:
    """``shard_id, header_no, line``: a shard's ``##`` lines, the extra declarations
    not already present, then its ``#CHROM`` line."""
    existing = shards.select("shard_id", F.posexplode(F.split("header", "\n")).alias("header_no", "line")).where(
        F.col("line") != ""
    )
    adds = shards.select(
        "shard_id",
        F.inline(F.array(*[F.struct(F.lit(10_000_000 + i).alias("header_no"), F.lit(d).alias("line")) for i, d in enumerate(extra)])),
    )
    ids = F.regexp_extract("line", r"^##INFO=<ID=([^,>]*)", 1)
    declared = existing.select("shard_id", ids.alias("_id")).where(F.col("_id") != "")
    new = adds.withColumn("_id", ids).join(declared, ["shard_id", "_id"], "left_anti").drop("_id")
    chrom_line = shards.select("shard_id", F.lit(20_000_000).alias("header_no"), F.col("sample_line").alias("line"))
    return existing.unionByName(new).unionByName(chrom_line)


def _ordered_lines(header: DataFrame, data: DataFrame, key: str | None) -> DataFrame:
    head = header.select(
        *([key] if key else []), F.lit(0).alias("_section"), F.lit("").alias("_shard_order"),
        F.col("header_no").cast("bigint").alias("_o1"), F.lit(0).cast("bigint").alias("_o2"), "line",
    )
    body = data.select(
        *([key] if key else []), F.lit(1).alias("_section"), F.col("shard_id").alias("_shard_order"),
        F.col("line_no").cast("bigint").alias("_o1"), F.col("alt_idx").cast("bigint").alias("_o2"), "line",
    )
    return head.unionByName(body)


def write_vcf_by_shard(header: DataFrame, data: DataFrame, out_dir: str, compression: str | None = None) -> str:
    """Write one VCF folder per shard under ``out_dir/shard_id=<id>/``.

    ``header`` is ``header_lines`` output; ``data`` is ``split_record_lines``
    output. Lines are kept in shard line order; the header comes first.
    """
    lines = _ordered_lines(header, data, "shard_id").withColumn("_key", F.col("shard_id"))
    order = ["_key", "_section", "_o1", "_o2"]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ordered.select("shard_id", "line").write.mode("errorifexists").partitionBy("shard_id")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(out_dir)
    return out_dir


def write_vcf_combined(header: DataFrame, data: DataFrame, out_dir: str, single_file: bool = False,
                       compression: str | None = None) -> str:
    """Write one VCF: ``header`` lines, then every data line by shard and line order."""
    lines = _ordered_lines(header.drop("shard_id"), data, None)
    order = ["_section", "_shard_order", "_o1", "_o2"]
    if single_file:
        ordered = lines.orderBy(*order).coalesce(1)
    else:
        ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ordered.select("line").write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(out_dir)
    return out_dir
