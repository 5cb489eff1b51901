"""Sample lists and header declarations of cohort shards.

Every shard names its samples on its ``#CHROM`` line. Shards usually share
one list, so names are indexed per *distinct* list (keyed by a hash of the
list) rather than per shard: the index has (distinct lists x samples) rows,
which stays small however many shards there are, and cells find their names
with an equi-join on (list_key, sample_idx).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.genotypes import computed_once
from allelesieve.runtime import bounded_broadcast

FIXED_VCF_COLUMNS = 9


def _sample_names(sample_line):
    fields = F.split(sample_line, "\t")
    return F.slice(fields, FIXED_VCF_COLUMNS + 1, F.greatest(F.size(fields) - FIXED_VCF_COLUMNS, F.lit(0)))


def shard_sample_lists(shards: DataFrame) -> DataFrame:
    """Per shard: ``list_key`` (hash of the ordered names), ``set_key`` (hash of
    the sorted names) and ``n_samples``."""
    names = _sample_names(F.col("sample_line"))
    return shards.select(
        "shard_id",
        F.sha2(F.array_join(names, "\t"), 256).alias("list_key"),
        F.sha2(F.array_join(F.array_sort(names), "\t"), 256).alias("set_key"),
        F.size(names).cast("long").alias("n_samples"),
    )


def one_line_per_list(shards: DataFrame) -> DataFrame:
    """``list_key, sample_line`` for each distinct sample list.

    A map-side combine keeps one copy of each list per partition.
    """
    names = _sample_names(F.col("sample_line"))
    lists = shards.select(F.sha2(F.array_join(names, "\t"), 256).alias("list_key"), "sample_line")
    return lists.groupBy("list_key").agg(F.any_value("sample_line").alias("sample_line"))


def list_sample_index(shards: DataFrame) -> DataFrame:
    """``list_key, sample_idx, sample``: every distinct sample list, exploded once."""
    return one_line_per_list(shards).select(
        "list_key",
        F.posexplode(_sample_names(F.col("sample_line"))).alias("sample_idx", "sample"),
    ).withColumn("sample_idx", F.col("sample_idx").cast("int"))


def shard_sample_index(shards: DataFrame) -> DataFrame:
    """``shard_id, sample_idx, sample``: each shard's samples in column order."""
    return shards.select(
        "shard_id",
        F.posexplode(_sample_names(F.col("sample_line"))).alias("sample_idx", "sample"),
    ).withColumn("sample_idx", F.col("sample_idx").cast("int"))


def attach_sample_names(cells: DataFrame, shards: DataFrame) -> DataFrame:
    """Give each exploded cell (``shard_id``, ``sample_idx``) its sample name.

    Cells of unknown shards, or past the end of their shard's list, are
    dropped. Both lookups are broadcast when their size allows.
    """
    lists = bounded_broadcast(shard_sample_lists(shards).select("shard_id", "list_key"))
    index = bounded_broadcast(list_sample_index(shards))
    return cells.join(lists, "shard_id").join(index, ["list_key", "sample_idx"]).drop("list_key")


def attach_name_lists(lines: DataFrame, shards: DataFrame) -> DataFrame:
    """Give each line its shard's sample ``names`` in column order. Lines of unknown shards are dropped.

    Names are kept once for each distinct list, however many shards share it.
    """
    lists = shard_sample_lists(shards).select("shard_id", "list_key")
    names = one_line_per_list(shards).select("list_key", _sample_names(F.col("sample_line")).alias("names"))
    return lines.join(bounded_broadcast(lists), "shard_id").join(bounded_broadcast(names), "list_key").drop("list_key")


def sample_list_check(shards: DataFrame) -> DataFrame:
    """``shard_id, matches, same_set`` against the cohort sample order.

    The cohort order is the list shared by the most shards; ties go to the
    list of the smallest shard_id.
    """
    lists = shard_sample_lists(shards)
    cohort = (
        lists.groupBy("list_key", "set_key")
        .agg(F.count("*").alias("n_shards"), F.min("shard_id").alias("first_shard"))
        .orderBy(F.desc("n_shards"), F.asc("first_shard"))
        .limit(1)
        .select(F.col("list_key").alias("cohort_list"), F.col("set_key").alias("cohort_set"), F.lit(1).alias("_one"))
    )
    return (
        lists.withColumn("_one", F.lit(1))
        .join(F.broadcast(cohort), "_one")
        .select(
            "shard_id",
            (F.col("list_key") == F.col("cohort_list")).alias("matches"),
            (F.col("set_key") == F.col("cohort_set")).alias("same_set"),
        )
    )


def cohort_cell_order(shards: DataFrame) -> DataFrame:
    """``shard_id, order``: which of a shard's cells belongs to each person of the cohort order.

    Has the shards that list the cohort's names, in any order. A list that holds
    a name twice can't be reordered, so it is left out unless it is the cohort
    order itself. Lists are matched by name once each, not once for each shard.
    """
    names = _sample_names(F.col("sample_line"))
    facts = shard_sample_lists(shards).join(sample_list_check(shards), "shard_id").join(
        shards.select("shard_id", (F.size(F.array_distinct(names)) == F.size(names)).alias("unique")), "shard_id")
    usable = facts.where(F.col("matches") | (F.col("same_set") & F.col("unique")))
    lists = usable.groupBy("list_key", "matches").agg(F.first("n_samples").alias("n"))
    index = list_sample_index(shards).join(bounded_broadcast(lists), "list_key")
    places = index.where("matches").select("sample", F.col("sample_idx").alias("place"))
    moved = index.where("not matches").join(places, "sample").groupBy("list_key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "sample_idx"))), lambda p: p["sample_idx"]).alias("order"))
    kept = lists.where("matches and n > 0").select("list_key", F.sequence(F.lit(0), F.col("n").cast("int") - 1).alias("order"))
    return usable.select("shard_id", "list_key").join(kept.unionByName(moved), "list_key").select("shard_id", "order")


def in_cohort_order(calls: F.Column, order: F.Column, missing: str = "./.") -> F.Column:
    """A line's cells moved to the cohort's order; a person without a cell gets ``missing``."""
    cell = lambda cells, at: F.coalesce(F.nullif(F.get(cells, at), F.lit("")), F.lit(missing))
    return F.array_join(computed_once(F.split(calls, "\t"), lambda cells: F.transform(order, lambda at: cell(cells, at))), "\t")


def without_samples(lines: DataFrame, shards: DataFrame, left_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines and shards as if the people in ``left_out`` (``sample``) had never been listed.

    A person without a cell gets an empty one. The columns to keep are found once for each sample list.
    """
    fields = F.split("sample_line", "\t")
    lists = shard_sample_lists(shards).select("shard_id", "list_key")
    kept = list_sample_index(shards).join(left_out, "sample", "left_anti").groupBy("list_key").agg(
        F.sort_array(F.collect_list("sample_idx")).alias("kept"))
    columns = lists.join(bounded_broadcast(kept), "list_key", "left").select(
        "shard_id", F.coalesce("kept", F.array().cast("array<int>")).alias("kept"))
    cells = computed_once(F.split("calls", "\t"), lambda c: F.transform("kept", lambda at: F.coalesce(F.get(c, at), F.lit(""))))
    names = computed_once(fields, lambda f: F.transform("kept", lambda at: F.get(f, at + FIXED_VCF_COLUMNS)))
    cut = lines.join(bounded_broadcast(columns), "shard_id").withColumn("calls", F.array_join(cells, "\t")).drop("kept")
    named = F.concat(F.slice(fields, 1, FIXED_VCF_COLUMNS), names)
    return cut, shards.join(columns, "shard_id").withColumn("sample_line", F.array_join(named, "\t")).drop("kept")


def header_field_spec(shards: DataFrame) -> DataFrame:
    """INFO and FORMAT declarations of each shard header.

    ``shard_id, kind, field, number, type``; a repeated declaration in one
    header keeps its first occurrence.
    """
    lines = shards.select("shard_id", F.posexplode(F.split("header", "\n")).alias("header_line", "text"))
    decl = lines.where(F.col("text").startswith("##INFO=<") | F.col("text").startswith("##FORMAT=<")).select(
        "shard_id",
        "header_line",
        F.when(F.col("text").startswith("##INFO=<"), F.lit("INFO")).otherwise(F.lit("FORMAT")).alias("kind"),
        F.regexp_extract("text", r"[<,]ID=([^,>]*)", 1).alias("field"),
        F.regexp_extract("text", r"[<,]Number=([^,>]*)", 1).alias("number"),
        F.regexp_extract("text", r"[<,]Type=([^,>]*)", 1).alias("type"),
    )
    first = decl.groupBy("shard_id", "kind", "field").agg(
        F.min_by(F.struct("number", "type"), "header_line").alias("d")
    )
    return first.select("shard_id", "kind", "field", "d.number", "d.type")


def contig_lengths(shards: DataFrame) -> DataFrame:
    """``chrom, length`` from ``##contig=<ID=…,length=…>`` header lines (first length wins)."""
    lines = shards.select("shard_id", F.explode(F.split("header", "\n")).alias("text")).where(
        F.col("text").startswith("##contig=<")
    )
    parsed = lines.select(
        F.regexp_extract("text", r"[<,]ID=([^,>]*)", 1).alias("chrom"),
        F.regexp_extract("text", r"[<,]length=([0-9]+)", 1).try_cast("bigint").alias("length"),
        "shard_id",
    )
    return parsed.groupBy("chrom").agg(F.min_by("length", "shard_id").alias("length"))
