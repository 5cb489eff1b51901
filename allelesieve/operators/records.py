"""Line-level operators over cohort VCF records.

A record frame has one row per VCF data line: ``shard_id, line_no, chrom,
pos, id, ref, alt, qual, filter, info, format, calls``. ``calls`` stays one
tab-joined string until site-level work is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allelesieve.functions.vcf_fields import alt_list, dot_list, info_map, qual_value
from allelesieve.operators.samples import sample_list_check, shard_sample_lists
from allelesieve.runtime import bounded_broadcast

RECORD_COLUMNS = ("shard_id", "line_no", "chrom", "pos", "id", "ref", "alt", "qual", "filter", "info", "format", "calls")

# Lines per block when computing a shard's running maximum position; bounds
# the rows a single window task sorts.
ORDER_BLOCK_LINES = 100_000


def cell_count(calls) -> F.Column:
    calls = F.col(calls) if isinstance(calls, str) else calls
    return F.when(calls == "", F.lit(0)).otherwise(F.size(F.split(calls, "\t"))).cast("int")


def parse_records(records: DataFrame) -> DataFrame:
    """Typed site fields with INFO as a map; the sample tail stays unparsed."""
    return records.select(
        "shard_id",
        "line_no",
        "chrom",
        "pos",
        "id",
        "ref",
        alt_list("alt").alias("alts"),
        qual_value("qual").alias("qual"),
        dot_list("filter", ";").alias("filters"),
        info_map("info").alias("info"),
        F.split("format", ":").alias("format_keys"),
        cell_count("calls").alias("n_cells"),
    )


def multiallelic_summary(records: DataFrame) -> DataFrame:
    """Lines per shard by number of ALTs, and how many carry a ``*`` allele."""
    alts = alt_list("alt")
    return (
        records.select("shard_id", F.size(alts).cast("int").alias("n_alts"), F.array_contains(alts, "*").alias("star"))
        .groupBy("shard_id", "n_alts")
        .agg(F.count("*").alias("lines"), F.count_if("star").alias("star_lines"))
    )


def _earlier_max_pos(records: DataFrame) -> DataFrame:
    """Add ``prev_max_pos``: the greatest pos of earlier lines of the shard and contig.

    Computed in two levels so no task sorts a whole shard: lines are cut into
    blocks of ``ORDER_BLOCK_LINES`` by line_no; a window over block maxima
    gives each block's carried-in maximum, and a window inside each block
    adds the running part.
    """
    keyed = records.withColumn("_block", F.floor(F.col("line_no") / ORDER_BLOCK_LINES))
    blocks = keyed.groupBy("shard_id", "chrom", "_block").agg(F.max("pos").alias("_block_max"))
    carry = blocks.withColumn(
        "_carry",
        F.max("_block_max").over(
            Window.partitionBy("shard_id", "chrom").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_block_max")
    # Rows sharing a line_no are copies of one line, so the frame is by range
    # of line_no and excludes the current line_no.
    inner = Window.partitionBy("shard_id", "chrom", "_block").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    with_inner = keyed.withColumn("_inner", F.max("pos").over(inner))
    return (
        with_inner.join(carry, ["shard_id", "chrom", "_block"], "left")
        .withColumn("prev_max_pos", F.greatest("_inner", "_carry"))
        .drop("_block", "_inner", "_carry")
    )


def content_key(columns: list[str]) -> F.Column:
    """A 96-bit fingerprint of a line's content: xxhash64 and murmur3 of the same columns.

    Repeated lines are found by grouping on this key instead of on the full
    text, so only a few bytes per line are shuffled. Two different lines of
    one shard share a key with probability about n^2 / 2^97.
    """
    return F.struct(F.xxhash64(*columns).alias("h64"), F.hash(*columns).alias("h32"))


def shard_digests(records: DataFrame, shards: DataFrame) -> DataFrame:
    """``shard_id, lines, digest``: a fingerprint of what each listed shard holds, whatever the order of its lines.

    Each line is hashed with all its genotypes, twice, and the halves of the
    hashes are summed, so that repeated lines count and partial sums combine
    before the shuffle. The sample list takes part; line numbers don't.
    """
    content = [c for c in RECORD_COLUMNS if c != "line_no"]
    hashes = records.select("shard_id", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    half = lambda h, high: F.sum(F.shiftrightunsigned(h, 32) if high else F.col(h).bitwiseAND(F.lit((1 << 32) - 1)))
    sums = hashes.groupBy("shard_id").agg(F.count("*").alias("lines"), F.array(*[half(h, high) for h in "ab" for high in (True, False)]).alias("sums"))
    listed = shard_sample_lists(shards).select("shard_id", "list_key").join(sums, "shard_id", "left")
    text = F.concat_ws(":", "list_key", F.coalesce("lines", F.lit(0)).cast("string"), F.col("sums").cast("array<string>"))
    return listed.select("shard_id", F.coalesce("lines", F.lit(0)).alias("lines"), F.sha2(text, 256).alias("digest"))


def line_problems(records: DataFrame, shards: DataFrame) -> DataFrame:
    """``shard_id, line_no, problems`` for every input row (possibly an empty list).

    Codes: ``cell_count`` (cells differ from the shard's sample count),
    ``no_shard`` (shard not listed), ``unsorted`` (pos below an earlier
    line's on the same contig), ``repeat`` (same content as an earlier
    line), ``bad_pos`` (pos below 1), ``gt_first`` (FORMAT does not start
    with GT). All checks run on a narrow projection (keys, position, cell
    count and a content fingerprint), so the genotype text is never shuffled.
    """
    lists = bounded_broadcast(shard_sample_lists(shards).select("shard_id", "n_samples"))
    content = [c for c in RECORD_COLUMNS if c != "line_no"]
    narrow = records.select(
        "shard_id",
        "line_no",
        "chrom",
        "pos",
        cell_count("calls").alias("_cells"),
        F.col("format").startswith("GT").alias("_gt_first"),
        content_key(content).alias("_content"),
    )
    # First line of each content: a partial aggregation, so a line repeated
    # very often costs one partial row per partition; the join back carries
    # one row per content on its build side.
    firsts = narrow.groupBy("shard_id", "_content").agg(F.min("line_no").alias("_first_line"))
    checked = _earlier_max_pos(narrow.join(lists, "shard_id", "left")).join(firsts, ["shard_id", "_content"])
    codes = F.array(
        F.when(F.col("n_samples").isNotNull() & (F.col("_cells") != F.col("n_samples")), F.lit("cell_count")),
        F.when(F.col("n_samples").isNull(), F.lit("no_shard")),
        F.when(F.col("pos") < F.col("prev_max_pos"), F.lit("unsorted")),
        F.when(F.col("_first_line") < F.col("line_no"), F.lit("repeat")),
        F.when(F.col("pos") < 1, F.lit("bad_pos")),
        F.when(~F.col("_gt_first"), F.lit("gt_first")),
    )
    return checked.select("shard_id", "line_no", F.array_sort(F.filter(codes, lambda c: c.isNotNull())).alias("problems"))


def validate_records(records: DataFrame, shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (clean, quarantined); quarantined lines carry ``problems``.

    Copies of one line share its key and its problems, so the problem list
    is reduced to one row per key before it is joined back to the lines.
    """
    problems = line_problems(records, shards)
    bad = problems.where(F.size("problems") > 0).dropDuplicates(["shard_id", "line_no"])
    bad = bounded_broadcast(bad)
    clean = records.join(bad.select("shard_id", "line_no"), ["shard_id", "line_no"], "left_anti")
    quarantined = records.join(bad, ["shard_id", "line_no"], "inner")
    return clean, quarantined


def concat_shards(records: DataFrame, shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """UNION ALL of all shards that share the cohort sample order.

    Returns (records of matching shards, refused shards with ``same_set``).
    Refusing mismatched shards keeps every cell under its right sample name
    when one sample order is assumed downstream.
    """
    check = sample_list_check(shards)
    accepted = bounded_broadcast(check.where("matches").select("shard_id"))
    refused = check.where(~F.col("matches")).select("shard_id", "same_set")
    return records.join(accepted, "shard_id", "left_semi"), refused
