"""Read VCF files (plain, gzip or block-gzipped) into record and shard frames.

Spark's text source reads ``.gz`` through Hadoop's gzip codec but does not
know the ``.bgz`` suffix, and returns the compressed bytes of such a file
as if they were text. It also keeps no line numbers, which the record frame
needs. So files are listed by Spark (the ``binaryFile`` source without its
content column), and tasks stream them through Python in Arrow batches capped
by bytes. A large block-gzipped file is cut into byte ranges that many tasks
read at once; the ranges' line counts tell where each one's numbers start. A
plain or ordinary gzip file is one task. Everything after that - splitting
lines into fields, joins, filters - is plain Spark SQL.

A file whose first line does not start with ``##fileformat=VCF`` is not a
VCF; it yields no records and is listed as rejected.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allelesieve.runtime import reliable_checkpoint
from allelesieve.sources.bgzf import is_bgzf, range_lines
from allelesieve.sources.paths import resolve_path

VCF_NAME = r"(?i)\.vcf(\.gz|\.bgz)?$"
MAGIC = b"##fileformat=VCF"
# Flush a batch of lines at this many bytes or rows, whichever comes first.
BATCH_BYTES = 8 << 20
BATCH_ROWS = 8192
# Compressed bytes of a large file that one task reads.
RANGE_BYTES = 64 << 20

LINES_SCHEMA = pa.schema([("shard_id", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
HEADERS_SCHEMA = pa.schema(
    [("shard_id", pa.string()), ("path", pa.string()), ("valid", pa.bool_()), ("header", pa.string()),
     ("sample_line", pa.string())]
)

LINES_DDL = "shard_id string, line_no bigint, line string"
HEADERS_DDL = "shard_id string, path string, valid boolean, header string, sample_line string"


def shard_stem(path: F.Column) -> F.Column:
    """File name without folder and without ``.vcf``, ``.vcf.gz`` or ``.vcf.bgz`` (any case)."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), VCF_NAME, "")


def list_vcf_files(spark: SparkSession, location: str) -> DataFrame:
    """``path, shard_id`` of every VCF file under a folder or glob, listed by Spark."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
        .select("path")
        .where(F.col("path").rlike(r"(?i)\.vcf(\.gz|\.bgz)?$"))
    )
    return listing.select("path", shard_stem(F.col("path")).alias("shard_id"))


def open_text(path: str) -> io.BufferedReader:
    """A binary line reader over ``path``, decompressing ``.gz`` and ``.bgz`` files."""
    fs, inner = resolve_path(path)
    raw = fs.open_input_stream(inner)
    if re.search(r"(?i)\.b?gz$", path):
        return io.BufferedReader(gzip.GzipFile(fileobj=raw), buffer_size=1 << 20)
    return io.BufferedReader(raw, buffer_size=1 << 20)


def _decode(raw: bytes) -> str:
    return raw.rstrip(b"\r\n").decode("utf-8", errors="replace")


def _range_data_lines(path: str, start: int, end: int) -> Iterator[bytes]:
    """The data lines of a byte range; a file that isn't block-gzipped belongs to its first range as a whole."""
    fs, inner = resolve_path(path)
    with open_text(path) as whole:
        if not whole.readline().startswith(MAGIC):
            return
        with fs.open_input_file(inner) as fh:
            if is_bgzf(fh):
                lines = range_lines(fh, start, end)
            else:
                lines = whole if start == 0 else ()
            yield from (raw for raw in lines if not raw.startswith(b"#") and raw.strip())


def _range_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each range with its number of data lines."""
    for batch in batches:
        n = [sum(1 for _ in _range_data_lines(r["path"], r["start"], r["end"])) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())], [*batch.schema.names, "n"])


def _file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Data lines of every range in the batch, numbered on from the lines before it."""
    for batch in batches:
        for part in batch.to_pylist():
            numbers, lines, size = [], [], 0
            for line_no, raw in enumerate(_range_data_lines(part["path"], part["start"], part["end"]), part["before"] + 1):
                numbers.append(line_no)
                lines.append(_decode(raw))
                size += len(raw)
                if size >= BATCH_BYTES or len(lines) >= BATCH_ROWS:
                    yield _line_batch(part["shard_id"], numbers, lines)
                    numbers, lines, size = [], [], 0
            if lines:
                yield _line_batch(part["shard_id"], numbers, lines)


def _line_batch(shard_id: str, numbers: list[int], lines: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard_id] * len(lines), pa.string()), pa.array(numbers, pa.int64()), pa.array(lines, pa.string())],
        schema=LINES_SCHEMA)


def _file_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's ``##`` lines and ``#CHROM`` line; reading stops at the first data line."""
    for batch in batches:
        rows = {name: [] for name in HEADERS_SCHEMA.names}
        for path, shard in zip(batch.column("path").to_pylist(), batch.column("shard_id").to_pylist()):
            meta, sample_line = [], None
            with open_text(path) as fh:
                first = fh.readline()
                valid = first.startswith(MAGIC)
                if valid:
                    meta.append(_decode(first))
                    for raw in fh:
                        if raw.startswith(b"##"):
                            meta.append(_decode(raw))
                            continue
                        if raw.startswith(b"#"):
                            sample_line = _decode(raw)
                        break
            for name, value in zip(
                HEADERS_SCHEMA.names, (shard, path, valid, "\n".join(meta) if valid else None, sample_line)
            ):
                rows[name].append(value)
        yield pa.RecordBatch.from_pydict(rows, schema=HEADERS_SCHEMA)


def _one_file_per_task(files: DataFrame) -> DataFrame:
    n = max(1, files.count())
    return files.repartition(n, "path")


def read_vcf_headers(files: DataFrame) -> DataFrame:
    """``shard_id, path, valid, header, sample_line`` per file (header read only)."""
    return _one_file_per_task(files.select("path", "shard_id")).mapInArrow(_file_headers, HEADERS_DDL)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file with the number of bytes that can be cut into ranges: none if it isn't block-gzipped."""
    for batch in batches:
        sizes = []
        for path in batch.column("path").to_pylist():
            fs, inner = resolve_path(path)
            with fs.open_input_file(inner) as fh:
                sizes.append(fh.size() if is_bgzf(fh) else 0)
        yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("shard_id"), pa.array(sizes, pa.int64())],
                                         ["path", "shard_id", "length"])


def byte_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Cut each file into ranges: ``path, shard_id, start, end`` and ``before``, the data lines of earlier ranges.

    Only files of more than one range are read for their line counts.
    """
    sized = _one_file_per_task(files.select("path", "shard_id")).mapInArrow(_sizes, "path string, shard_id string, length bigint")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = sized.select("path", "shard_id", "length", F.explode(starts).alias("start")).select(
        "path", "shard_id", "start", (F.col("start") + range_bytes).alias("end"), (F.col("length") > range_bytes).alias("cut"))
    ranges = reliable_checkpoint(ranges, "file-ranges")
    cut = ranges.where("cut").drop("cut")
    if cut.isEmpty():
        return ranges.select("path", "shard_id", "start", "end", F.lit(0).cast("long").alias("before"))
    counted = reliable_checkpoint(_one_range_per_task(cut).mapInArrow(
        _range_counts, "path string, shard_id string, start bigint, end bigint, n bigint"), "range-lines")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    whole = ranges.where("not cut").drop("cut").withColumn("before", F.lit(0).cast("long"))
    return numbered.unionByName(whole)


def _one_range_per_task(ranges: DataFrame) -> DataFrame:
    return ranges.repartition(max(1, ranges.count()), "path", "start")


def read_vcf_lines(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``shard_id, line_no, line``: every data line of every valid file."""
    return _one_range_per_task(byte_ranges(files, range_bytes)).mapInArrow(_file_lines, LINES_DDL)


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Split data lines into the record frame (``calls`` keeps all sample cells).

    A sites-only line has no FORMAT and no cells; both become ``''``.
    """
    fields = F.split(F.col("line"), "\t", 10)

    def col(i: int) -> F.Column:
        return F.get(fields, i)

    return lines.select(
        "shard_id",
        "line_no",
        col(0).alias("chrom"),
        col(1).try_cast("bigint").alias("pos"),
        col(2).alias("id"),
        col(3).alias("ref"),
        col(4).alias("alt"),
        col(5).alias("qual"),
        col(6).alias("filter"),
        col(7).alias("info"),
        F.coalesce(col(8), F.lit("")).alias("format"),
        F.coalesce(col(9), F.lit("")).alias("calls"),
    )


def read_vcf(spark: SparkSession, location: str | DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read VCF files into ``(records, shards, rejected)``.

    ``location`` is a folder or glob, or a DataFrame with a ``path`` column
    (a shard manifest). ``records`` has the record-frame columns with
    ``shard_id`` taken from the file name; ``shards`` has ``shard_id, path,
    header, sample_line``; ``rejected`` lists files that are not VCF. A
    block-gzipped file of over ``range_bytes`` is read by several tasks.
    """
    if isinstance(location, DataFrame):
        files = location.select("path", shard_stem(F.col("path")).alias("shard_id"))
    else:
        files = list_vcf_files(spark, location)
    headers = read_vcf_headers(files)
    shards = headers.where("valid").select("shard_id", "path", "header", "sample_line")
    rejected = headers.where(~F.col("valid")).select("shard_id", "path")
    records = parse_record_lines(read_vcf_lines(files, range_bytes))
    return records, shards, rejected


def annotation_records(records: DataFrame) -> DataFrame:
    """A sites-only annotation VCF's records in the annotation table layout.

    ``variation_id`` is the numeric ID column; lines are kept in file order
    through ``line_no``.
    """
    return records.select(
        F.col("id").try_cast("bigint").alias("variation_id"), "chrom", "pos", "ref", "alt", "qual", "filter", "info"
    )
