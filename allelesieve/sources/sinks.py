"""Writers for the job outputs: ordered text files, TSV reports and Parquet.

Text outputs that must be one ordered file (a report, a BED, an interval
list, a combined VCF) are sorted by Spark and then coalesced into a single
writer task; the sort keeps its order through the coalesce. Large outputs
stay partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from allelesieve.sources.paths import resolve_path

PARQUET_COMPRESSION = "zstd"


def write_ordered_lines(
    lines: DataFrame, path: str, order_by: list[Column | str], compression: str | None = None
) -> str:
    """Write column ``line`` as one text file, ordered by ``order_by``.

    ``compression`` is any Hadoop codec name (``gzip`` for ``.gz``).
    """
    writer = lines.orderBy(*order_by).select("line").coalesce(1).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path


def write_tsv(df: DataFrame, path: str, order_by: list[Column | str] | None = None) -> str:
    """Write a header-first, tab-separated report as one file."""
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("errorifexists").option("sep", "\t").option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode).option("compression", PARQUET_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _schema_file_writer(targets_json: str, column: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import json

        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        targets = [(base, to_arrow_schema(StructType.fromJson(schema))) for base, schema in json.loads(targets_json)]
        for batch in batches:
            written = []
            for value in batch[column]:
                for base, arrow_schema in targets:
                    folder = f"{base}/{column}={value}"
                    fs, root = resolve_path(folder)
                    fs.create_dir(root, recursive=True)
                    target = f"{root}/part-00000-empty.{PARQUET_COMPRESSION}.parquet"
                    pq.write_table(arrow_schema.empty_table(), target, filesystem=fs, compression=PARQUET_COMPRESSION)
                    written.append(target)
            yield pd.DataFrame({"path": written})

    return write


def write_empty_partitions(keys: DataFrame, column: str, targets: list[tuple[str, StructType]]) -> DataFrame:
    """Give each partition value in ``keys`` a zero-row Parquet file under every target.

    ``targets`` pairs a partitioned dataset's base folder with its schema.
    Spark's partitioned writer creates no folder for a value without rows,
    which would leave an empty shard without its schema. The files are
    written by executors in parallel, all targets in one pass; returns the
    written ``path`` (lazy).
    """
    import json

    payload = json.dumps([(base.rstrip("/"), schema.jsonValue()) for base, schema in targets])
    return keys.select(column).mapInPandas(_schema_file_writer(payload, column), "path string")
