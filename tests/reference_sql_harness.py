"""Compare a Spark job with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("cohort_records", "cohort_shards", "shard_intervals", "annotation_records", "export_log",
          "gene_features", "gene_rules", "gene_lists", "contig_aliases")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows(values) -> list:
    return sorted((norm(tuple(r)) for r in values), key=repr)


def compare(spark_df, con, sql: str, limit: int = 5) -> tuple[list, list]:
    """(rows only Spark has, rows only the SQL has), at most ``limit`` each."""
    got = rows(spark_df.collect())
    want = rows(con.sql(sql).fetchall())
    from collections import Counter

    g, w = Counter(got), Counter(want)
    return list((g - w).elements())[:limit], list((w - g).elements())[:limit]
