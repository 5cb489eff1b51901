"""Named input tables of a cohort screen, stored as Parquet in one folder.

The raw tables keep VCF, GTF and list content as text, as the jobs receive
it. Reading goes through ``spark.read.parquet`` so that column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "cohort_records",
    "cohort_shards",
    "shard_intervals",
    "annotation_records",
    "export_log",
    "exported_files",
    "gene_features",
    "gene_rules",
    "gene_lists",
    "contig_aliases",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class CohortTables:
    """Lazy accessors for the input tables in ``tables_dir``.

    ``frames`` supplies some or all tables as DataFrames instead (for input
    built by another job); a table not named there is read from the folder.
    """

    spark: SparkSession
    tables_dir: str
    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame], tables_dir: str = "") -> "CohortTables":
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown input tables: {sorted(unknown)}")
        return cls(spark, tables_dir, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if not self.tables_dir:
            raise ValueError(f"table {name} was neither given nor has a folder to be read from")
        return read_table(self.spark, self.tables_dir, name)

    @property
    def records(self) -> DataFrame:
        return self.table("cohort_records")

    @property
    def shards(self) -> DataFrame:
        return self.table("cohort_shards")

    @property
    def shard_intervals(self) -> DataFrame:
        return self.table("shard_intervals")

    @property
    def annotations(self) -> DataFrame:
        return self.table("annotation_records")

    @property
    def export_log(self) -> DataFrame:
        return self.table("export_log")

    @property
    def gene_features(self) -> DataFrame:
        return self.table("gene_features")

    @property
    def gene_rules(self) -> DataFrame:
        return self.table("gene_rules")

    @property
    def gene_lists(self) -> DataFrame:
        return self.table("gene_lists")

    @property
    def contig_aliases(self) -> DataFrame:
        return self.table("contig_aliases")
