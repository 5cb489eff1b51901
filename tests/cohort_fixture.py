"""Build small cohort input tables for tests and write them as Parquet.

All rows are made up for the tests. Every table gets the column layout of
the real inputs; tables a test does not fill are written empty, so any job
can run against the folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

SCHEMAS = {
    "cohort_records": "shard_id string, line_no bigint, chrom string, pos bigint, id string, ref string, alt string, "
    "qual string, filter string, info string, format string, calls string",
    "cohort_shards": "shard_id string, path string, header string, sample_line string, listed_at timestamp",
    "shard_intervals": "shard_id string, chrom string, start bigint, end bigint, strand string, name string",
    "annotation_records": "variation_id bigint, chrom string, pos bigint, ref string, alt string, qual string, "
    "filter string, info string",
    "export_log": "event_id bigint, shard_id string, output string, status string, path string, logged_at timestamp, "
    "n_bytes bigint",
    "exported_files": "file_id bigint, shard_id string, output string, path string, n_rows bigint, modified_at timestamp",
    "gene_features": "seqname string, source string, feature string, start bigint, end bigint, score string, "
    "strand string, frame string, attributes string",
    "gene_rules": "row_no int, gene string, gene_mim string, disease string, disorder_mim string, "
    "phenotype_category string, inheritance string, sf_version string, variants_to_report string",
    "gene_lists": "list_name string, line_no int, entry string",
    "contig_aliases": "src string, dst string",
}

FIXED = ["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT"]

HEADER = "\n".join(
    [
        "##fileformat=VCFv4.2",
        '##INFO=<ID=AC,Number=A,Type=Integer,Description="">',
        '##INFO=<ID=AF,Number=A,Type=Float,Description="">',
        '##INFO=<ID=AN,Number=1,Type=Integer,Description="">',
        '##INFO=<ID=DB,Number=0,Type=Flag,Description="">',
        '##FORMAT=<ID=GT,Number=1,Type=String,Description="">',
        '##FORMAT=<ID=AD,Number=R,Type=Integer,Description="">',
        '##FORMAT=<ID=GQ,Number=1,Type=Integer,Description="">',
        "##contig=<ID=chr1,length=248956422>",
        "##contig=<ID=chr2,length=242193529>",
    ]
)

ALIASES = [(str(i), f"chr{i}") for i in range(1, 23)] + [("X", "chrX"), ("Y", "chrY"), ("MT", "chrM")]

RULE_TEXTS = {
    "any": "All P and LP",
    "xl_any": "All hemi, het, homozygous P and LP",
    "xl_recessive": "All hemi or homozygous P and LP or 2 het. P/LP variants",
    "biallelic": "P and LP (2 variants)",
    "truncating": "P and LP (truncating variants only)",
    "single_site": "p.C282Y homozygotes only",
}


def shard_row(shard_id: str, samples: list[str], header: str = HEADER) -> tuple:
    return (
        shard_id,
        f"store://cohort/{shard_id}.vcf.bgz",
        header,
        "\t".join(FIXED + samples),
        dt.datetime(2026, 1, 1) + dt.timedelta(hours=int(shard_id[-2:]) if shard_id[-2:].isdigit() else 0),
    )


def record(shard_id, line_no, chrom, pos, ref, alt, info, fmt, cells, qual=".", filt="PASS", vid="."):
    return (shard_id, line_no, chrom, pos, vid, ref, alt, qual, filt, info, fmt, "\t".join(cells))


def annotation(vid, chrom, pos, ref, alt, clnsig=None, geneinfo=None, mc=None, extra=None):
    parts = []
    if clnsig is not None:
        parts.append(f"CLNSIG={clnsig}")
    if geneinfo is not None:
        parts.append(f"GENEINFO={geneinfo}")
    if mc is not None:
        parts.append(f"MC={mc}")
    if extra:
        parts.append(extra)
    return (vid, chrom, pos, ref, alt, ".", ".", ";".join(parts) or ".")


def rules_rows(genes: list[tuple[str, str]]) -> list[tuple]:
    """Rule table rows for ``(gene, rule_name)`` pairs, rule texts ending in CR."""
    return [
        (i + 1, gene, "1", f"Disease of {gene}", "n/a", "Cancer", "AD", "3.3", RULE_TEXTS[name] + "\r")
        for i, (gene, name) in enumerate(genes)
    ]


def list_rows(name: str, genes: list[str]) -> list[tuple]:
    return [(name, i + 1, f"{g}:") for i, g in enumerate(genes)]


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write each named table (rows as tuples) to ``folder/<name>.parquet``."""
    tables.setdefault("contig_aliases", ALIASES)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
