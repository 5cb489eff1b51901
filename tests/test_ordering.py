"""Genomic ordering and the sketched carrier counts."""

from __future__ import annotations

import os

from allelesieve.operators.ordering import sort_genomic
from allelesieve.plans import screening


def test_natural_and_given_contig_order(spark):
    df = spark.createDataFrame(
        [("chr10", 5), ("chr2", 9), ("chrX", 1), ("chr2", 3), ("chrM", 7), ("chr1", 4), ("scaffold_9", 1)],
        "chrom string, pos bigint",
    )
    natural = [(r["chrom"], r["pos"]) for r in sort_genomic(df).collect()]
    assert natural == [("chr1", 4), ("chr2", 3), ("chr2", 9), ("chr10", 5), ("chrX", 1), ("chrM", 7), ("scaffold_9", 1)]
    given = [(r["chrom"], r["pos"]) for r in sort_genomic(df, ["chrM", "chrX", "chr10", "chr2", "chr1"]).collect()]
    assert given == [("chrM", 7), ("chrX", 1), ("chr10", 5), ("chr2", 3), ("chr2", 9), ("chr1", 4), ("scaffold_9", 1)]


def test_sketched_carriers_close_to_exact(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = {r["gene"]: r["carriers"] for r in screening.gene_carrier_counts(spark, tables).collect()}
    est = {r["gene"]: r["carriers_est"] for r in screening.approx_gene_carrier_counts(spark, tables).collect()}
    assert set(est) == set(exact) and exact
    close = [g for g in exact if abs(est[g] - exact[g]) <= 0.05 * exact[g] + (1 if exact[g] < 20 else 0)]
    assert len(close) >= 0.95 * len(exact)
