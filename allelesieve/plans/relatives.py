"""Prevalence with and without people who are in the cohort twice or are closely related.

Relatives share rare variants, so a family in the cohort makes them look more common than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.operators.alleles import ALLELE_KEY
from allelesieve.operators.annotate import SITE_KEY
from allelesieve.operators.calls import prevalence_of_alleles
from allelesieve.operators.kinship import FIRST_DEGREE, related_pairs
from allelesieve.operators.samples import without_samples
from allelesieve.plans.pathogenic import pathogenic_alleles
from allelesieve.runtime import reliable_checkpoint
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables


def unrelated_prevalence(t: CohortTables, out_dir: str, threshold: float = FIRST_DEGREE) -> DataFrame:
    """Carriers and called people of each P/LP panel allele, over everyone and over unrelated people.

    Whoever is related to a person of smaller name is left out, so no related
    pair stays. All related pairs and their kinship are written to ``out_dir/related_pairs``.
    """
    write_parquet(related_pairs(t.records, t.shards, threshold), f"{out_dir}/related_pairs")
    left_out = t.spark.read.parquet(f"{out_dir}/related_pairs").select(F.col("other").alias("sample")).distinct()
    # Copies of a line are alike, so each row gets a number by which its two counts meet.
    alleles = reliable_checkpoint(pathogenic_alleles(t).select(
        *ALLELE_KEY, *SITE_KEY, "format", "calls", F.monotonically_increasing_id().alias("row")), "panel-alleles")
    everyone = prevalence_of_alleles(alleles, t.shards, (*SITE_KEY, "row")).drop("allele_count")
    lines, shards = without_samples(alleles, t.shards, left_out)
    counts = {"total_samples": "total_unrelated", "called_samples": "called_unrelated", "carrier_count": "carriers_unrelated"}
    unrelated = prevalence_of_alleles(lines, shards, ("row",)).select("row", *[F.col(c).alias(name) for c, name in counts.items()])
    return everyone.join(unrelated, "row").select(*ALLELE_KEY, *SITE_KEY, *counts, *counts.values())
