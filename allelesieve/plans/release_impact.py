"""Which reportable findings a new annotation release adds, withdraws or leaves as they are.

Genotypes come from the stored cohort (see ``store.py``), so a release is
compared without going back to the VCF text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.operators import carriers as CA
from allelesieve.operators.annotate import SITE_KEY, annotate
from allelesieve.operators.rules import attach_rules_with
from allelesieve.plans.pathogenic import keyed_annotations, stored_reportable_annotations
from allelesieve.plans.screening import rules_by_geneinfo
from allelesieve.plans.store import read_store, stored_alleles
from allelesieve.runtime import bounded_broadcast, reliable_checkpoint
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables

FINDING = ("sample", "gene", *SITE_KEY)


def stored_findings(t: CohortTables, store_dir: str) -> DataFrame:
    """The findings of the screen, with genotypes from the stored cohort and everything else from ``t``."""
    reportable = stored_reportable_annotations(t)
    alleles = annotate(stored_alleles(read_store(t.spark, store_dir)), reportable, how="inner")
    ruled = attach_rules_with(alleles, rules_by_geneinfo(t, reportable=reportable))
    # In the store each row has one ALT, which its genotypes spell as 1.
    return CA.resolve_compound_hets(CA.classify_calls(ruled, t.shards, allele=F.lit("1")))


def compare_releases(old: CohortTables, new: CohortTables, store_dir: str, out_dir: str) -> DataFrame:
    """Every finding under the ``old`` or the ``new`` annotations, marked ``gained``, ``lost`` or ``kept``.

    Repeated lines add none. Adds what each release says about the allele's
    significance, reportable or not. The people with a gained or lost finding
    are written to ``out_dir/people``.
    """
    def under(t: CohortTables, name: str) -> DataFrame:
        return stored_findings(t, store_dir).select(*FINDING).distinct().withColumn(name, F.lit(True))

    both = reliable_checkpoint(under(old, "was").join(under(new, "is"), list(FINDING), "full"), "release-findings")
    change = F.when(F.col("was").isNull(), "gained").when(F.col("is").isNull(), "lost").otherwise("kept")
    found = both.select(*FINDING, change.alias("change"))
    sites = bounded_broadcast(found.select(*SITE_KEY).distinct())
    for t, name in ((old, "CLNSIG_old"), (new, "CLNSIG_new")):
        said = keyed_annotations(t).join(sites, list(SITE_KEY), "left_semi").select(*SITE_KEY, F.col("CLNSIG").alias(name))
        found = found.join(bounded_broadcast(said), list(SITE_KEY), "left")
    people = found.where("change != 'kept'").groupBy("sample").agg(
        F.count_if(F.col("change") == "gained").alias("gained"), F.count_if(F.col("change") == "lost").alias("lost"))
    write_parquet(people, f"{out_dir.rstrip('/')}/people")
    return found.select(*FINDING, "change", "CLNSIG_old", "CLNSIG_new")
