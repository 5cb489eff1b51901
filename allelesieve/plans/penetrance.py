"""How often people with a reportable finding in a gene have the diseases of that gene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions.clinical import strip_text
from allelesieve.operators.samples import list_sample_index
from allelesieve.plans.screening import findings
from allelesieve.runtime import bounded_broadcast
from allelesieve.sources.tables import CohortTables


def gene_diseases(gene_rules: DataFrame) -> DataFrame:
    """The different ``gene, disease`` pairs of the rule table, without white space around them."""
    return gene_rules.select(strip_text("gene").alias("gene"), strip_text("disease").alias("disease")).distinct()


def disease_penetrance(t: CohortTables, diagnoses: DataFrame) -> DataFrame:
    """Per gene and disease, people with and without a finding in the gene, and how many of each are diagnosed.

    ``diagnoses`` has ``sample, gene, disease``; repeats and people outside the
    cohort don't count. ``penetrance`` is the diagnosed share of carriers and
    ``risk_ratio`` divides it by that of all others. Both are null without a divisor.
    """
    people = list_sample_index(t.shards).select("sample").distinct()
    carriers = findings(t).select("sample", "gene").distinct().withColumn("carrier", F.lit(1))
    held = carriers.groupBy("gene").agg(F.count("*").alias("carriers"))
    diagnosed = diagnoses.select("sample", "gene", "disease").distinct().join(people, "sample", "left_semi").join(
        carriers, ["sample", "gene"], "left").groupBy("gene", "disease").agg(
        F.count("carrier").alias("carriers_diagnosed"), F.count_if(F.col("carrier").isNull()).alias("others_diagnosed"))
    counts = gene_diseases(t.gene_rules).join(bounded_broadcast(held), "gene", "left").join(
        bounded_broadcast(diagnosed), ["gene", "disease"], "left").fillna(0)
    others = F.lit(people.count()) - F.col("carriers")
    share = lambda part, whole: F.try_divide(part.cast("double"), whole)
    penetrance = share(F.col("carriers_diagnosed"), F.col("carriers"))
    return counts.select("gene", "disease", "carriers", "carriers_diagnosed", others.alias("others"), "others_diagnosed",
                         penetrance.alias("penetrance"),
                         F.try_divide(penetrance, share(F.col("others_diagnosed"), others)).alias("risk_ratio"))
