"""Correct stored prevalence and findings after people withdraw or shards are delivered again.

Layout of a stored result, ``<folder>/``::

    fingerprints   per shard and person, a hash of all their genotypes there
    prevalence     per P/LP panel allele, its counts; ``repeats`` equal lines share a row
    calls          per allele, the people who carry it or whose genotype is unknown
    verdicts       hits and hets before compound hets are resolved
    findings       per person, the tags of their findings

A delivery leaves the old folder as it is and writes a new one. Shards whose
remaining people have the genotypes they had are not counted again: what withdrawn
people added to their counts is subtracted. Only changed shards are read for alleles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.functions import genotypes as G
from allelesieve.operators import carriers as CA
from allelesieve.operators.alleles import ALLELE_KEY
from allelesieve.operators.annotate import SITE_KEY
from allelesieve.operators.calls import prevalence_of_alleles
from allelesieve.operators.rules import attach_rules_with
from allelesieve.operators.samples import attach_sample_names, list_sample_index, shard_sample_lists
from allelesieve.plans.pathogenic import pathogenic_alleles, stored_reportable_annotations
from allelesieve.plans.screening import rules_by_geneinfo
from allelesieve.runtime import bounded_broadcast, reliable_checkpoint
from allelesieve.sources.sinks import write_parquet
from allelesieve.sources.tables import CohortTables

COUNTS = ("carrier_count", "total_samples", "called_samples", "allele_count")


def person_fingerprints(records: DataFrame, shards: DataFrame) -> DataFrame:
    """``shard_id, sample, fingerprint``: changes with any genotype of the person in the shard, not with the order of lines."""
    # The line's own text is hashed once, not again for each person.
    lines = records.select("shard_id", F.xxhash64("line_no", "chrom", "pos", "ref", "alt").alias("line"), G.joined_gts("calls", "format").alias("gts"))
    cells = lines.select("shard_id", "line", F.posexplode(F.split("gts", "\t")).alias("sample_idx", "gt"))
    hashes = cells.select("shard_id", "sample_idx", F.xxhash64("line", "gt").alias("h"))
    # Halves of the hashes are summed, so that no sum overflows.
    sums = hashes.groupBy("shard_id", "sample_idx").agg(F.struct(
        F.sum(F.shiftright("h", 32)).alias("high"), F.sum(F.col("h").bitwiseAND(F.lit((1 << 32) - 1))).alias("low")).alias("fingerprint"))
    return attach_sample_names(sums, shards).select("shard_id", "sample", "fingerprint")


def _notable_calls(alleles: DataFrame, shards: DataFrame) -> DataFrame:
    """Per allele, everyone who carries it or isn't called."""
    sizes = bounded_broadcast(shard_sample_lists(shards).select("shard_id", "n_samples"))
    gts = F.coalesce(G.line_gt_texts("calls", "format"), F.array().cast("array<string>"))
    padded = G.computed_once(gts, lambda g: F.concat(g, F.array_repeat(F.lit(""), F.greatest(F.col("n_samples").cast("int") - F.size(g), F.lit(0)))))
    cells = alleles.dropDuplicates([*ALLELE_KEY]).join(sizes, "shard_id").select(*ALLELE_KEY, F.posexplode(padded).alias("sample_idx", "gt"))
    seen = cells.select(*ALLELE_KEY, "sample_idx", G.count_allele(G.gt_alleles(F.col("gt")), F.col("alt_idx").cast("string")).alias("copies"),
                        F.col("gt").rlike("[^./|]").alias("called"))
    return attach_sample_names(seen.where("copies > 0 or not called"), shards)


def _count(t: CohortTables) -> dict[str, DataFrame]:
    reportable = stored_reportable_annotations(t)
    alleles = reliable_checkpoint(pathogenic_alleles(t, reportable=reportable), "panel-alleles")
    rows = prevalence_of_alleles(alleles, t.shards)
    ruled = attach_rules_with(alleles, rules_by_geneinfo(t, reportable=reportable))
    return {"prevalence": rows.groupBy(*rows.columns).agg(F.count("*").alias("repeats")), "calls": _notable_calls(alleles, t.shards),
            "verdicts": CA.classify_calls(ruled, t.shards).select("sample", *ALLELE_KEY, *SITE_KEY, "GENEINFO", "tag", "status")}


def _store(tables: dict[str, DataFrame], folder: str) -> str:
    for name, table in tables.items():
        write_parquet(table, f"{folder}/{name}")
    verdicts = tables["verdicts"].sparkSession.read.parquet(f"{folder}/verdicts")
    write_parquet(CA.findings_by_sample(CA.resolve_compound_hets(verdicts)), f"{folder}/findings")
    return folder


def store_results(t: CohortTables, folder: str) -> str:
    """Count the whole cohort and store what later deliveries are compared with."""
    tables = _count(t)
    tables["prevalence"] = tables["prevalence"].withColumns({"carriers_before": F.lit(None).cast("long"), "shard_changed": F.lit(False)})
    return _store({"fingerprints": person_fingerprints(t.records, t.shards), **tables}, folder)


def apply_delivery(t: CohortTables, stored: str, folder: str) -> str:
    """Bring the results in ``stored`` up to the tables of a new delivery; returns the folder that holds them.

    That is ``stored`` itself if the delivery changes nothing, so applying one twice is safe.
    """
    old = {name: t.spark.read.parquet(f"{stored}/{name}") for name in ("fingerprints", "prevalence", "calls", "verdicts")}
    prints = reliable_checkpoint(person_fingerprints(t.records, t.shards), "fingerprints")
    lists = bounded_broadcast(shard_sample_lists(t.shards).select("shard_id", "list_key", F.col("n_samples").alias("now")))
    names = list_sample_index(t.shards).select("list_key", "sample")
    remaining = lambda df, how="left_semi": df.join(lists, "shard_id").join(names, ["list_key", "sample"], how).drop("list_key", "now")
    was = remaining(old["fingerprints"]).withColumnRenamed("fingerprint", "was")
    differing = prints.join(was, ["shard_id", "sample"], "full").where(~F.col("fingerprint").eqNullSafe(F.col("was")))
    changed = reliable_checkpoint(differing.select("shard_id").distinct(), "changed-shards")
    listed_before = old["fingerprints"].join(prints, ["shard_id", "sample"], "left_anti")
    # Someone without a single cell has no fingerprint, but counts among the listed people.
    resized = old["prevalence"].join(lists, "shard_id").where("total_samples != now")
    if changed.isEmpty() and listed_before.isEmpty() and resized.isEmpty():
        return stored

    again = bounded_broadcast(changed)
    new = _count(CohortTables.from_frames(t.spark, {**t.frames, "cohort_records": t.records.join(again, "shard_id", "left_semi")}, t.tables_dir))
    same = {name: table.join(again, "shard_id", "left_anti") for name, table in old.items()}
    left = remaining(same["calls"], "left_anti").groupBy(*ALLELE_KEY).agg(
        F.count_if(F.col("copies") > 0).alias("carriers"), F.sum("copies").alias("copies"), F.count_if(~F.col("called")).alias("uncalled"))
    gone = F.col("total_samples") - F.col("now")
    less = lambda count, by: (F.col(count) - by).cast("long").alias(count)
    kept = same["prevalence"].join(lists, "shard_id").join(bounded_broadcast(left), [*ALLELE_KEY], "left").fillna(0, ["carriers", "copies", "uncalled"]).select(
        *ALLELE_KEY, *SITE_KEY, less("carrier_count", F.col("carriers")), F.col("now").alias("total_samples"),
        less("called_samples", gone - F.col("uncalled")), less("allele_count", F.col("copies")), "repeats", F.lit(False).alias("shard_changed"))
    before = old["prevalence"].select(*ALLELE_KEY, F.col("carrier_count").alias("carriers_before")).distinct()
    counted = kept.unionByName(new["prevalence"].withColumn("shard_changed", F.lit(True))).join(before, [*ALLELE_KEY], "left")
    both = {name: remaining(same[name]).unionByName(new[name]) for name in ("calls", "verdicts")}
    return _store({"fingerprints": prints, "prevalence": counted, **both}, folder)


def stored_prevalence(t: CohortTables, folder: str) -> DataFrame:
    """The stored counts with a row for each line, the carriers before the last delivery, and whether it changed the shard."""
    rows = t.spark.read.parquet(f"{folder}/prevalence").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return rows.select(*ALLELE_KEY, *SITE_KEY, *COUNTS, "carriers_before", "shard_changed")
