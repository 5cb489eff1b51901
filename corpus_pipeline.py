"""Turns raw documents into packed training sequences, in four stages.

Low-quality documents go first, then toxic ones, then near-duplicates. What is
left is packed so that similar documents are neighbours. Each stage reads what
the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allelesieve.llm import jobs
from allelesieve.llm.curve_packing import pack_documents
from allelesieve.llm.fingerprints import drop_near_duplicates
from allelesieve.llm.vocabularies import vocabulary_path
from allelesieve.runtime import reliable_checkpoint
from allelesieve.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(jobs.quality_scores(spark, sf_dir, docs) >= jobs.ACCEPTED_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return docs.where(jobs.toxicity_scores(spark, sf_dir, docs) < jobs.ACCEPTED_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their tokens and places in the training sequences."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [("quality", keep_quality), ("toxicity", drop_toxic), ("near_duplicates", drop_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir), name)
    return docs
