"""Jobs over tables in one folder: each applies an operator of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.llm import (
    bpe_tree,
    compression_toxicity,
    curve_packing,
    fingerprints,
    language_codes,
    line_frequency,
    neighbour_descent,
    perspectives,
    quality_embeddings,
    target_resampling,
    text_likelihoods,
    token_alignment,
    token_counts,
)
from allelesieve.llm.samples import balanced_sample, in_fold
from allelesieve.llm.vocabularies import vocabulary_path
from allelesieve.sources.tables import read_table

CONTEXT_TOKENS = 4096
ACCEPTED_SCORE = 0.3


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it is worth keeping without its host's frequent lines."""
    return line_frequency.rate_documents(read_table(spark, tables_dir, "documents")).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = curve_packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near-duplicates."""
    groups = fingerprints.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count of every document, and whether it exceeds a context of 4,096 tokens."""
    documents = read_table(spark, tables_dir, "documents")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               token_counts.count_tokens(documents, vocabulary_path("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them takes no part in learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    sample = balanced_sample(documents, documents.where(~held_out), "lang")
    language = language_codes.language_column(spark, sample, F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), language.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous")


def quality_scores(spark: SparkSession, tables_dir: str, documents: DataFrame) -> Column:
    """A column that scores the quality of ``text``, learned from the labelled documents outside one fold of five."""
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
    return quality_embeddings.quality_column(spark, balanced_sample(documents, labels, "quality"), F.col("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str, documents: DataFrame) -> Column:
    """A column that scores the toxicity of ``text``, learned from the labelled documents outside one fold of four."""
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(F.col("doc_id"), 4, 2))
    return compression_toxicity.toxicity_column(spark, balanced_sample(documents, labels, "toxic"), F.col("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    documents = read_table(spark, tables_dir, "documents")
    return _scored(documents, quality_scores(spark, tables_dir, documents), in_fold(F.col("doc_id"), 5, 0))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it counts as toxic."""
    documents = read_table(spark, tables_dir, "documents")
    return _scored(documents, toxicity_scores(spark, tables_dir, documents), in_fold(F.col("doc_id"), 4, 2))


def _scored(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    found = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    trip = bpe_tree.round_trip(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return trip.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vector its links to near-duplicates of the same label, its group, and whether it stays for the group."""
    linked = neighbour_descent.link_neighbours(read_table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation once for each participant, written as if that participant were the assistant."""
    return perspectives.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and its rank among those drawn for that."""
    documents, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return target_resampling.draw_like_target(documents, target).drop("n_words")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under models learned from the documents outside one fold of seven."""
    documents, held_out = read_table(spark, tables_dir, "documents"), in_fold(F.col("doc_id"), 7, 2)
    scored = text_likelihoods.text_likelihoods(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def aligned_tokenizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizations of every document correspond, and how usual the corpus finds their linked tokens."""
    aligned = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"),
                                           vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
