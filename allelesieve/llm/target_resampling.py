"""Draw the documents of a corpus that look most like a target collection.

Importance resampling: a document's weight is the mean gain of its hashed
features, the log ratio of their shares in the target and in the corpus. A
Gumbel number added to the weight turns taking the highest scores into drawing
without replacement. The k-th highest score is found by a quickselect over the
whole table, so that only the documents drawn are sorted. Built-in functions
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.runtime import number_rows, reliable_checkpoint

BUCKETS = 10_000
SEED = 2024
SHARE_PERCENT = 10
MIN_WORDS = 20
# Candidates that split the remaining keys in each pass of the selection.
PIVOTS = 32
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a whole text: runs of letters, digits and characters beyond ASCII. Only A-Z are lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def word_runs(words: str, longest: int) -> Column:
    """All runs of 1 to ``longest`` consecutive elements of the column ``words``, joined by spaces, repeats included."""
    def runs(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(words, at, n), " "))

    return F.concat(F.col(words), *map(runs, range(2, longest + 1)))


def _bucket(feature: Column, buckets: int) -> Column:
    return F.crc32(feature.cast("binary")) % buckets


def bucket_gains(corpus: DataFrame, target: DataFrame, text: str = "text", longest_run: int = 1,
                 buckets: int = BUCKETS) -> list[int]:
    """For each bucket a thousand times the log of how much likelier the target's features fall into it.

    Both sides' counts are raised by one. The list has ``buckets`` entries, however large the tables are.
    """
    def counts(texts: DataFrame, name: str) -> DataFrame:
        words = texts.select(words_of(F.col(text)).alias("words"))
        features = words.select(F.explode(word_runs("words", longest_run)).alias("feature"))
        return features.groupBy(_bucket(F.col("feature"), buckets).alias("bucket")).agg(F.count("*").alias(name))

    both = counts(corpus, "s").join(counts(target, "t"), "bucket", "full")
    filled = reliable_checkpoint(
        corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(both, "bucket", "left").fillna(0), "gains")
    total_s, total_t = filled.agg(F.coalesce(F.sum("s"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0))).first()
    ratio = (F.col("t") + 1) * F.lit(float(total_s + buckets)) / ((F.col("s") + 1) * F.lit(float(total_t + buckets)))
    gains = filled.select("bucket", F.floor(1000 * F.log(ratio)).cast("long").alias("gain"))
    return [row.gain for row in gains.orderBy("bucket").collect()]


def score_documents(documents: DataFrame, gains: list[int], doc_id: str = "doc_id", text: str = "text",
                    longest_run: int = 1, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document.

    A document without words has weight 0. The number that the score adds
    follows from ``seed`` and the id alone, so any run draws the same documents.
    """
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    words = documents.select(F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words"))
    features = words.select("*", word_runs("words", longest_run).alias("features"))
    total = F.aggregate("features", F.lit(0).cast("long"),
                        lambda sum_, f: sum_ + F.get(table, _bucket(f, len(gains)).cast("int")))
    n = F.size("features").cast("long")
    weighed = features.select("doc_id", F.size("words").cast("long").alias("n_words"), n.alias("n_features"),
                              F.when(n > 0, F.floor(total / n)).otherwise(0).cast("long").alias("weight"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("long"))


def kth_key(keys: DataFrame, k: int) -> tuple | None:
    """The ``k``-th smallest row of ``keys`` (a struct column ``key``), or nothing if there are fewer.

    Quickselect over the whole table: each pass draws random pivots among the
    keys that are still possible, counts exactly how many keys lie below, at
    and above each pivot, and narrows the bounds to the two pivots around the
    k-th key. A pass reads the keys once and sends a few numbers to the driver.
    """
    low = high = None
    attempt = 0
    while True:
        attempt += 1
        left = keys
        if low is not None:
            left = left.where(F.col("key") > low)
        if high is not None:
            left = left.where(F.col("key") < high)
        random = F.xxhash64(F.lit(attempt), "key")
        pivots = [row.key for row in left.distinct().orderBy(random, "key").limit(PIVOTS).collect()]
        if not pivots:
            return None
        pivots = [_literal(keys, pivot) for pivot in sorted(pivots, key=_nulls_first)]
        # How many pivots lie below a key tells between which two it is; a key may also equal the next one.
        passed = F.size(F.filter(F.array(*pivots), lambda pivot: pivot < F.col("key"))).alias("passed")
        met = F.array_contains(F.array(*pivots), F.col("key")).alias("met")
        parts = keys.groupBy(passed, met).count().collect()
        counts = {(row.passed, row.met): row["count"] for row in parts}
        below = 0
        for n, pivot in enumerate(pivots):
            below += counts.get((n, False), 0)
            equal = counts.get((n, True), 0)
            if below < k <= below + equal:
                return pivot
            if k <= below:
                high = pivot
                break
            low = pivot
            below += equal


def _nulls_first(values: tuple) -> tuple:
    return tuple((value is not None, value if value is not None else 0) for value in values)


def _literal(keys: DataFrame, value: tuple) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(value, keys.schema["key"].dataType)])


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
                     doc_id: str = "doc_id", text: str = "text", longest_run: int = 1, buckets: int = BUCKETS,
                     seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` more likely.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every
    document; ``rank`` counts from 1 by falling score, ties by rising id, and is
    null for documents not drawn. Null and empty texts have no features and
    weight 0. Repeated rows are scored and drawn as often as they occur, and a
    null id comes before others in a tie. An empty target or corpus gives every
    bucket the same gain. Other columns are ignored.
    """
    gains = bucket_gains(documents, target, text, longest_run, buckets)
    scored = reliable_checkpoint(score_documents(documents, gains, doc_id, text, longest_run, seed), "scores")
    keyed = scored.withColumn("key", F.struct((-F.col("score")).alias("falling"), F.col("doc_id"), "n_features", "weight"))
    possible = keyed.where(F.col("n_words") >= min_words)
    k = possible.count() * percent // 100
    last = kth_key(possible.select("key"), k) if k else None
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    ahead = (F.col("n_words") >= min_words) & (F.col("key") <= last)
    # Rows alike in all columns may share the last key; the rank decides between them.
    ranked = number_rows(keyed.where(ahead), ["key"], "rank").withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.drop("key").unionByName(keyed.where(~ahead).drop("key").withColumn("rank", F.lit(None).cast("long")))
