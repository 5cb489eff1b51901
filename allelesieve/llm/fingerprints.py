"""SimHash near-duplicates: 64-bit fingerprints of whole texts, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from allelesieve.llm.components import connected_components
from allelesieve.runtime import reliable_checkpoint

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
_HASHES = 1 << 17
_BYTES = 8


def fingerprint_bits(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text as an unsigned number: 0 for a text without words.

    Each bit tells whether more than half of the shingles' hashes have it set.
    """
    # On bytes, lower() changes A-Z only and split() takes ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width]])
    ends = ends[width - 1 :] - 1
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES):
        shingles = map(joined.__getitem__, map(slice, starts[at : at + _HASHES].tolist(), ends[at : at + _HASHES].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bits = [fingerprint_bits(value.as_py(), shingle_words) for value in batch]
            yield pa.array(np.array(bits, np.uint64).view(np.int64))

    return column(text)


def _index_positions() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions, of which any four positions contain at least one.

    The positions lie in three groups in a ring. Taken are the triples inside a
    group, and those with two positions in one group and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    triples = [(a, b, c) for a in range(_BYTES) for b in range(a) for c in range(b)]
    return [t for t in triples if _in_family(sorted(group[p] for p in t))]


def _in_family(groups: list[int]) -> bool:
    return groups in ([0, 0, 0], [1, 1, 1], [0, 0, 1], [1, 1, 2], [0, 2, 2])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of distinct fingerprints that differ in 1 to ``max_bits`` bits, each pair once.

    ``prints`` has one signed 64-bit column, ``fingerprint``, without repeats.
    ``max_bits`` wrong bits spoil at most as many of the 8 bytes, so a pair
    shares at least ``8 - max_bits`` bytes in place. An inverted index lists the
    fingerprints under their bytes at three positions at a time: lists of single
    bytes would hold a 256th of all fingerprints each. A pair that meets in a list
    has its shared bytes counted, is kept at the guaranteed number, and is then
    verified on its bits. It counts only in the first list that both are in.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs with up to 4 differing bits")
    triples = _index_positions()
    byte_at = lambda p: F.shiftright("fingerprint", 8 * p).bitwiseAND(F.lit(255))
    lists = F.array(*(F.lit(n).cast("long") * (1 << 24) + byte_at(a) * 65536 + byte_at(b) * 256 + byte_at(c)
                      for n, (a, b, c) in enumerate(triples)))
    index = prints.select("fingerprint", F.explode(lists).alias("list"))
    left, right = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = [F.when(differ.bitwiseAND(F.lit(255 << 8 * p if p < 7 else -(1 << 56))) == 0, 1).otherwise(0) for p in range(_BYTES)]
    mask = sum((s * (1 << p) for p, s in enumerate(shared[1:], 1)), shared[0])
    first_list = F.array(*(F.lit(next((n for n, t in enumerate(triples) if all(m >> p & 1 for p in t)), -1))
                           for m in range(1 << _BYTES)))
    return left.join(right, "list").where(
        (F.col("a") < F.col("b"))
        & (sum(shared[1:], shared[0]) >= _BYTES - max_bits)
        & (F.bit_count(differ) <= max_bits)
        & (F.shiftright("list", 24) == F.get(first_list, mask))
    ).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and find its group of near-duplicates.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (signed 64
    bits) and ``component_id``, the smallest id among all documents reachable
    over links of at most ``max_bits`` differing bits. Null, empty and blank
    texts have fingerprint zero and are linked like others. Copies are
    searched once, through their common fingerprint. Rows with a null id
    are kept, but name a component only if it has no other id.
    """
    printed = reliable_checkpoint(documents.select(
        F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = reliable_checkpoint(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    reached = connected_components(near_links(distinct.select("fingerprint"), max_bits), "a", "b")
    grouped = (distinct.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all columns.

    Rows that repeat the kept id are reduced to one. Rows with a null id can't
    be told apart and all stay.
    """
    groups = near_duplicates(documents, shingle_words, max_bits, doc_id, text).where("doc_id is not null")
    verdicts = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    verdicts = reliable_checkpoint(verdicts.where("rows > 1 or doc_id != component_id"), "verdicts")
    ids = lambda condition: verdicts.where(condition).select(F.col("doc_id").alias(doc_id))
    single = documents.join(ids(F.lit(True)), doc_id, "left_anti")
    repeated = documents.join(ids("rows > 1 and doc_id = component_id"), doc_id, "left_semi").dropDuplicates([doc_id])
    return single.unionByName(repeated)
