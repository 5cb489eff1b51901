"""Alignment of two tokenizations of the same texts.

Both tokenizations cut the same bytes. Places where a token of each ends cut
them into groups, the smallest stretches that both spell with whole tokens.
The groups are found by pointer jumping: every token points to the token that
reaches farthest right among those it overlaps, and following all pointers
twice as far in each step leads every token to the last one of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allelesieve.llm.texts import WordCache, slices, spaced_words, spelled
from allelesieve.llm.vocabularies import read_shared_file
from allelesieve.runtime import reliable_checkpoint

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups binary, links array<long>"
# Tokens that a task aligns at a time, and pairs that are looked up in a broadcast table.
_BLOCK_TOKENS = 1 << 16
FREQUENT_PAIRS = 200_000
_LOW = (1 << 32) - 1
# What sets the second side's tokens apart where both sides' lie in one string of bytes.
_SECOND = -1 << 63


def group_labels(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either side the number of the ``b`` token that ends its group.

    ``ends_a`` and ``ends_b`` are the byte offsets where the tokens end. Both
    rise strictly and have the same last value.
    """
    n = len(ends_a)
    holds_end_of_a = np.searchsorted(ends_b, ends_a)
    holds_end_of_b = np.searchsorted(ends_a, ends_b)
    last = ends_a[holds_end_of_b] == ends_b
    to = np.concatenate([holds_end_of_a + n, np.where(last, np.arange(n, n + len(ends_b)), holds_end_of_b)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to[:n] - n, to[n:] - n
        to = farther


@lru_cache(maxsize=1)
def _library_a(content: bytes):
    """The byte-level tokenizer, and each id's bytes."""
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_buffer(content)
    loaded.encode_special_tokens = True
    # The vocabulary file spells the 188 printable bytes as themselves and the others as the letters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    spelling = {i: bytes(map(byte_of.get, token)) for token, i in loaded.get_vocab().items() if set(token) <= byte_of.keys()}
    return loaded, spelling


@lru_cache(maxsize=1)
def _library_b(content: bytes):
    """The piece tokenizer, each id's bytes, and the id of a lone space."""
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_proto=content)
    ids = range(loaded.get_piece_size())
    spelling = [bytes([int(loaded.id_to_piece(i)[3:5], 16)]) if loaded.is_byte(i)
                else loaded.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return loaded, spelling, loaded.piece_to_id("▁")


def _encode_words(content_a: bytes, content_b: bytes, words: list) -> list[bytes]:
    """Both tokenizations of each of ``spaced_words``, a token as a 64-bit number: its length above its id.

    The second side's tokens follow the first side's and are negative. A word that either side doesn't spell byte by byte has no tokens. The
    libraries take long per call, so words are encoded as one text where they
    can be: no token reaches from a character that isn't white space into a space.
    """
    texts = [spelled(word) for word in words]
    joined = [n for n, text in enumerate(texts) if not text[-1].isspace() and "▁" not in text]
    values = [None] * len(words)
    sides = _encode(content_a, content_b, "".join(texts[n] for n in joined)) if joined else None
    if sides:
        word_ends = np.cumsum([len(texts[n].encode()) for n in joined])
        parts = []
        for tokens, mark in zip(sides, (0, _SECOND)):
            ends, data = 8 * (np.searchsorted(np.cumsum(tokens >> 32), word_ends) + 1), (tokens | mark).tobytes()
            parts.append([data[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())])
        for n, a, b in zip(joined, *parts):
            values[n] = a + b
    for n, value in enumerate(values):
        if value is None:
            sides = _encode(content_a, content_b, texts[n])
            values[n] = sides[0].tobytes() + (sides[1] | _SECOND).tobytes() if sides else b""
    return values


def _encode(content_a: bytes, content_b: bytes, text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Both tokenizations of a text that begins with a space, or nothing if either doesn't spell it."""
    (library_a, bytes_a), (library_b, bytes_b, space) = _library_a(content_a), _library_b(content_b)
    # The batch call is faster even for one text, as it leaves out the tokens' places.
    ids_a = library_a.encode_batch_fast([text], add_special_tokens=False)[0].ids
    # The other library puts a space before a text by itself.
    ids_b = library_b.encode(text[1:]) or [space]
    spelled_a, spelled_b = [bytes_a.get(i, b"") for i in ids_a], [bytes_b[i] for i in ids_b]
    if not b"".join(spelled_a) == b"".join(spelled_b) == text.encode():
        return None
    return _packed(ids_a, spelled_a), _packed(ids_b, spelled_b)


def _packed(ids: list[int], spelling: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, spelling), "<i8", len(ids)) << 32 | np.array(ids, "<i8")


@lru_cache(maxsize=1)
def _word_tokens(content_a: bytes, content_b: bytes) -> WordCache:
    """One cache for all tasks that a worker runs."""
    return WordCache(lambda missing: _encode_words(content_a, content_b, missing))


@lru_cache(maxsize=1)
def _id_texts() -> list[bytes]:
    """Each id in decimal, followed by a comma, a bar or a semicolon."""
    return [b"%d%c" % (i, mark) for i in range(1 << 16) for mark in b",|;"]


def _tokens(words: WordCache, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Both tokenizations of a whole text; none if either doesn't spell it."""
    both = np.frombuffer(b"".join(b"".join(words(spaced_words(part))) for part in slices(" " + text)) if text else b"", "<i8")
    a, b = both[both >= 0], both[both < 0] ^ _SECOND
    whole = bool(text) and (a >> 32).sum() == (b >> 32).sum() == len(text.encode()) + 1
    return (a, b) if whole else (a[:0], b[:0])


def _align_block(ids: list, block: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Align the tokens of several documents as one run: each document's end is an end of a group."""
    a, b = (np.concatenate(side) for side in zip(*block))
    n_a, n_b = (np.array([len(tokens) for tokens in side]) for side in zip(*block))
    ends_a, ends_b, id_a, id_b = np.cumsum(a >> 32), np.cumsum(b >> 32), a & _LOW, b & _LOW
    label_a, label_b = group_labels(ends_a, ends_b) if len(a) else (a, b)
    lasts = np.flatnonzero(label_b == np.arange(len(b)))
    group_a, group_b = np.searchsorted(lasts, label_a), np.searchsorted(lasts, label_b)
    through_a = np.cumsum(np.bincount(group_a, minlength=len(lasts)))
    # A group's tokens are written one side after the other, so each moves on by the other side's tokens before it.
    place_a = np.arange(len(a)) + np.concatenate([[0], lasts + 1])[group_a]
    place_b = np.arange(len(b)) + through_a[group_b] if len(b) else b
    marked = np.empty(len(a) + len(b), np.int64)
    marked[place_a], marked[place_b] = 3 * id_a, 3 * id_b
    marked[place_a[through_a - 1]] += 1
    marked[place_b[lasts]] += 2
    links = id_a[through_a - 1] << 32 | id_b[lasts]
    tokens_end = np.cumsum(n_a + n_b)
    group_end = np.searchsorted(lasts, np.cumsum(n_b))
    texts, written = _id_texts(), marked.tolist()
    groups = [b"".join(map(texts.__getitem__, written[end - n : end]))[:-1] for end, n in zip(tokens_end, n_a + n_b)]
    offsets = pa.array(np.concatenate([[0], group_end]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(np.diff(group_end, prepend=0)),
         pa.array(groups, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(links, pa.int64()))],
        ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizations of every whole text, with a space put before it.

    Returns one row for each input row: the numbers of tokens (``n_a`` of the
    byte-level vocabulary, ``n_b`` of the piece vocabulary) and of groups; the
    ``groups`` as text, ``a1,a2|b1;a3|b2,b3`` with decimal ids in order; and
    ``links``, the pairs of tokens that end together, as ``a * 2**32 + b``.
    Null and empty texts, and texts that the tokens of either side don't spell
    byte by byte, have no tokens. Other columns are ignored.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((read_shared_file(byte_level_file), read_shared_file(piece_file)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(*files.value)
        ids, block, size = [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                block.append(_tokens(words, value.as_py()))
                size += len(block[-1][0])
                if size >= _BLOCK_TOKENS or len(ids) >= 5000:
                    yield _align_block(ids, block)
                    ids, block, size = [], [], 0
        if ids:
            yield _align_block(ids, block)

    return documents.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Rate each document's ``links`` by how often the corpus links the same two ids.

    Returns the rows of ``aligned`` with ``n_links``, ``n_best`` (links whose
    count is the highest that their ``b`` id has with any ``a`` id) and
    ``count_sum`` in place of ``links``. The most frequent pairs are looked up
    in a broadcast table of bounded size, so the join that serves the others
    has no hot keys.
    """
    aligned = reliable_checkpoint(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("_row", F.explode("links").alias("link"))
    counts = reliable_checkpoint(links.groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    b_id = F.col("link").bitwiseAND(F.lit(_LOW)).alias("b")
    highest = counts.groupBy(b_id).agg(F.max("n").alias("highest"))
    rated = reliable_checkpoint(counts.withColumn("b", b_id).join(highest, "b").select(
        "link", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "link-counts")
    frequent = reliable_checkpoint(rated.orderBy(F.desc("n"), "link").limit(FREQUENT_PAIRS), "frequent-links")
    looked_up = links.join(F.broadcast(frequent), "link", "left")
    rare = rated.join(F.broadcast(frequent.select("link")), "link", "left_anti")
    found = looked_up.where("n is not null").select("_row", "n", "best").unionByName(
        looked_up.where("n is null").select("_row", "link").join(rare, "link").select("_row", "n", "best"))
    sums = found.groupBy("_row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return (aligned.withColumn("n_links", F.size("links").cast("long")).join(sums, "_row", "left")
            .fillna(0, ["n_best", "count_sum"]).drop("_row", "links"))
