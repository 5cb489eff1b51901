"""Byte-level BPE as a monoid: encodings of neighbouring texts combine into the encoding of both.

A text is halved until its parts are short; two encodings are joined by
encoding a window around their boundary again, which grows until the tokens
outside it are sure to stay. A long piece without spaces is halved in the same
way below that. Decoding concatenates the tokens' bytes, also by halves. Any
split of the work gives the same ids as one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allelesieve.llm.texts import WordCache, spaced_words, spelled
from allelesieve.llm.vocabularies import parse_ranks, read_shared_file

# White space by Unicode's property; the engine's own \s also takes some control characters.
_WHITE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
                 rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
LEAF_BYTES = 256
LEAF_CHARACTERS = 1024
_ROWS = 500


class BytePairTree:
    """Encoder and decoder over one table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF_BYTES, leaf_characters: int = LEAF_CHARACTERS):
        core = tiktoken.Encoding("ranks", pat_str=r"\s+|\S+", mergeable_ranks=ranks, special_tokens={})
        self.encode_leaf = core._core_bpe.encode_single_piece
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.leaf, self.leaf_characters = leaf, leaf_characters
        self.opens = {rank for token, rank in ranks.items() if token.startswith(b" ")}
        # White space beyond ASCII can't be told from a single byte, so only visible ASCII counts.
        self.closes = {rank for token, rank in ranks.items() if 0x21 <= token[-1] <= 0x7E}
        self.words = WordCache(self.encode_words)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if len(data) <= self.leaf:
            return self.encode_leaf(data)
        half = len(data) // 2
        return self.join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring byte strings from their encodings.

        A sequence of tokens is the encoding of its bytes exactly if every two
        neighbours are the encoding of theirs. Inside either side and inside
        the window that holds already, so only the window's two edges are tested.
        """
        span = 2
        while True:
            before, after = left[:-span], right[span:]
            window = self.encode_leaf(self.decode(left[-span:] + right[:span]))
            if self._stays(before[-1:], window[:1]) and self._stays(window[-1:], after[:1]):
                return before + window + after
            span *= 2

    def _stays(self, one: list[int], other: list[int]) -> bool:
        return not one or not other or self.encode_leaf(self.decode(one + other)) == one + other

    def encode_words(self, words: list) -> list[bytes]:
        """Ids of each of ``spaced_words`` as little-endian unsigned 32-bit integers.

        Matches of the split pattern are encoded apart, so theirs are joined by concatenation.
        """
        return [b"".join(np.array(self.encode_piece(match.encode()), "<u4").tobytes()
                         for match in self.split(spelled(word))) for word in words]

    def encode_text(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if len(text) <= self.leaf_characters:
            return np.frombuffer(b"".join(self.words(spaced_words(text))), "<u4").tolist() if text else []
        half = len(text) // 2
        return self.join_texts(self.encode_text(text[:half]), self.encode_text(text[half:]))

    def join_texts(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring texts from their encodings.

        No match of the split pattern reaches from a visible character into a
        space, whatever else the text holds. So the window grows to the nearest
        such place on either side, and all tokens beyond it stay.
        """
        start = next((n for n in range(len(left) - 1, 0, -1) if self._apart(left, n)), 0)
        end = next((n for n in range(1, len(right)) if self._apart(right, n)), len(right))
        window = self.decode(left[start:] + right[:end]).decode()
        ids = np.frombuffer(b"".join(self.words(spaced_words(window))), "<u4").tolist()
        del left[start:]
        left += ids
        left += right[end:]
        return left

    def _apart(self, ids: list[int], n: int) -> bool:
        return ids[n] in self.opens and ids[n - 1] in self.closes

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of token ids, concatenated by halves."""
        if len(ids) <= 1 << 16:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=1)
def _tree(content: bytes) -> BytePairTree:
    """One tree, with its cache of words, for all tasks that a worker runs."""
    return BytePairTree(parse_ranks(content))


def encode_column(spark: SparkSession, ranks_file: str, text: Column) -> Column:
    """Token ids of each whole text as little-endian unsigned 32-bit integers (null and empty: no bytes)."""
    content = spark.sparkContext.broadcast(read_shared_file(ranks_file))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = _tree(content.value)
        for batch in batches:
            yield pa.array([np.array(tree.encode_text(value.as_py() or ""), "<u4").tobytes() for value in batch], pa.binary())

    return encode(text)


def decode_column(spark: SparkSession, ranks_file: str, ids: Column) -> Column:
    """The bytes that ids written by ``encode_column`` stand for (null: no bytes)."""
    content = spark.sparkContext.broadcast(read_shared_file(ranks_file))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = _tree(content.value)
        for batch in batches:
            yield pa.array([tree.decode(np.frombuffer(value.as_py() or b"", "<u4").tolist()) for value in batch],
                           pa.binary())

    return decode(ids)


def round_trip(documents: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: each whole text as ``encode_column`` gives it, and those ids as bytes again.

    Both directions share one worker and one table for each task. Repeated rows
    are encoded as often as they occur, and other columns are ignored.
    """
    content = documents.sparkSession.sparkContext.broadcast(read_shared_file(ranks_file))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _tree(content.value)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                ids = [tree.encode_text(value.as_py() or "") for value in part.column(1)]
                columns = [part.column(0), pa.array([np.array(i, "<u4").tobytes() for i in ids], pa.binary()),
                           pa.array(map(tree.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(both, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
