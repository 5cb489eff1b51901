"""Pack documents into fixed-length training sequences, similar documents next to each other.

Hashed n-gram vectors of the documents are projected to three dimensions. The
key of a document is its place on a Hilbert curve through that space. Spark
range-sorts the documents by key, and each task packs its stretch of the
curve as one stream of tokens, cut where a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.llm.texts import WordCache, gram_counts, slices, spaced_words, spelled
from allelesieve.llm.vocabularies import read_shared_file

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
_VECTOR_BITS = 9
_AXES, _AXIS_BITS = 3, 16

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of cells with one row a point and ``bits`` bits an axis.

    Works from the highest bit down: each level's bits choose a sub-cube, whose
    own curve is a reflection or an exchange of axes of the parent's.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level) & 1
    return keys


def curve_key(text: Column) -> Column:
    """The place of each whole text on the curve; null and empty texts share one place."""

    @F.arrow_udf("long")
    def key(texts: pa.Array) -> pa.Array:
        axes = np.random.default_rng(7).standard_normal((1 << _VECTOR_BITS, _AXES))
        found = []
        for start in range(0, len(texts), 1000):
            vectors = np.sqrt(gram_counts(texts[start : start + 1000].to_pylist(), (4,), _VECTOR_BITS))
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            # Squeezed into the unit cube; a text's direction differs little from the mean one, hence the factor.
            cube = 1 / (1 + np.exp(-4 * (vectors - vectors.shape[1] ** -0.5) @ axes))
            found.append(hilbert_keys((cube * ((1 << _AXIS_BITS) - 1)).astype(np.int64), _AXIS_BITS))
        return pa.array(np.concatenate(found) if found else [], pa.int64())

    return key(text)


@lru_cache(maxsize=2)
def _tokenizer(content: bytes):
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_buffer(content)
    loaded.encode_special_tokens = True
    starts_word = np.zeros(loaded.get_vocab_size(), bool)
    # Byte-level vocabularies write the space byte as this letter.
    starts_word[[i for token, i in loaded.get_vocab().items() if token.startswith("Ġ")]] = True
    return loaded, starts_word


def _encode_words(content: bytes, words: list) -> list[bytes]:
    """Token ids of ``spaced_words``, each as 32-bit integers.

    The library takes long per call, so plain words are encoded in one text.
    Each of their first tokens, and no other, begins with a space.
    """
    tokenizer, starts_word = _tokenizer(content)
    # The batch call is faster even for one text, as it leaves out the tokens' places.
    encode = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
    plain = [w for w in words if isinstance(w, str) and w and not w[0].isspace() and " " not in w]
    ids = encode("".join(" " + w for w in plain))
    firsts = np.flatnonzero(starts_word[ids])
    data, starts = ids.tobytes(), (4 * firsts).tolist()
    found = {w: data[start:end] for w, start, end in zip(plain, starts, [*starts[1:], len(data)], strict=True)} if plain else {}
    return [found[w] if w in found else encode(spelled(w)).tobytes() for w in words]


@lru_cache(maxsize=1)
def _word_ids(content: bytes) -> WordCache:
    """One cache for all tasks that a worker runs."""
    return WordCache(lambda missing: _encode_words(content, missing))


class _Packer:
    """Cuts a stream of tokenized documents into full sequences."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence, self.capacity, self.used, self.open, self.done = first_sequence, capacity, 0, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.capacity - self.used]
            self.open.append((doc_id, start, len(ids), part))
            self.used += len(part)
            start += len(part)
            if self.used == self.capacity:
                self._close(self.open)
                self.open, self.used = [], 0

    def finish(self) -> None:
        """Deal the last tokens out to sequences whose lengths are powers of two, which need no padding."""
        rest, self.open, left = self.open, [], self.used
        while left:
            self.capacity, self.used = 1 << left.bit_length() - 1, 0
            left -= self.capacity
            taken: list = []
            while self.used < self.capacity:
                doc_id, start, total, part = rest.pop(0)
                now = part[: self.capacity - self.used]
                taken.append((doc_id, start, total, now))
                self.used += len(now)
                if len(now) < len(part):
                    rest.insert(0, (doc_id, start + len(now), total, part[len(now) :]))
            self._close(taken)

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, total, part in pieces:
            self.done.append((doc_id, start, len(part), total, self.sequence, offset, part.tobytes()))
            offset += len(part)
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        types = [pa.int64()] * 6 + [pa.binary()]
        columns = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: its first token's place in
    the document and in its sequence, its length, the document's token count
    with the separator that ends it, and the token ids as little-endian 32-bit
    integers. A null text counts as empty and is just its separator. Repeated
    rows are packed as often as they occur. All other columns are ignored.
    """
    content = documents.sparkSession.sparkContext.broadcast(read_shared_file(tokenizer_file))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = _word_ids(content.value)
        packer = _Packer(TaskContext.get().partitionId() << 40, capacity)
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                ids = b"".join(b"".join(words(spaced_words(part))) for part in slices(value.as_py() or ""))
                packer.add(key.as_py(), np.frombuffer(ids + end, "<u4"))
                if len(packer.done) >= 5000:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    keyed = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keyed = keyed.withColumn("place", curve_key(F.col("text")))
    along = keyed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "text")
    return along.select("doc_id", "text").mapInArrow(pack, PIECES)
