"""Whole texts as bounded slices, words and hashed byte n-grams, for code that runs inside tasks.

Every helper works on slices of about a megabyte, so the memory of a task
doesn't follow the length of the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import numpy as np

SLICE = 1 << 20
CACHE_BYTES = 96 << 20
LONGEST_KEPT = 64
# What a dictionary needs for an entry besides its key and value.
_ENTRY_BYTES = 100
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
# It begins with the space itself, so that a search only stops at spaces.
_SPACE_IN_RUN = re.compile(r" (?:(?<=\s )(?:\s|\Z)| )")
_AFTER_WORD = re.compile(r"(?<=\S)(?= )")


def slices(text: str, limit: int = SLICE) -> Iterator[str]:
    """Cut ``text`` before single spaces between words, at the first one after each ``limit`` characters."""
    start = 0
    while len(text) - start > limit:
        cut = _INNER_SPACE.search(text, start + limit)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def spaced_words(text: str) -> list:
    """Split ``text`` before spaces where tokenizers always end a token.

    A word that follows a space comes without it; the piece that opens the
    text comes as a one-element tuple. Runs of white space stay in one piece,
    because how they are tokenized depends on what surrounds them.
    """
    if _SPACE_IN_RUN.search(text):
        first, *rest = _AFTER_WORD.split(text)
        return [(first,), *(piece[1:] for piece in rest)]
    words = text.split(" ")
    if words[0]:
        words[0] = (words[0],)
        return words
    return words[1:]


def spelled(word: str | tuple[str]) -> str:
    """The characters that an element of ``spaced_words`` stands for."""
    return word[0] if isinstance(word, tuple) else " " + word


class WordCache:
    """Values of words, computed in batches on first sight and kept until they take ``limit`` bytes.

    A full cache keeps what it has: the words met first are mostly the
    frequent ones. Later misses are computed again each time, as is every word
    of over ``LONGEST_KEPT`` characters, such as a text without spaces.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = CACHE_BYTES):
        self.compute, self.room, self.known = compute, limit, {}

    def __call__(self, words: list) -> list:
        values = list(map(self.known.get, words))
        if None not in values:
            return values
        places = [n for n, value in enumerate(values) if value is None]
        missing = list(dict.fromkeys([words[n] for n in places]))
        found = dict(zip(missing, self.compute(missing), strict=True))
        if self.room > 0:
            self._keep(found)
        for n in places:
            values[n] = found[words[n]]
        return values

    def _keep(self, found: dict) -> None:
        for word, value in found.items():
            if len(spelled(word)) <= LONGEST_KEPT:
                self.known[word] = value
                self.room -= getsizeof(word) + getsizeof(value) + _ENTRY_BYTES


def byte_parts(texts: Iterable[str | None], overlap: int) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Pack texts into blocks of about ``SLICE`` bytes: the bytes, and (text number, start, end) of each part.

    A text longer than a slice comes as several parts. Each but its last one
    holds ``overlap`` bytes of the next beyond its end, so that every n-gram of
    up to ``overlap + 1`` bytes can be read from the part it starts in. A null
    text counts as empty.
    """
    held, parts, size = [], [], 0
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        for start in range(0, max(len(data), 1), SLICE):
            part = data[start : start + SLICE + overlap]
            parts.append((number, size, size + min(len(part), SLICE)))
            held.append(part)
            size += len(part)
            if size >= SLICE:
                yield np.frombuffer(b"".join(held), np.uint8), parts
                held, parts, size = [], [], 0
        # The grams of a text end with it.
        held.append(bytes(overlap))
        size += overlap
    if parts:
        yield np.frombuffer(b"".join(held), np.uint8), parts


def gram_buckets(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hash the ``n`` bytes from each position on into ``bits`` bits."""
    size = max(len(data) - n + 1, 0)
    mixed = np.full(size, n, np.uint32)
    for k in range(n):
        mixed *= np.uint32(0x01000193)
        mixed += data[k : k + size]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)
    mixed >>= np.uint32(32 - bits)
    return mixed.view(np.int32)


def gram_counts(texts: list[str | None], sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Count the hashed byte n-grams of each whole text: one row a text, ``2 ** bits`` columns.

    An n-gram that starts in a text's last bytes is padded with zero bytes.
    """
    counts = np.zeros((len(texts), 1 << bits), np.float32)
    for data, parts in byte_parts(texts, max(sizes) - 1):
        for n in sizes:
            grams = gram_buckets(np.append(data, np.zeros(n - 1, np.uint8)), n, bits)
            for number, start, end in parts:
                counts[number] += np.bincount(grams[start:end], minlength=1 << bits)
    return counts
