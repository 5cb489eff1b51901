"""Alignment of two tokenizations against a plain Python version over the libraries' own output."""

from __future__ import annotations

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from allelesieve.llm.texts import WordCache
from allelesieve.llm.token_alignment import _encode_words, align_tokens, count_links, group_labels
from allelesieve.llm.vocabularies import read_shared_file, vocabulary_path

A, B = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
# Made up to hold runs of white space, the space letter of one library, and strings that look like special tokens.
TEXTS = [None, "", " ", "   ", "a ", "a  b \n c  ", "▁a ▁ b", "\x1c a \x85b", "<|endoftext|> <s> </s> <0x41>", "　 a", "x" * 3000,
         "see  1  漢  \U0001f600", "été naïve 漢字 123456 \U0001f600 ½", "\x00 a\x00", "over and over " * 20_000, "same text", "same text", "don't we'll"]


def tokens(text: str | None) -> tuple[list, list]:
    """``(id, end)`` of the tokens of both sides; none where their bytes aren't those of the text."""
    if not text:
        return [], []
    library_a, library_b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    library_a.encode_special_tokens = True
    spelled = {i: t for t, i in library_a.get_vocab().items()}
    level = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    level |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if chr(b) not in level)}
    ids_a = library_a.encode(" " + text, add_special_tokens=False).ids
    bytes_a = [bytes(level[c] for c in spelled[i]) for i in ids_a]
    ids_b = library_b.encode(text)
    pieces = [(i, library_b.id_to_piece(i)) for i in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if library_b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], []
    return tuple([(i, int(e)) for i, e in zip(ids, np.cumsum([len(b) for b in spelling]))]
                 for ids, spelling in ((ids_a, bytes_a), (ids_b, bytes_b)))


def test_alignment_equals_brute_force(spark):
    documents = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    wanted, counts = {}, Counter()
    for n, text in enumerate(TEXTS):
        a, b = tokens(text)
        common = np.array(sorted({e for _, e in a} & {e for _, e in b}))
        of_group: dict = defaultdict(lambda: ([], []))
        for side, own in enumerate((a, b)):
            for i, end in own:
                of_group[int(np.searchsorted(common, end))][side].append(i)
        groups = [of_group[g] for g in range(len(common))]
        links = [(ids_a[-1], ids_b[-1]) for ids_a, ids_b in groups]
        counts.update(links)
        spelled = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        wanted[n] = (len(a), len(b), spelled, links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    aligned = align_tokens(documents, A, B)
    for row in count_links(aligned).collect():
        n_a, n_b, spelled, links = wanted[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, bytes(row.groups).decode()) == (n_a, n_b, len(links), spelled)
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(links), sum(counts[link] == best[link[1]] for link in links), sum(map(counts.get, links)))
    assert count_links(align_tokens(documents.limit(0), A, B)).count() == 0


def test_cached_words_take_no_more_memory_than_they_are_counted_for():
    contents = read_shared_file(A), read_shared_file(B)
    limit = 1 << 30
    words = WordCache(lambda missing: _encode_words(*contents, missing), limit)
    words(["warm", "up"])
    tracemalloc.start()
    for n in range(0, 40_000, 1000):
        words([f"word{k}" for k in range(n, n + 1000)])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(words.known) == 40_002 and held <= limit - words.room


@settings(max_examples=300, deadline=None)
@given(a=st.sets(st.integers(1, 60)), b=st.sets(st.integers(1, 60)))
def test_labels_are_the_next_common_end(a, b):
    ends_a, ends_b = np.array(sorted(a | {61})), np.array(sorted(b | {61}))
    common = np.intersect1d(ends_a, ends_b)
    for ends, labels in zip((ends_a, ends_b), group_labels(ends_a, ends_b)):
        assert (ends_b[labels] == common[np.searchsorted(common, ends)]).all()
