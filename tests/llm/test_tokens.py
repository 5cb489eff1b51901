"""Token counts, byte-pair encoding and packing against the tokenizer libraries."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from allelesieve.llm.bpe_tree import BytePairTree, decode_column, encode_column, round_trip
from allelesieve.llm.curve_packing import hilbert_keys, pack_documents
from allelesieve.llm.texts import WordCache, gram_counts, slices, spaced_words, spelled
from allelesieve.llm.token_counts import count_tokens
from allelesieve.llm.vocabularies import parse_ranks, read_shared_file, vocabulary_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
# Made up to hold runs of white space, the space letter of one library, and strings that look like special tokens.
TEXTS = [None, "", " ", "   ", "a\n  b \n c  ", "▁a ▁ b", "\x1c a \x85b", "don't  we'll", "<|endoftext|> <s> </s>", "　 a",
         "x" * 3000, "été naïve 漢字 123456 \U0001f600", "over and over " * 20_000, "same text", "same text"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(number, text, "clashing") for number, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_shared_file(vocabulary_path(RANKS)))


@pytest.fixture(scope="module")
def tree(ranks):
    return BytePairTree(ranks, leaf=3)


@settings(max_examples=300, deadline=None)
@given(data=st.one_of(st.binary(min_size=1, max_size=60), st.text("abehinrt ", min_size=1, max_size=60).map(str.encode)))
def test_tree_encodes_like_one_pass(tree, data):
    ids = tree.encode_piece(data)
    assert ids == tree.encode_leaf(data)
    assert tree.decode(ids) == data


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(" \n\tab's1é▁<!　"), max_size=40), limit=st.integers(1, 50))
def test_words_rebuild_the_text(text, limit):
    assert "".join(slices(text, limit)) == text
    assert "".join(map(spelled, spaced_words(text))) == text


def test_full_cache_still_answers():
    cache = WordCache(lambda words: [w * 2 for w in words], limit=2)
    assert cache(["a", "b", "a"]) + cache(["c", "d"]) + cache(["c", "a"]) == ["aa", "bb", "aa", "cc", "dd", "cc", "aa"]


def test_long_texts_count_grams_across_slices(monkeypatch):
    whole = gram_counts(["abcdef" * 5, "", "é"], (1, 3), 8)
    monkeypatch.setattr("allelesieve.llm.texts.SLICE", 7)
    assert (gram_counts(["abcdef" * 5, None, "é"], (1, 3), 8) == whole).all()


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(" \n\tab's1é▁<!　"), max_size=60))
def test_joined_texts_encode_like_one_pass(text):
    small, library = _small_leaves_and_library()
    assert small.encode_text(text) == library.encode_ordinary(text)


@lru_cache(maxsize=1)
def _small_leaves_and_library():
    ranks = parse_ranks(read_shared_file(vocabulary_path(RANKS)))
    return (BytePairTree(ranks, leaf=3, leaf_characters=4),
            tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))


def test_ordinary_texts_are_joined_from_parts(tree, monkeypatch):
    joins = []
    monkeypatch.setattr(tree, "join_texts", lambda *sides: joins.append(1) or BytePairTree.join_texts(tree, *sides))
    text = "an ordinary text of some length, with a few sentences. " * 50
    assert tree.decode(tree.encode_text(text)).decode() == text
    assert len(joins) == 3


def test_encoding_equals_the_library_and_decodes(spark, documents, ranks):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    path = vocabulary_path(RANKS)
    encoded = documents.select("doc_id", "text", encode_column(spark, path, F.col("text")).alias("tokens"))
    for row in encoded.withColumn("back", decode_column(spark, path, F.col("tokens"))).collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    for row in round_trip(documents, path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(TEXTS[row.doc_id] or "")
        assert bytes(row.decoded) == (TEXTS[row.doc_id] or "").encode()


def test_counts_equal_the_library(documents):
    path = vocabulary_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for row in documents.select("text", count_tokens(documents, path).alias("n")).collect():
        assert row.n == len(library.encode(row.text or ""))
    assert documents.limit(0).select(count_tokens(documents.limit(0), path)).count() == 0


def test_curve_visits_every_cell_in_unit_steps():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token_once(documents):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents.union(documents.where("doc_id = 13")), path).collect():
        pieces[row.doc_id].append((row.start, row.length, row.doc_tokens, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(TEXTS):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        found = sorted(pieces[doc_id])
        times = 2 if doc_id == 13 else 1
        assert sum(n for _, n, _, _ in found) == times * len(want) // 4
        if times == 1:
            assert zlib.crc32(b"".join(ids for *_, ids in found)) == zlib.crc32(want)
    for parts in sequences.values():
        offsets = sorted(parts)
        assert [o for o, _ in offsets] == [sum(n for _, n in offsets[:i]) for i in range(len(offsets))]
        total = sum(n for _, n in offsets)
        assert total <= 1024 and total & (total - 1) == 0
    assert pack_documents(documents.limit(0), path).count() == 0
