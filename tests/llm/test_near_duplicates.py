"""Fingerprint and embedding near-duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from allelesieve.llm.components import connected_components
from allelesieve.llm.fingerprints import drop_near_duplicates, fingerprint_bits, near_duplicates, near_links
from allelesieve.llm.neighbour_descent import link_neighbours


def groups_of(nodes: list, links: list) -> dict:
    """The smallest reachable node of each node, by repeated relabelling."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    links = chain + star + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    got = {r.node: r.component for r in found.collect()}
    assert got == groups_of([*range(41), *range(100, 140)], links)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_fingerprint_by_its_definition():
    for text in ("One two", "A b c d e F", "x\ty\nz  w v", "é É a b c"):
        words = text.translate({c: c + 32 for c in range(65, 91)}).split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint_bits(text) == bits
    assert fingerprint_bits(None) == fingerprint_bits(" \n") == 0


def test_index_finds_every_near_pair(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for base in list(prints)[:60]:
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(4)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    found = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    want = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert sorted((r.a, r.b) for r in found) == want


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(5)
    text = " ".join(rng.choices(["north", "river", "stone", "leaf", "cloud", "ember"], k=400))
    rows = [(5, text), (3, text), (9, text + " end"), (7, "another text of its own"), (7, "another text of its own"),
            (1, None), (2, ""), (8, "w " * 50_000), (None, text)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clashing"))
    got = {r.doc_id: r.component_id for r in near_duplicates(documents).collect()}
    assert (got[5], got[3], got[9], got[7], got[1], got[2], got[8]) == (3, 3, 3, 7, 1, 1, 8)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 7, 8, None]
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 16))
    vectors = [c + rng.standard_normal(16) * 0.08 for c in centres for _ in range(3)]
    vectors += [centres[0] + rng.standard_normal(16) * 0.05 for _ in range(150)] + list(rng.standard_normal((200, 16)))
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900 + i, rows[0][1], 0) for i in range(5)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] + [1.0] * 15, 1),
           (1004, rows[0][1], None), (1005, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("clashing"))
    ids = [r[0] for r in rows]
    units = np.array([r[1] for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(near, False)
    root = groups_of(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_neighbours(frame).collect()}
    assert {i: got[i] for i in ids} == {i: (int(n), root[i]) for i, n in zip(ids, near.sum(axis=1))}
    assert all(got[r[0]] == (0, r[0]) for r in odd)
    assert link_neighbours(frame.limit(0)).count() == 0


def test_isolated_pairs_are_linked_beside_a_large_group(spark):
    rng = np.random.default_rng(8)
    ones = rng.standard_normal((8000, 64))
    pairs = np.stack([ones, ones + 0.3 * rng.standard_normal(ones.shape)], axis=1).reshape(-1, 64)
    crowd = rng.standard_normal(64) + 0.01 * rng.standard_normal((1000, 64))
    vectors = np.concatenate([pairs, crowd])
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": np.zeros(len(vectors), int)}))
    got = link_neighbours(frame).toPandas().sort_values("vec_id")
    units = pairs / np.linalg.norm(pairs, axis=1, keepdims=True)
    linked = (units[::2] * units[1::2]).sum(axis=1) >= 0.93
    assert linked.sum() > 7000
    assert got.n_links.tolist() == [*np.repeat(linked, 2).astype(int), *[999] * 1000]
    assert (got.component_id[1:16000:2].to_numpy() == np.arange(0, 16000, 2) + ~linked).all()
