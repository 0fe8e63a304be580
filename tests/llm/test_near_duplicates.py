"""SimHash groups, embedding groups and components against comparing everything with everything."""

from __future__ import annotations

import math
import random

import numpy as np
import xxhash

from emberline.llm import simhash_dedup
from emberline.llm.components import connected_components
from emberline.llm.lattice_dedup import near_duplicate_vectors
from emberline.llm.simhash_dedup import fingerprint_links, near_duplicate_groups


def components(nodes, linked):
    label = {n: n for n in nodes}
    while True:
        new = {n: min([label[n], *(label[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == label:
            return label
        label = new


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(docs):
    rows = docs.collect()
    marks = {r.doc_id: plain_simhash(r.text) for r in rows}
    want = components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{marks[i]:016x}", want[i]) for i in marks}
    assert len(got) == len(rows)


def test_anchors_lose_no_link(spark):
    rng = random.Random(1)
    bits = [rng.getrandbits(64) for _ in range(40)]
    bits += [b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for b in bits[:30]]
    bits = sorted(set(bits))
    signed = [b - (b >> 63 << 64) for b in bits]
    links = connected_components(fingerprint_links(spark.createDataFrame([(b,) for b in signed], "b long")))
    got = {r.node: r.component for r in links.collect()}
    want = components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {b: got.get(b, b) for b in signed} == want


def test_large_groups_link_as_small_ones_do(monkeypatch):
    rng = np.random.default_rng(3)
    steps = np.uint64(1) << rng.integers(0, 40, (1500, 3)).astype(np.uint64)
    bits = np.unique(np.bitwise_xor.reduce(steps, axis=1))
    assert len(bits) > simhash_dedup.DIRECT
    by_midpoints = dict(zip(*simhash_dedup._linked(bits, 2)))
    monkeypatch.setattr(simhash_dedup, "DIRECT", len(bits))
    assert by_midpoints == dict(zip(*simhash_dedup._linked(bits, 2)))


def test_long_chain_is_one_component(spark):
    links = spark.range(0, 300).selectExpr("id * 7 % 301 a", "(id + 1) * 7 % 301 b")
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links.where("false")).count() == 0


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    near = base[:40] + 0.08 * rng.standard_normal((40, 16))
    vectors = [(v * (1 + i % 3)).tolist() for i, v in enumerate([*base, *near, *base[:5]])]
    odd = [None, [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [], [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, None if i % 17 == 16 else i % 2 * 0) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    whole = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < len(vectors) and label is not None}
    linked = lambda a, b: a in whole and b in whole and whole[a] @ whole[b] >= 0.93
    want = components([i for i, _, _ in rows], linked)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(linked(i, j) for j in want if j != i) for i in want}
    assert all(r.kept == (i == want[i]) for i, r in got.items())
