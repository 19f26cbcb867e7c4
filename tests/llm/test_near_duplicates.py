"""SimHash fingerprints and classes against comparing all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from halyard.llm import simhash
from halyard.llm.components import components


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints, max_bits):
    values = np.array(prints, np.uint64)
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_fingerprints_and_classes(table, request):
    docs = request.getfixturevalue(table)
    source = docs.collect()
    rows = simhash.near_duplicates(docs).collect()
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.fingerprint % 2**64) for r in rows) == sorted(
        ((r.doc_id is None, r.doc_id or 0), plain_print(r.text)) for r in source
    )
    prints = [r.fingerprint % 2**64 for r in rows]
    label = plain_classes(prints, 4)
    least = {}
    for r, k in zip(rows, label):
        if r.doc_id is not None:
            least[k] = min(least.get(k, r.doc_id), r.doc_id)
    assert [r.component_id for r in rows] == [least.get(k) for k in label]


@pytest.mark.parametrize("max_bits", [0, 1, 4])
def test_dense_and_scattered_fingerprints(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 8), dtype=np.uint64)) for _ in range(1200)])
    prints = np.unique(np.concatenate([base, base[rng.integers(0, 3, 1200)] ^ flips]))
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint bigint").repartition(4)
    found = {r.node: r.root for r in components(simhash.near_links(frame, max_bits)).collect()}
    label = plain_classes(prints, max_bits)
    signed = prints.view(np.int64)
    roots = {k: min(int(signed[i]) for i in np.flatnonzero(label == k)) for k in set(label)}
    assert [found.get(int(x), int(x)) for x in signed] == [roots[k] for k in label]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**12 - 1), min_size=1, max_size=60, unique=True), st.integers(0, 3), st.integers(1, 20))
def test_trie_join(values, max_bits, leaves):
    before, simhash.LEAVES = simhash.LEAVES, leaves
    try:
        prints = np.sort(np.array(values, np.uint64) << np.uint64(30))
        label = simhash.Trie(prints, max_bits).join(np.array([0]), np.array([len(prints)]))
    finally:
        simhash.LEAVES = before
    assert (label == plain_classes(prints, max_bits)).all()


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (300, 300), (150, 100)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 100, 150: 100}
