"""Groups of overlapping texts against comparing the shingle sets of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from halyard.llm import shingle_links


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    sets = [plain_set(r.text, size) for r in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and percent * max(len(a), len(b)) <= 100 * min(len(a), len(b)):
                shared = len(a & b)
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    label[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root(i)] = min(r.doc_id, least.get(root(i), r.doc_id))
    return sorted((str(r.doc_id), len(s), str(least.get(root(i)))) for i, (r, s) in enumerate(zip(rows, sets)))


def found(docs, size, percent):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in shingle_links.linked_groups(docs, size=size, percent=percent).collect())


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_groups_of_given_texts(table, request):
    docs = request.getfixturevalue(table)
    assert found(docs, 3, 90) == plain_groups(docs.collect(), 3, 90)


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2_000_000), (1, 80, 700), (2, 51, 700)])
def test_edited_copies(spark, monkeypatch, size, percent, block):
    """Texts made up of few words, with copies that differ in some words: many pairs lie close to the limit."""
    monkeypatch.setattr(shingle_links, "BLOCK", block)
    rng = np.random.default_rng(size)
    rows = []
    for length in [*range(4, 40, 3), 80, 81, 200, 400]:
        base = rng.integers(0, 300, length)
        for _ in range(25):
            copy = base.copy()
            changed = rng.integers(0, length, rng.integers(0, 2 + length * (100 - percent) // 200))
            copy[changed] = rng.integers(0, 300, len(changed))
            rows.append((len(rows), " ".join(f"w{x}" for x in copy[: length - rng.integers(0, 2)])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    expected = plain_groups(docs.collect(), size, percent)
    assert found(docs, size, percent) == expected
    assert 20 < len({component for _, _, component in expected}) < len(rows) - 50


def test_linked_sets_share_a_key():
    """Any two sets within the limit meet in at least one key, also tiny ones and ones in neighbouring bands."""
    rng = np.random.default_rng(1)
    for percent in (60, 90):
        for _ in range(3000):
            union = int(rng.integers(5, 60))
            apart = int(rng.integers(0, union * (100 - percent) // 100 + 1))
            pool = rng.integers(0, 2**63, union, dtype=np.uint64)
            cut = int(rng.integers(0, apart + 1))
            a, b = np.sort(pool[cut:]), np.sort(np.concatenate((pool[:cut], pool[apart:])))
            keys, counts = shingle_links.sketch_keys(np.concatenate((a, b)), np.array([len(a), len(b)]), percent)
            if apart:
                assert np.intersect1d(keys[: counts[0]], keys[counts[0] :]).size


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id bigint, text string, n_shingles int"), 3, 90) == []
    assert shingle_links.shingle_hashes(pa.array([], pa.string()), 3)[0].size == 0
