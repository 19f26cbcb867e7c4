"""Removed substrings against comparing all 50-byte strings."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from halyard.llm import lookup, substrings


def plain_removal(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49) if doc is not None else ():
            key = data[i : i + 50]
            first[key] = min(first.get(key, doc), doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49) if doc is not None else ():
            if first[data[i : i + 50]] < doc:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield doc, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), kept


@pytest.mark.parametrize("table", ["odd", "documents", "planted"])
def test_substrings(spark, table, request):
    if table == "planted":
        rng = np.random.default_rng(5)  # random letters, made up for the test
        letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
        base = letters(400)
        texts = [base, base[:49], base[100:150], "é" + base[200:249] + "x" + base[10:75], letters(60) * 3, base[50:120] + base[300:], letters(50)]
        docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)] + [(None, base), (3, base)], "doc_id bigint, text string")
    else:
        docs = request.getfixturevalue(table).where("length(text) < 3000 or text is null")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = Counter(map(tuple, ([r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)] for r in substrings.without_substrings(docs).collect())))
    assert found == Counter(plain_removal(rows))


def test_short_arrays_are_packed_in_few_bytes():
    arrays = [np.arange(3, dtype=np.uint64), np.zeros(0, np.int64), np.array([True, False]), np.array([1.5, -2.0])]
    packed = lookup.pack(arrays)
    assert len(packed) < 100
    for before, after in zip(arrays, lookup.unpack(packed), strict=True):
        assert after.dtype == before.dtype and after.tolist() == before.tolist()
