"""Model scores against counting in plain Python, and held-out accuracy."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from halyard.llm import language_model
from halyard.llm.lookup import pack, unpack


def test_packed_arrays_come_back():
    arrays = [np.arange(5, dtype=np.uint64) << np.uint64(40), np.zeros(0, np.int32), np.array([True, False]), np.array([-1, 7], np.int64)]
    for a, b in zip(arrays, unpack(pack(arrays)), strict=True):
        assert a.dtype == b.dtype and a.tolist() == b.tolist()


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_scores(table, request):
    docs = request.getfixturevalue(table)
    texts, counts = [], Counter()
    for r in docs.collect():
        words = [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None]
        held = zlib.crc32(b"" if r.doc_id is None else str(r.doc_id).encode()) % 10 == 0
        texts.append((r.doc_id, held, words))
        counts.update([] if held else words)
    total = sum(counts.values())
    wanted = sorted(
        (str(i), held, len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w), 4))
        for i, held, w in texts
    )
    rows = language_model.scored(docs).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == wanted
    if table == "odd":
        held = [r for r in rows if r.held_out]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_of_all_words_add_up_to_one(spark):
    docs = [(1, "a b a c"), (2, "a b"), (3, "b c c a"), (4, "a a b")]
    docs = [(i, t) for i, t in docs if zlib.crc32(str(i).encode()) % 10]
    words = sorted({w for _, t in docs for w in t.split()})
    tests = [i for i in range(100, 400) if zlib.crc32(str(i).encode()) % 10 == 0][: len(words) + 2]
    probes = dict(zip(tests, [*words, "unknown", ""]))
    frame = spark.createDataFrame([*docs, *probes.items()], "doc_id bigint, text string")
    score = {r.doc_id: 10**r.score for r in language_model.scored(frame).collect()}
    ends = {r: score[i] for i, r in probes.items()}
    assert 0 < sum(ends.values()) <= 1 and ends["unknown"] < ends["a"]


def test_empty_table(documents):
    assert language_model.scored(documents.where("false")).count() == 0
