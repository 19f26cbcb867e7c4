"""Vector codes and hard negatives against plain loops over all entries and all pairs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error string"


@pytest.fixture(scope="module")
def made(spark):
    """Vectors made up for the test: clustered, repeated, null, incomplete and far ones, and columns that clash with results."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist(), i % 4, "x", "y") for i in range(700)]
    rows += [(1000 + i, rows[i % 3][1], None if i % 5 == 0 else i % 4, None, None) for i in range(60)]
    rows += [(2000, None, 1, "", ""), (2001, [None] + [0.0] * 15, 1, "", ""), (2002, [math.nan] + [0.0] * 15, 2, "", "")]
    rows += [(2003, [math.inf] + [0.0] * 15, 2, "", ""), (2100, [0.0] * 16, 3, "", ""), (2200, [900.0] * 16, 3, "", ""), rows[7], rows[7]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def whole(rows, scale):
    kept = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return kept, np.array([[math.floor(scale * x) for x in r.embedding] for r in kept], np.int64)


def plain_codes(x, order, parts, entries, rounds):
    cut = x.reshape(len(x), parts, -1)
    books = [[cut[i, p].copy() for i in order[:entries]] for p in range(parts)]
    for last in range(rounds + 1):
        codes = np.array([[min(range(len(books[p])), key=lambda e: (int(((row[p] - books[p][e]) ** 2).sum()), e)) for p in range(parts)] for row in cut])
        if last == rounds:
            errors = [sum(int(((row[p] - books[p][c]) ** 2).sum()) for p, c in enumerate(code)) for row, code in zip(cut, codes)]
            return codes, errors, books
        for p in range(parts):
            for e in range(len(books[p])):
                own = cut[codes[:, p] == e, p]
                if len(own):
                    books[p][e] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(8, 16, 6), (2, 5, 3), (4, 1, 2), (1, 200, 1)])
def test_codes_equal_a_full_search(made, parts, entries, rounds):
    kept, x = whole(made.collect(), 4096)
    order = sorted(range(len(kept)), key=lambda i: (kept[i].vec_id, kept[i].embedding))
    codes, errors, entries_ = plain_codes(x, order, parts, entries, rounds)
    books = vector_codes.train(made, "vec_id", "embedding", parts, entries, rounds)
    assert (books.entries == np.array(entries_)).all()
    rows = books.encode(made.select("vec_id", "embedding"), "embedding").collect()
    expected = sorted((r.vec_id, "".join(f"{c:02x}" for c in code), e) for r, code, e in zip(kept, codes, errors))
    assert sorted((r.vec_id, r.code, r.error) for r in rows) == expected


def test_embedding_codes_add_up_by_label(spark):
    rows = vector_codes.embedding_codes(spark, f"{os.environ['TEST_DATA_DIR']}/odd").collect()
    source = {r.vec_id: r.label for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/embeddings.parquet").collect()}
    totals = {}
    for r in rows:
        totals[source[r.vec_id]] = totals.get(source[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == totals[source[r.vec_id]] for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1


def test_no_vectors_and_wrong_vectors(spark, made):
    empty = made.limit(0)
    books = vector_codes.train(empty, "vec_id", "embedding")
    assert books.encode(empty.select("vec_id", "embedding"), "embedding").collect() == []
    assert hard_negatives.hard_negatives(empty, F.lit(True), "vec_id", "label", "embedding").collect() == []
    with pytest.raises(Exception, match="differ in length"):
        vector_codes.train(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "id int, v array<double>"), "id", "v", 1, 2)


def plain_negatives(rows, chosen, positives, negatives, limits):
    kept, x = whole(rows, 256)
    table = [(r.vec_id, r.label, v) for r, v in zip(kept, x) if r.label is not None]
    result = []
    for anchor, label, v in {t[0]: t for t in table if chosen(t[0])}.values():
        scored = sorted((-int(v @ w), i, other) for i, other, w in table)
        for minus, i, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scored if s[2] != label and limits[0] * -minus <= -100 * s[0] <= limits[1] * -minus][:negatives]
            result += [(anchor, i, at + 1, s[1], -minus, -s[0]) for at, s in enumerate(fits)]
    return sorted(result)


@pytest.mark.parametrize("group", [8192, 20])
@pytest.mark.parametrize(("positives", "negatives", "limits"), [(5, 10, (30, 90)), (40, 3, (0, 100))])
def test_negatives_equal_all_pairs(made, monkeypatch, group, positives, negatives, limits):
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    found = hard_negatives.hard_negatives(made, F.col("vec_id") % 20 == 0, "vec_id", "label", "embedding", positives, negatives, limits)
    expected = plain_negatives(made.collect(), lambda i: i % 20 == 0, positives, negatives, limits)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected
