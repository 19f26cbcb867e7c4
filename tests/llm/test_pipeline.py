"""The corpus pipeline, with made-up rows for every stage to act on."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halyard.llm import packing, simhash, templates
from halyard.llm.tokens import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "which of these seven metals melts first when every one of them is heated slowly in a plain clay oven"
NOTICE = "Please read our terms of use before you copy this page"


def prose(rng, words):
    return " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 9))) for _ in range(words))


def written(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_acts_on_its_rows(spark, tmp_path):
    rng = np.random.default_rng(11)
    clean = {i: f"{prose(rng, 60)}\n{prose(rng, 60)}" for i in range(30)}
    texts = dict(clean)
    for i in range(10, 25):  # a line that recurs in different documents
        texts[i] = clean[i].replace("\n", f"\n{NOTICE}\n")
    texts[30] = "again and again " * 80  # repetitive
    texts[31] = None
    for i in range(40, 60):  # copies, some in capitals
        texts[i] = clean[0].upper() if i % 2 else clean[0]
    own = [prose(rng, 60), prose(rng, 60)]
    texts[70] = f"{own[0]} {ITEM} {own[1]}"  # a benchmark passage
    texts[71] = f"{ITEM} {prose(rng, 5)}"  # little else
    written(spark, str(tmp_path), [(i, t, "en", "made", len(t or "")) for i, t in texts.items()])

    placed = corpus_pipeline.run(spark, str(tmp_path)).persist()
    left = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        assert len(r.ids) == r.length
        left.setdefault(r.doc_id, []).extend(r.ids)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert set(left) == {*clean, 70}
    assert all(left[i] == ids(text) for i, text in clean.items())
    assert ITEM not in tokenizer.decode(left[70]) and len(left[70]) < len(ids(texts[70]))
    assert sum(len(r.ids) for r in packing.sequences(placed).collect()) == sum(map(len, left.values()))


def test_no_documents(spark, tmp_path):
    written(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.001, 1.0])
def test_copies_are_cut_alike_however_frequent(spark, monkeypatch, share):
    """Texts count as frequent above a share of all rows; the result doesn't depend on it."""
    monkeypatch.setattr(templates, "HOT_SHARE", share)
    rng = np.random.default_rng(12)
    clean = [prose(rng, 40) for _ in range(20)]
    rows = [(i, f"{clean[i % 20]}\n{NOTICE}") for i in range(60)] + [(100 + i, clean[0]) for i in range(50)] + [(200, None), (None, clean[1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = {(r.doc_id, r.text) for r in templates.without_templates(docs).collect()}
    assert found == {(i, clean[i % 20]) for i in range(60)} | {(100 + i, clean[0]) for i in range(50)} | {(200, None), (None, clean[1])}
    assert {r.doc_id for r in simhash.one_of_each(docs.where("doc_id >= 100")).collect()} == {100, 200}
