"""Chunk and template removal on planted rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halyard.llm import chunks, simhash, templates


def prose(rng, n):
    """Random words, made up for the tests."""
    return " ".join("".join(chr(c) for c in rng.integers(97, 123, rng.integers(2, 9))) for _ in range(n))


def test_gear_hash_is_the_rolling_sum():
    data = np.frombuffer(np.random.default_rng(1).bytes(200), np.uint8)
    value, wanted = 0, []
    for byte in data:
        value = (2 * value + int(chunks._GEAR[byte])) % 2**16
        wanted.append(value)
    assert chunks.gear_hashes(data).tolist() == wanted


def test_chunks_resist_insertions():
    rng = np.random.default_rng(2)
    text = prose(rng, 300)
    for other in (text[:700] + " some inserted words " + text[700:], "a new start " + text):
        a, b = (set(chunks.text_chunks(pa.array([t]))[3].tolist()) for t in (text, other))
        assert len(a - b) <= 4
    starts, ends, owner, _ = chunks.text_chunks(pa.array([text, "", "short", text]))
    assert (ends[:-1][owner[1:] == owner[:-1]] == starts[1:][owner[1:] == owner[:-1]]).all()
    assert Counter(owner.tolist())[0] == Counter(owner.tolist())[3] and Counter(owner.tolist())[2] == 1


def test_chunks_are_the_same_beside_any_neighbours():
    rng = np.random.default_rng(5)
    texts = [prose(rng, n) for n in (*range(1, 40), 200)]
    alone = [chunks.text_chunks(pa.array([text]))[3].tolist() for text in texts]
    for _ in range(5):
        order = rng.permutation(len(texts))
        _, _, owner, digests = chunks.text_chunks(pa.array([texts[i] for i in order]))
        assert [digests[owner == k].tolist() for k in range(len(texts))] == [alone[i] for i in order]


def test_copies_leave_nothing(spark):
    rng = np.random.default_rng(6)
    texts = [prose(rng, n) for n in range(20, 100)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1000 - i, text) for i, text in enumerate(texts)]
    left = {r.doc_id: r.text for r in chunks.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()}
    assert left == {i: text if i < 500 or len(text) < chunks.LEAST_RUN else "" for i, text in rows}


def test_repeated_passages_are_cut_once(spark):
    rng = np.random.default_rng(3)
    passage = prose(rng, 60) + " é ü"
    own = [prose(rng, 80) for _ in range(6)]
    texts = [own[0] + passage, own[1] + " " + passage + own[2], passage + own[3], own[4], own[4], None, "", own[5]]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, passage, 0), (7, own[5], 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest bigint").repartition(3)
    found = Counter((r.doc_id, r.text) for r in chunks.without_repeats(docs).collect())
    by = {i: t for i, t in found}
    for i in (0, 3, 5, 6, 7, None):
        assert found[i, passage if i is None else texts[i]] == (2 if i == 7 else 1)
    for i in (1, 2):
        assert len(by[i]) < len(texts[i]) - 0.6 * len(passage) and passage not in by[i]
        assert own[i if i == 1 else 3][-60:] in by[i] or own[1][:60] in by[i]
    assert by[4] == ""
    assert chunks.without_repeats(docs.where("false")).count() == 0


def test_template_lines(spark):
    rng = np.random.default_rng(4)
    rows, copy = [], "\n".join(prose(rng, 12) for _ in range(5))
    for i in range(40):
        name = prose(rng, 1)
        rows.append((i, f"{prose(rng, 30)}\nPosted by the user {name} on the 2024-01-{i:02} from home\n{prose(rng, 20)}", "x"))
        rows.append((100 + i, copy, "x"))
    rows += [(200, None, "x"), (201, "", "x"), (202, "Posted by the user me on the 2020-01-01 from home", "x"), (203, "a b\na b", "x"), (None, "kept as it is", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, line string").repartition(4)
    found = Counter((r.doc_id, r.text) for r in templates.without_templates(docs).collect())
    wanted = Counter()
    for i, text, _ in rows:
        left = text if text is None or i is None else "\n".join(x for x in text.split("\n") if not x.startswith("Posted by"))
        if i != 202:
            wanted[i, left] += 1
    assert found == wanted


def test_short_template_lines(spark):
    rng = np.random.default_rng(7)
    common = ["All rights reserved.", "Menu", "Page 7"]
    rows = [(i, "\n".join([prose(rng, 12), *common, "", f"Page {100 + i}", f"{i}", prose(rng, 2), prose(rng, 9)])) for i in range(30)]
    found = {r.doc_id: r.text for r in templates.without_templates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: "\n".join(x for x in text.split("\n") if x not in common) for i, text in rows}


def test_template_lines_beside_many_copies(spark):
    rng = np.random.default_rng(8)
    line = "Subscribe to our weekly letter for more"
    rows = [(i, f"{prose(rng, 12)}\n{line}\n{prose(rng, 9)}") for i in range(20)]
    rows += [(100 + i, rows[0][1]) for i in range(60)]
    found = {r.doc_id: r.text for r in templates.without_templates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()}
    assert found == {i: text.replace(line + "\n", "") for i, text in rows}


def test_small_lists_of_lines_are_joined_like_large_ones(documents, capsys):
    templates.without_templates(documents).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [text_key" in plan and plan.count("BroadcastHashJoin") == 1  # only frequent texts are broadcast


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_one_of_each_class_stays(table, request):
    docs = request.getfixturevalue(table)
    classes = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert Counter(rows) <= Counter(docs.collect())
    prints = simhash.near_duplicates(left).collect()
    ids = [r.component_id for r in prints]
    assert len(ids) == len(set(ids)) == len(set(classes.values()))


def test_lines_and_tokens_are_those_of_the_texts():
    texts = ["", "a b\n\nc 12 é", "", "last\n", "\n", "next \tx\x0by", "z" * 200 + " " + "z" * 199 + " ab ab 7"]
    owner, counts, tokens = templates.parse(pa.array(texts))
    lines = [(i, line.encode().split()) for i, text in enumerate(texts) for line in text.split("\n")]
    words = [word for _, line in lines for word in line]
    assert owner.tolist() == [i for i, _ in lines] and counts.tolist() == [len(line) for _, line in lines]
    keys = [b"0" if any(48 <= c <= 57 for c in word) else word for word in words]
    assert len(set(zip(keys, tokens.tolist()))) == len(set(keys)) == len(set(tokens.tolist()))
