"""Quality rules, decontamination and packing against plain Python over the same rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halyard.llm import benchmark, packing, quality
from halyard.llm.tokens import tokenizer_file

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_quality(text):
    text = text or ""
    words = SPACE.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_quality_statistics(table, request):
    docs = request.getfixturevalue(table)
    rows = docs.withColumn("q", quality.quality(docs["text"])).collect()
    assert len(rows) == docs.count()
    for r in rows:
        found = (r.q.n_words, r.q.word_chars, r.q.n_symbols, r.q.n_dup_lines, r.q.n_repeat_words, r.q.base_failed)
        assert found == plain_quality(r.text)
        assert not (r.q.base_failed and r.q.kept)


def test_quality_bands_reject_repetition_and_noise(spark):
    rng = np.random.default_rng(3)
    syllables = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]
    words = lambda n: " ".join("".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(n))
    noise = " ".join("".join(map(chr, rng.integers(33, 127, 9))) for _ in range(300))  # made-up random text
    tokens = [f"item{i % 7}:{i % 3}" for i in range(900)]
    rng.shuffle(tokens)
    docs = spark.createDataFrame([(1, words(400)), (2, noise), (3, " ".join(tokens))], "doc_id int, text string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]


def plain_hits(text, items, window=10):
    words, hit, found = PLAIN.findall(lowered(text)), set(), []
    for name, item in items:
        item = PLAIN.findall(lowered(item))
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
        hit |= {j for i in at for j in range(i, i + size)}
        found += [str(name)] if at else []
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("table", ["odd", "documents"])
@pytest.mark.parametrize("part_bytes", [2 << 20, 150])
def test_contamination(spark, table, part_bytes, request, monkeypatch):
    monkeypatch.setattr(benchmark, "PART_BYTES", part_bytes)
    docs = request.getfixturevalue(table)
    if table == "odd":
        docs = docs.limit(200)
        some = docs.where("length(text) > 400").limit(3).selectExpr("doc_id + 1000 as item_id", "substr(text, 50, 200) as text")
    else:
        some = spark.createDataFrame(
            [(1, "Seven grey geese, cross a wide cold river at dawn today!"), (1, "over the lazy dog while seven grey geese cross a wide"),
             (10, "two words"), (9, "one"), (5, None), (7, "...")], "item_id bigint, text string")
    items = [(r.item_id, r.text) for r in some.collect()]
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit)
    found = sorted(benchmark.contamination(docs, some).collect(), key=key)
    wanted = sorted(((r.doc_id, *plain_hits(r.text, items)) for r in docs.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found] == wanted


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abc ", max_size=25), min_size=1, max_size=4), st.text("abcd ", max_size=60), st.integers(1, 4))
def test_automaton_finds_all_windows(items, text, window):
    import pyarrow as pa

    named = tuple((str(i), x) for i, x in enumerate(items))
    row = benchmark.ItemAutomaton(named, window).scan(pa.array([text]))[0].as_py()
    hit = {i for a, b in zip(row["starts"], row["ends"]) for i in range(a, b)}
    assert (row["n_words"], len(hit), row["items"]) == plain_hits(text, named, window)


def test_items_are_cut_and_clean_rows_stay(spark, documents):
    items = spark.createDataFrame([(1, "seven grey geese cross a wide cold river at dawn today")], "item_id int, text string")
    left = benchmark.without_items(documents, items, most_covered=0.6)
    assert left.columns == documents.columns
    assert not benchmark.contamination(left, items).where("n_hit > 0").count()
    before, after = Counter(documents.collect()), Counter(left.collect())
    clean = {r: n for r, n in before.items() if "geese" not in lowered(r.text)}
    assert all(after[r] == n for r, n in clean.items())
    assert "intro the quick brown fox jumps over the lazy dog while  outro" in {r.text for r in after}
    none = items.where("false")
    assert benchmark.without_items(documents, none).count() == documents.count()


def test_items_in_parts_cut_like_one_automaton(spark, documents, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    said = lambda a, b: " ".join(words[a:b])
    items = [(i, said(20 * i, 20 * i + 15)) for i in range(5)] + [(5, said(100, 112)), (6, said(107, 119)), (7, "Two words"), (8, None)]
    items = spark.createDataFrame(items, "item_id int, text string")
    mostly = " ".join(f"{said(20 * i, 20 * i + 15)} own{i} text{i} is{i} here{i} now{i}" for i in range(5))
    rows = [(50, mostly, "en", "made", 0, "no"), (51, f"{said(130, 170)} {said(100, 119)}, {said(170, 200)}", "en", "made", 0, "no")]
    docs = documents.union(spark.createDataFrame(rows, documents.schema))
    whole = Counter(benchmark.without_items(docs, items).collect())
    monkeypatch.setattr(benchmark, "PART_BYTES", 60)
    assert len(benchmark.item_parts(items, "item_id", "text")) > 5
    left = benchmark.without_items(docs, items)
    assert left.columns == docs.columns and Counter(left.collect()) == whole
    texts = {r.doc_id: r.text for r in whole}
    assert 50 not in texts and texts[51] == f"{said(130, 170)} , {said(170, 200)}"


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_packing(table, request):
    docs = request.getfixturevalue(table)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    wanted = Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            wanted[r.doc_id, piece, start, len(ids[start : start + 4096]), zlib.crc32(ids[start : start + 4096].tobytes())] += 1
    placed = packing.packed(packing.token_pieces(docs, "doc_id", "text", tokenizer_file(), keep_ids=True)).persist()
    rows = placed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == wanted
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for parts in by.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert len(by) <= -(-sum(r.length for r in rows) // 4096) + 1
    full = {r.sequence_id: r.ids for r in packing.sequences(placed).collect()}
    assert sum(map(len, full.values())) == sum(r.length for r in rows)
    some = rows[0]
    assert full[some.sequence_id][some.offset : some.offset + some.length] == some.ids


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
def test_plan_places_every_piece_once(counts):
    plan, filled = packing.packing_plan(counts, 30), defaultdict(set)
    for length, n in counts.items():
        runs = plan[plan[:, 0] == length]
        for k in range(n):
            _, first, sequence, each, offset = runs[runs[:, 1] <= k][-1]
            start = offset + (k - first) % each * length
            own = set(range(start, start + length))
            assert not own & filled[sequence + (k - first) // each]
            filled[sequence + (k - first) // each] |= own
    assert all(own == set(range(len(own))) and len(own) <= 30 for own in filled.values())


def test_exact_fill_prefers_few_large_pieces():
    lengths = packing.Lengths({3: 1, 5: 2, 7: 1, 11: 1}, 30)
    wanted = {7: [7], 16: [11, 5], 10: [7, 3], 21: [11, 7, 3], 30: []}
    assert {gap: lengths.exact_fill(gap, lengths.free) for gap in wanted} == wanted


def test_empty_tables(documents, spark):
    none = documents.where("false")
    assert quality.keep_good(none).count() == 0
    assert packing.packed_documents(none).count() == 0
    assert benchmark.contamination(none, spark.createDataFrame([(1, "a")], "item_id int, text string")).count() == 0
