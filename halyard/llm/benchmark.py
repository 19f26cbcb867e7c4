"""Removal of benchmark passages from training texts.

All test items go into one generalised suffix automaton over their normalised words. Each text streams through it,
and the automaton always knows the longest run of words ending here that also stands in an item. Where that run
holds a whole window (ten words of an item, or all of a shorter item) its words are hits. Items are a stated set
of bounded size; a larger set is dealt with in parts, each with its own automaton and pass over the same texts, and
their hits are judged together.

A word is a run of letters a-z, digits and non-ASCII characters after lower-casing A-Z. Null and empty texts have no
words and no hits; items without words never match; repeated items each count; no items means no hits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.tables import stored
from halyard.llm.text import bounds_of, by_slice, raw_bytes, slices, split_words, word_codes

WINDOW = 10
#: Bytes of item text in one automaton, which every Python worker holds in memory.
PART_BYTES = 2 << 20
#: A text with a greater share of hit words is dropped; from others the hit spans are cut.
MOST_COVERED = 0.5

RESULT = pa.struct(
    [("n_words", pa.int64()), ("longest", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
     ("items", pa.list_(pa.string()))]
)
RESULT_SQL = "struct<n_words:bigint,longest:bigint,starts:array<bigint>,ends:array<bigint>,items:array<string>>"

_SPACED = np.full(256, 32, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _SPACED[_first : _last + 1] = np.arange(_first, _last + 1)
_SPACED[0x41:0x5B] = np.arange(0x61, 0x7B)


def normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalised words of all texts, and how many each text has."""
    data, bounds = raw_bytes(texts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(_SPACED[data])]
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), buffers))


def word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a text, and the byte after its last."""
    inside = np.concatenate(([False], _SPACED[np.frombuffer(text.encode(), np.uint8)] != 32, [False]))
    return np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the windows that end in each state."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.names = [name for name, _ in items]
        words, counts = normalised_words(pa.array([text for _, text in items], pa.string()))
        codes, self.vocabulary = word_codes(words)
        bounds = bounds_of(counts)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [codes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        owner = np.repeat(np.arange(len(items)), counts)
        pairs = np.flatnonzero(owner[:-1] == owner[1:])
        self.pairs = np.unique(codes[pairs] * len(self.vocabulary) + codes[pairs + 1])
        self.shortest = min((min(len(s), window) for s in sequences if s), default=0)
        #: for each state, the windows that are its suffixes: their length and items, longest first
        self.windows: dict[int, list[tuple[int, set[int]]]] = {}
        for item, sequence in enumerate(sequences):
            size = min(len(sequence), window)
            state = length = 0
            for word in sequence:
                state, length = self.step(state, length, word)
                if size and length >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    kept = self.windows.setdefault(at, [])
                    same = next((items for n, items in kept if n == size), None)
                    if same is None:
                        kept.append((size, {item}))
                    else:
                        same.add(item)

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence so far plus one word."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter sequences of a state a state of their own."""
        shorter = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = shorter
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Longest match that ends with this word, from the one that ended before it."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0

    def found(self, state: int, length: int) -> tuple[int, set[int]]:
        """Length of the longest window that ends here, and the items of all windows that do."""
        size, items = 0, set()
        while state > 0:
            for n, own in self.windows.get(state, ()):
                if n <= length:
                    size = max(size, n)
                    items |= own
            state = self.link[state]
        return size, items

    def scan(self, texts: pa.Array) -> pa.Array:
        """Hits of each text: word spans, items and the longest match."""
        words, counts = normalised_words(texts)
        codes, distinct = word_codes(words)
        known = pc.fill_null(pc.index_in(distinct, value_set=self.vocabulary), -1).to_numpy(zero_copy_only=False)
        ids = known.astype(np.int64)[codes]
        bounds = bounds_of(counts)
        starts: list[list[int]] = [[] for _ in counts]
        ends: list[list[int]] = [[] for _ in counts]
        items: list[set[int]] = [set() for _ in counts]
        longest = np.zeros(len(counts), np.int64)
        for first, stop in self._runs(ids, bounds) if self.shortest else ():
            row = int(np.searchsorted(bounds, first, side="right")) - 1
            state = length = 0
            for at, word in enumerate(ids[first:stop].tolist(), first - int(bounds[row])):
                state, length = self.step(state, length, word)
                if length < self.shortest:
                    continue
                size, own = self.found(state, length)
                if size:
                    longest[row] = max(longest[row], length)
                    items[row] |= own
                    start = at + 1 - size
                    while ends[row] and starts[row][-1] >= start:  # a longer window may reach back over earlier hits
                        starts[row].pop()
                        ends[row].pop()
                    if ends[row] and ends[row][-1] >= start:
                        ends[row][-1] = at + 1
                    else:
                        starts[row].append(start)
                        ends[row].append(at + 1)
        lists = pa.list_(pa.int64())
        columns = [pa.array(counts, pa.int64()), pa.array(longest), pa.array(starts, lists), pa.array(ends, lists),
                   pa.array([[self.names[i] for i in sorted(x)] for x in items], pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, fields=list(RESULT))

    def _runs(self, ids: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Stretches in which each pair of neighbours stands in some item; a match of two words or more lies in one."""
        if self.shortest == 1:
            joined = (ids[:-1] >= 0) & (ids[1:] >= 0)
        else:
            keys = ids[:-1] * len(self.vocabulary) + ids[1:]
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            joined = (ids[:-1] >= 0) & (ids[1:] >= 0) & (self.pairs[place] == keys)
        inner = bounds[1:-1]
        joined[inner[(inner > 0) & (inner < len(ids))] - 1] = False
        edge = np.concatenate(([False], joined, [False]))
        first, last = np.flatnonzero(edge[1:] & ~edge[:-1]), np.flatnonzero(~edge[1:] & edge[:-1])
        runs = [(int(a), int(b) + 1) for a, b in zip(first, last) if b + 1 - a >= self.shortest]
        if self.shortest == 1:
            alone = ~(edge[1:] | edge[:-1]) & (ids >= 0) if len(ids) else np.zeros(0, bool)
            runs = sorted(runs + [(int(i), int(i) + 1) for i in np.flatnonzero(alone)])
        return runs


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str, str], ...], window: int) -> ItemAutomaton:
    """The automaton, built once in each Python worker."""
    return ItemAutomaton(items, window)


def item_parts(items: DataFrame, item: str, text: str) -> list[tuple[tuple[str, str], ...]]:
    """(id, text) of all items, in parts of bounded size."""
    rows = items.select(F.col(item).cast("string").alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // PART_BYTES) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    return [tuple((r.item, r.text) for r in rows.where(part == i).orderBy("item", "text").collect()) for i in range(count)]


def scanned(text: Column, items: tuple[tuple[str, str], ...], window: int = WINDOW) -> Column:
    """Struct of the word spans in which a text agrees with an item, and the ids of those items."""

    @F.arrow_udf(RESULT_SQL)
    def scan(column: pa.Array) -> pa.Array:
        return by_slice(column, automaton(items, window).scan, RESULT)

    return scan.asNondeterministic()(text)  # evaluated once, however many fields are read


def contamination(docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items (their ids, sorted as strings) and the longest match in words."""
    found = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    parts = item_parts(items, item, item_text)
    for i, part in enumerate(parts):
        found = found.withColumn(f"part{i}", scanned(F.col("text"), part, window))
        if len(parts) > 1:
            found = stored(found, "contamination")
    spans = F.concat(*[F.arrays_zip(F.col(f"part{i}.starts").alias("a"), F.col(f"part{i}.ends").alias("b")) for i in range(len(parts))])
    joined = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["to"]), F.lit(0))).alias("n"), F.greatest(s["to"], x["b"]).alias("to")
        ),
        lambda s: s["n"],
    )
    names = F.array_sort(F.concat(*[F.col(f"part{i}.items") for i in range(len(parts))]))
    longest = F.greatest(*[F.col(f"part{i}.longest") for i in range(len(parts))], F.lit(0))
    return found.select(
        "doc_id", F.col("part0.n_words").alias("n_words"), joined.alias("n_hit"),
        F.size(names).cast("bigint").alias("n_items"), names.alias("items"), longest.alias("longest"),
    )


def without_spans(text: str, spans: list[tuple[int, int]], most_covered: float) -> str | None:
    """The text without these spans of words, which may overlap; null where they hold too many of its words."""
    joined: list[list[int]] = []
    for a, b in sorted(spans):
        if joined and joined[-1][1] >= a:
            joined[-1][1] = max(joined[-1][1], b)
        else:
            joined.append([a, b])
    first, after = word_bounds(text)
    if sum(b - a for a, b in joined) > most_covered * len(first):
        return None
    data, kept, at = text.encode(), [], 0
    for a, b in joined:
        kept.append(data[at : first[a]])
        at = after[b - 1]
    return b"".join([*kept, data[at:]]).decode()


def cut_text(text: str, built: ItemAutomaton, most_covered: float) -> str | None:
    """The text without its hit spans; null where too many of its words are hits. Cutting repeats until none is left."""
    while text is not None:
        hits = built.scan(pa.array([text], pa.string()))[0].as_py()
        if not hits["starts"]:
            break
        text = without_spans(text, list(zip(hits["starts"], hits["ends"])), most_covered)
    return text


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, most_covered: float = MOST_COVERED) -> DataFrame:
    """The documents without passages of the items, all other columns unchanged.

    Hit spans are cut from the text. A document of which more than ``most_covered`` of the words are hits is dropped.
    """
    names, parts = docs.columns, item_parts(items, item, item_text)
    if len(parts) > 1:
        return cut_by_parts(docs, parts, text, window, most_covered)
    cut = cutter(parts[0], window, most_covered)(F.col(text)).alias("cut")
    result = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), cut).where(~F.col("cut.drop"))
    new_text = F.when(F.col("row")[text].isNotNull(), F.col("cut.text")).alias(text)
    return result.select(*[new_text if c == text else F.col("row")[c].alias(c) for c in names])


def cut_by_parts(docs: DataFrame, parts: list[tuple[tuple[str, str], ...]], text: str, window: int, most_covered: float) -> DataFrame:
    """The same for items in several parts: all of them scan a text before it is judged and cut.

    Only texts that were cut are scanned again, until no part finds a hit.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = ([(s["a"], s["b"]) for s in own.as_py()] for own in spans)
        return pa.array([without_spans(t.as_py(), own, most_covered) for t, own in zip(texts, pairs)], pa.string())

    names = docs.columns
    own = f"c{names.index(text)}"
    left = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("at", F.monotonically_increasing_id())
    clean = []
    while True:
        left = stored(left, "texts")  # keeps the row numbers
        found = []
        for part in parts:
            hits = left.select("at", scanned(F.col(own), part, window).alias("hit")).where(F.size("hit.starts") > 0)
            spans = F.arrays_zip(F.col("hit.starts").alias("a"), F.col("hit.ends").alias("b"))
            found.append(stored(hits.select("at", spans.alias("spans")), "hits"))
        spans = reduce(DataFrame.union, found).groupBy("at").agg(F.flatten(F.collect_list("spans")).alias("spans"))  # bounded by a text's words
        clean.append(left.join(spans, "at", "left_anti"))
        if all(part.isEmpty() for part in found):
            return reduce(DataFrame.unionByName, clean).drop("at").toDF(*names)
        shorter = left.join(spans, "at").withColumn(own, cut.asNondeterministic()(F.col(own), F.col("spans")))
        left = shorter.where(F.col(own).isNotNull()).drop("spans")


def cutter(items: tuple[tuple[str, str], ...], window: int, most_covered: float) -> Callable[[Column], Column]:
    """A function from a text to whether it is dropped and what is left of it."""

    @F.arrow_udf("struct<drop:boolean,text:string>")
    def cut(texts: pa.Array) -> pa.Array:
        built, drop, out = automaton(items, window), [], []
        for piece in slices(texts):
            dirty = np.diff(built.scan(piece).field("starts").offsets.to_numpy()) > 0
            left = [cut_text(text, built, most_covered) if hit else text for text, hit in zip(piece.to_pylist(), dirty)]
            drop += [text is None for text in left]
            out += left
        return pa.StructArray.from_arrays([pa.array(drop, pa.bool_()), pa.array(out, pa.string())], ["drop", "text"])

    return cut.asNondeterministic()  # evaluated once, although both the filter and the result read it


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item, and a digest of those items."""
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest",
    )
