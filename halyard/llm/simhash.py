"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

A fingerprint has a bit set where more than half of the text's word shingles have it set in their 64-bit hash. Two
fingerprints are linked when they differ in at most ``max_bits`` bits. Among ``blocks`` bit blocks, such a pair
agrees fully in at least ``blocks - max_bits``; fingerprints are dealt out by each choice of that many blocks, and
the fingerprints that share one form a binary trie. The trie is joined with itself: pairs of nodes are walked down
together, differing bits add up, and a pair is dropped once it exceeds the budget. Nodes whose leaves are already
in one class need no further walk, so a dense group of near copies costs little more than its size.

Texts without words have fingerprint 0, linked like any other. Null texts count as empty, repeated rows are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.components import components
from halyard.llm.tables import stored
from halyard.llm.text import bounds_of, by_slice, raw_bytes, split_words

SHINGLE, MAX_BITS, SEED = 4, 4, 42
#: Fingerprints that share a choice of blocks, on average, before more blocks are taken.
GROUP = 2000
#: Node pairs with at most so many pairs of leaves are compared leaf by leaf.
LEAVES = 256
_LANES = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], np.uint64)


def bit_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of hashes, the bits that more than half of them have set."""
    result = np.zeros(len(counts), np.uint64)
    bounds = bounds_of(counts)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    steps = -(-counts[full] // 255)  # eight counters of eight bits hold up to 255 hashes
    within = np.arange(steps.sum()) - np.repeat(bounds_of(steps)[:-1], steps)
    starts = np.repeat(bounds[:-1][full], steps) + 255 * within
    groups = bounds_of(steps)[:-1]
    for byte in range(8):
        lanes = np.add.reduceat(_LANES[(hashes >> np.uint64(8 * byte)) & np.uint64(255)], starts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), groups, axis=0)
        bits = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little")[:, 0]
        result[full] |= bits.astype(np.uint64) << np.uint64(8 * byte)
    return result


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    """Fingerprint of each text, as signed 64-bit numbers."""
    words, counts = split_words(pc.ascii_lower(texts))
    data, bounds = raw_bytes(words)
    spaced = np.full(len(data) + len(words), 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(words)), np.diff(bounds))] = data
    joined = spaced.tobytes()
    starts = bounds[:-1] + np.arange(len(words))
    ends = bounds[1:] + np.arange(len(words))
    sizes = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    first = np.repeat(bounds_of(counts)[:-1], sizes) + np.arange(sizes.sum()) - np.repeat(bounds_of(sizes)[:-1], sizes)
    last = first + np.repeat(np.minimum(counts, shingle), sizes) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())]
    return pa.array(bit_majority(np.array(hashes, np.uint64), sizes).view(np.int64))


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return by_slice(texts, lambda part: fingerprints(part, shingle), pa.int64())

    return fingerprint(text)


def roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Class labels after joining a[i] with b[i]; each label is the smallest position of its class."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_ = low != high
        if not open_.any():
            return parent
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(parent, high, low)
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


class Trie:
    """Binary tries of sorted groups of fingerprints; a node is a range of positions and a depth."""

    def __init__(self, values: np.ndarray, max_bits: int):
        self.values, self.max_bits = values, max_bits
        self.parent = np.arange(len(values))

    def join(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Class label of each position after linking within the groups [first, stop)."""
        for budget in sorted({min(1, self.max_bits), self.max_bits}):
            self.walk(first, stop, budget)
        return self.parent

    def walk(self, first: np.ndarray, stop: np.ndarray, budget: int) -> None:
        stack = [(first, stop, first, stop, np.zeros(len(first), np.int64), 63)]
        while stack:
            a0, a1, b0, b1, used, bit = stack.pop()
            if len(a0) > 200_000:
                half = len(a0) // 2
                stack += [(a0[:half], a1[:half], b0[:half], b1[:half], used[:half], bit),
                          (a0[half:], a1[half:], b0[half:], b1[half:], used[half:], bit)]
                continue
            change = np.concatenate(([0], np.cumsum(self.parent[1:] != self.parent[:-1])))
            joined = (change[a0] == change[a1 - 1]) & (change[b0] == change[b1 - 1]) & (self.parent[a0] == self.parent[b0])
            small = ((a1 - a0) * (b1 - b0) <= LEAVES) & ~joined
            if small.any():
                self.compare(a0[small], a1[small], b0[small], b1[small], budget)
            rest = ~joined & ~small
            if bit < 0 or not rest.any():
                continue
            a0, a1, b0, b1, used = a0[rest], a1[rest], b0[rest], b1[rest], used[rest]
            am, bm = self.middle(a0, a1, bit), self.middle(b0, b1, bit)
            itself = (a0 == b0) & (a1 == b1)
            parts = [(a0, am, b0, bm, used, None), (am, a1, bm, b1, used, None), (a0, am, bm, b1, used + 1, None),
                     (am, a1, b0, bm, used + 1, ~itself)]
            keep = [(x[1] > x[0]) & (x[3] > x[2]) & (x[4] <= budget) & (True if x[5] is None else x[5]) for x in parts]
            stack.append(tuple(np.concatenate([x[i][k] for x, k in zip(parts, keep)]) for i in range(5)) + (bit - 1,))

    def middle(self, start: np.ndarray, stop: np.ndarray, bit: int) -> np.ndarray:
        """First position in each node whose bit is set, by bisection."""
        low, high = start.copy(), stop.copy()
        while (open_ := low < high).any():
            mid = (low + high) // 2
            one = ((self.values[np.minimum(mid, len(self.values) - 1)] >> np.uint64(bit)) & np.uint64(1)).astype(bool)
            high = np.where(open_ & one, mid, high)
            low = np.where(open_ & ~one, mid + 1, low)
        return low

    def compare(self, a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray, budget: int) -> None:
        """Link the leaves below pairs of small nodes."""
        width = b1 - b0
        sizes = (a1 - a0) * width
        within = np.arange(sizes.sum()) - np.repeat(bounds_of(sizes)[:-1], sizes)
        width = np.repeat(width, sizes)
        a, b = np.repeat(a0, sizes) + within // width, np.repeat(b0, sizes) + within % width
        near = np.bitwise_count(self.values[a] ^ self.values[b]) <= budget
        self.parent = roots(self.parent, a[near], b[near])


def group_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Star links (a, b) of each group of rows (key, fingerprint), which come sorted by key."""

    def links(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        value = value.view(np.uint64)
        order = np.lexsort((value, key))
        key, value = key[order], value[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        label = Trie(value, max_bits).join(first, np.concatenate((first[1:], [len(key)])))
        tied = label != np.arange(len(label))
        pairs = np.unique(np.stack([value[tied], value[label[tied]]], axis=1), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        key, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(key):
            continue
        cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if held and (cut or held[-1][0][-1] != key[0]):
            done = held + [(key[:cut], value[:cut])]
            yield links(*(np.concatenate(x) for x in zip(*done)))
            held = []
        elif cut:
            yield links(key[:cut], value[:cut])
        held.append((key[cut:], value[cut:]))
    if held:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart, directly or through others."""
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    count, blocks = distinct.count(), max_bits + 1
    while blocks < 2 * max_bits and count > GROUP << (64 * (blocks - max_bits) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)]))
    dealt = distinct.select(keys.alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(lambda batches: group_links(batches, max_bits), "a bigint, b bigint")


def classified(docs: DataFrame, doc: str, text: str, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_key, fingerprint) for each row, and (fingerprint, least, root) for each distinct fingerprint.

    ``least`` holds the smallest doc_id of the fingerprint's rows, nulls last, and that row's text_key; ``root`` is the
    smallest fingerprint of its class.
    """
    prints = docs.select(F.col(doc).alias("doc_id"), F.xxhash64(text).alias("text_key"), simhash(F.col(text), shingle).alias("fingerprint"))
    prints = stored(prints, "prints")
    classes = components(near_links(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", "text_key")).alias("least"))
    rooted = least.join(classes, least["fingerprint"] == classes["node"], "left")
    return prints, stored(rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "classes")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row; component_id is the smallest doc_id reachable over links."""
    prints, classes = classified(docs, doc, text, shingle, max_bits)
    named = classes.join(classes.groupBy("root").agg(F.min("least")["doc_id"].alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each class of near duplicates, the one with the smallest doc_id, with all columns unchanged.

    Texts are joined by a hash of their doc_id and text together, so the copies of one text spread over all tasks.
    """
    _, classes = classified(docs, doc, text, shingle, max_bits)
    chosen = classes.groupBy("root").agg(F.min("least").alias("first")).select(F.xxhash64("first.doc_id", "first.text_key").alias("mark"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    marked = docs.select(row, F.xxhash64(F.col(doc), F.xxhash64(text)).alias("mark"))
    kept = marked.join(chosen, "mark").dropDuplicates(["mark"])  # repeated rows
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
