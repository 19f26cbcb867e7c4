"""Groups of texts whose word shingles overlap: a Jaccard join over parity sketches.

A text's set holds its distinct shingles of ``size`` consecutive words, or its whole word sequence if that is shorter. Two
texts are linked when the shingles they share make up at least ``percent`` of those that either has. Then at most D
shingles belong to only one of them, where D follows from the smaller set's size.

Sets are compared within bands of similar size. Each shingle flips one bit of a sketch with D + 1 words of 64 bits, so two
sketches differ in no more bits than the sets do in shingles, and a linked pair agrees in at least one whole word. Texts
are joined on those words. A word with few bits set says little; it is joined with the next word of the ring, in which a
linked pair differs by one bit at most for one of its common words. Candidates whose brief sketches, of one length for all,
differ in too many bits are dropped; the rest are verified on the sets themselves.

Equal sets count once. Each remaining one is first compared with the smallest member of the word group it shares most words
with. Where a sketch word still spans several linked groups, their members are compared too: pair by pair in small word
groups; in large ones by sketch, block against block, so that no list of all pairs arises. No link between groups is lost.

Texts without words, and null texts, have no shingles and are linked with nothing. Repeated rows are linked if they have
words. A null id is never a group's smallest. Empty tables give an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.components import components
from halyard.llm.tables import looked_up, stored
from halyard.llm.text import bounds_of, by_slice, mix, raw_bytes, word_bounds, word_hashes

SIZE, PERCENT = 3, 90
#: Sketch words with fewer bits are joined together with the next one.
FEW_BITS = 3
#: Words of the brief sketch that every set has.
BRIEF = 8
#: Word groups with more members are compared in blocks.
SMALL = 8
#: Shingles in a block, about.
BLOCK = 2_000_000
#: Bits of a sketch in a block for each shingle that two linked sets may differ in.
SPREAD = 16


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and how many each text has."""
    data, bounds = raw_bytes(pc.ascii_lower(texts))
    starts, ends = word_bounds(data, bounds)
    words = word_hashes(data, starts, ends)
    counts = np.diff(np.searchsorted(starts, bounds))
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), shingles)
    first = np.arange(len(text)) + np.repeat(bounds_of(counts)[:-1] - bounds_of(shingles)[:-1], shingles)
    length = np.minimum(counts, size)[text]
    hashes = mix(length)
    for at in range(size):
        inside = np.flatnonzero(length > at)
        hashes[inside] = mix(hashes[inside] * np.uint64(3) + words[first[inside] + at])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(texts))


def bands(largest: int, percent: int) -> np.ndarray:
    """Smallest size of each band; a linked pair lies in one band, or its larger set in the band above."""
    least, result = -(-percent // (100 - percent)), []
    while not result or result[-1] <= largest:
        result.append(least)
        least = max(least + 1, -(-least * max(125 * percent, 10000) // (100 * percent)))
    return np.array(result, np.int64)


def sketch_keys(hashes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each set's sketches, and how many each set has."""
    low = bands(int(counts.max(initial=0)), percent)
    own = np.searchsorted(low, counts, side="right") - 1
    above = (own > 0) & (counts * percent <= 100 * (low[own] - 1))  # a partner may lie in the band below
    sets = np.concatenate((np.flatnonzero(own >= 0), np.flatnonzero(above)))
    band = np.concatenate((own[own >= 0], own[above] - 1))
    widths = (np.append(low, 2 * low[-1])[band + 1] - 1) * (100 - percent) // percent + 1
    offset, taken = bounds_of(widths), counts[sets]
    sketch = np.repeat(np.arange(len(sets)), taken)
    chosen = np.arange(len(sketch)) + np.repeat(bounds_of(counts)[sets] - bounds_of(taken)[:-1], taken)
    value = hashes[chosen]
    words = np.zeros(offset[-1], np.uint64)
    place = offset[sketch] + ((value >> np.uint64(8)) % widths[sketch].astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(words, place, np.uint64(1) << (value & np.uint64(63)))

    sketch = np.repeat(np.arange(len(sets)), widths)
    within = np.arange(len(words)) - offset[sketch]
    keys = mix(words ^ mix((band[sketch] << 32) + within))
    few = np.flatnonzero(np.bitwise_count(words) < FEW_BITS)
    following = words[offset[sketch[few]] + (within[few] + 1) % widths[sketch[few]]]
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    at, bit = np.nonzero(following[:, None] & bits)
    extended = np.concatenate((mix(keys[few] + mix(following)), mix(keys[few[at]] + mix(following[at] ^ bits[bit]))))
    strong = np.ones(len(words), bool)
    strong[few] = False
    keys = np.concatenate((keys[strong], extended))
    owner = sets[np.concatenate((sketch[strong], sketch[few], sketch[few[at]]))]
    order = np.argsort(owner, kind="stable")
    return keys[order], np.bincount(owner, minlength=len(counts))


def parity_sketches(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Sketch of ``width`` words for each set; every member flips one bit."""
    words = np.zeros((len(counts), width), np.uint64)
    place = ((hashes >> np.uint64(8)) % np.uint64(width)).astype(np.int64)
    np.bitwise_xor.at(words, (np.repeat(np.arange(len(counts)), counts), place), np.uint64(1) << (hashes & np.uint64(63)))
    return words


def sketched(text: Column, size: int, percent: int) -> Column:
    """(n, node, brief, keys): size and hash of each text's set, its brief sketch and its join keys."""
    kind = pa.struct([("n", pa.int64()), ("node", pa.int64()), ("brief", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])

    def sketch(part: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(part, size)
        total = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)))[bounds_of(counts)]
        keys, n_keys = sketch_keys(hashes, counts, percent)
        listed = pa.ListArray.from_arrays(pa.array(bounds_of(n_keys).astype(np.int32)), pa.array(keys.view(np.int64)))
        node = mix(np.diff(total) + counts.astype(np.uint64)).view(np.int64)
        words = parity_sketches(hashes, counts, BRIEF).ravel().view(np.int64)
        brief = pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, BRIEF, np.int32)), pa.array(words))
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(node), brief, listed], ["n", "node", "brief", "keys"])

    @F.arrow_udf("n bigint, node bigint, brief array<bigint>, keys array<bigint>")
    def sketches(texts: pa.Array) -> pa.Array:
        return by_slice(texts, sketch, kind)

    return sketches(text)


def packed(text: Column, size: int) -> Column:
    """The shingle hashes of a text's set, eight bytes each."""

    def pack(part: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(part, size)
        ends = pa.py_buffer((8 * bounds_of(counts)).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(part), [None, ends, pa.py_buffer(hashes)])

    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        return by_slice(texts, pack, pa.binary())

    return sets(text)


def linked(a: Column, b: Column, percent: int) -> Column:
    """Whether two packed sets share at least ``percent`` of their shingles."""

    @F.arrow_udf("boolean")
    def enough(a: pa.Array, b: pa.Array) -> pa.Array:
        result = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            shared = len(x) + len(y) - len(np.union1d(x, y))
            result.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(result, pa.bool_())

    return enough(a, b)


def close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that sizes and brief sketches allow to be linked."""
    known = sets.select("node", "n", "brief")
    both = pairs.join(known.toDF("a", "na", "xa"), "a").join(known.toDF("b", "nb", "xb"), "b")
    bits = F.aggregate(F.zip_with("xa", "xb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    least = F.least("na", "nb")
    fits = (100 * least >= percent * F.greatest("na", "nb")) & (bits * percent <= (100 - percent) * least)
    return stored(both.where(fits).select("a", "b"), "pairs")


def packed_sets(nodes: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """(node, shingles) for each of the nodes. One text of each is read again."""
    chosen = stored(sets.select("node", "text_key").join(stored(nodes, "nodes"), "node"), "chosen")
    found = texts.join(chosen, "text_key").groupBy("node").agg(F.first("text").alias("text"))
    return stored(found.select("node", packed(F.col("text"), size).alias("shingles")), "sets")


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are linked."""
    pairs = close(pairs, sets, percent)
    held = packed_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), sets, texts, size)
    both = pairs.join(held.toDF("a", "x"), "a").join(held.toDF("b", "y"), "b")
    return stored(both.where(linked(F.col("x"), F.col("y"), percent)).select("a", "b"), "links")


def block_links(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect the linked sets of one block, or of two blocks, across the groups known so far."""
    node, root, own = (group.column(c).to_numpy() for c in ("node", "root", "own"))
    held = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles").combine_chunks()]
    sizes = np.array([len(s) for s in held])
    most = sizes * (100 - percent) // percent
    sketches = parity_sketches(np.concatenate(held), sizes, int(most.max()) * SPREAD // 64 + 1)
    label = np.unique(root, return_inverse=True)[1]
    apart = len(np.unique(own)) > 1
    links = []
    for i in range(len(held) - 1):
        rest = np.flatnonzero((label[i + 1 :] != label[i]) & ((own[i + 1 :] != own[i]) | (not apart))) + i + 1
        bits = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        for j in rest[bits <= np.minimum(most[rest], most[i])]:
            if label[i] != label[j]:
                shared = sizes[i] + sizes[j] - len(np.union1d(held[i], held[j]))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    label[label == label[j]] = label[i]
                    links.append((node[i], node[j]))
    return pa.table(np.array(links, np.int64).reshape(-1, 2).T.tolist(), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def dense_links(members: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the members (key, node, root) of large word groups, compared in blocks of bounded size."""
    hubs = stored(members.groupBy("key").agg(F.min("node").alias("hub")), "hubs")
    clusters = components(members.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    nodes = members.select("node", "root").distinct().join(clusters.toDF("node", "cluster"), "node")
    nodes = stored(nodes.join(sets.select("node", "n"), "node"), "nodes")
    blocks = nodes.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    held = packed_sets(nodes.select("node"), sets, texts, size)
    dealt = nodes.join(stored(blocks, "blocks"), "cluster").withColumn("own", F.pmod(F.hash("node"), "blocks")).join(held, "node")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "own"), F.greatest(i, "own"))))
    rows = dealt.select("cluster", met.alias("met"), "node", "root", "own", "shingles")
    found = rows.groupBy("cluster", "met").applyInArrow(lambda group: block_links(group, percent), "a bigint, b bigint")
    return stored(found, "links")


def set_links(sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked nodes, directly or through others. ``sets`` has one row for each node."""
    keyed = sets.select(F.explode("keys").alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("key", "hub")
    members = stored(keyed.join(shared.hint("merge"), "key"), "members")

    common = members.where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("words"))
    nearest = common.groupBy("node").agg(F.max_by("hub", F.struct("words", "hub")).alias("hub"))
    first = verified(nearest.select(F.col("node").alias("a"), F.col("hub").alias("b")), sets, texts, size, percent)

    grouped = stored(members.join(components(first), "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), "grouped")
    state = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("held"))
    open_ = stored(grouped.join(stored(state.where("low < high").select("key", "held"), "open"), "key"), "open")
    few = open_.where(F.col("held") <= SMALL)
    other = few.select("key", F.col("node").alias("b"), F.col("root").alias("rb"))
    pairs = few.join(other, "key").where("node < b and root <> rb").select(F.col("node").alias("a"), "b").distinct()
    second = verified(pairs, sets, texts, size, percent)
    return first.union(second).union(dense_links(open_.where(F.col("held") > SMALL), sets, texts, size, percent))


def linked_groups(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row; component_id is the smallest doc_id reachable over links."""
    if not 50 <= percent < 100:
        raise ValueError("percent must be from 50 to 99")
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    rows = docs.select(F.col(doc).alias("doc_id"), F.xxhash64(text).alias("text_key"), sketched(F.col(text), size, percent).alias("set"))
    rows = stored(rows.select("doc_id", "text_key", "set.*"), "sketches")
    full = rows.where("n > 0")
    sets = full.groupBy("node").agg(*[F.first(c).alias(c) for c in ("text_key", "n", "brief", "keys")])
    classes = components(set_links(stored(sets, "nodes"), texts, size, percent))
    least = full.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    rooted = stored(least.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node")), "classes")
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "rows", "component_id")
    found = looked_up(full.select("doc_id", "n", "node"), stored(named, "named"), "node")
    alone = rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n", "component_id").union(alone).withColumnRenamed("n", "n_shingles")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return linked_groups(spark.read.parquet(f"{folder}/documents.parquet"))
