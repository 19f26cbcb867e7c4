"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash is the smallest within a radius.
Chunk borders therefore depend on the bytes around them alone, so text inserted before a passage shifts its chunks
but doesn't change them. A border needs all of these bytes in its own text, so equal texts always have equal chunks. Chunks are compared by digest: a chunk that also stands in a document with a smaller id is
a repeat. Runs of repeated chunks are cut if they are long enough; shorter ones are chance and stay.

Repeats within one document stay. Null texts stay null, and rows with a null id keep their text and repeat nothing.
Rows that share an id count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.tables import stored
from halyard.llm.text import bounds_of, by_slice, mix, raw_bytes, slices

RADIUS, LEAST_RUN = 16, 100
#: Bytes that one gear hash covers.
HASHED = 16
_GEAR = (mix(np.arange(1, 257)) >> np.uint64(48)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each byte: the sum of the last 16 bytes' random numbers, doubled at every step."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint16(step))
    return hashes


def chunk_ends(data: np.ndarray, bounds: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Ends of all chunks; a text's end is always one."""
    if not len(data):
        return np.zeros(0, np.int64)
    hashes = gear_hashes(data).astype(np.uint32) << np.uint32(1)
    least = hashes.copy()
    span = 1
    while span < radius:  # smallest of the last `radius` hashes
        step = min(span, radius - span)
        least[step:] = np.minimum(least[step:], least[:-step].copy())
        span += step
    border = np.zeros(len(data), bool)
    inner = slice(radius, len(data) - radius)
    # smaller than all before it within the radius, and at most as large as those after it
    border[inner] = (hashes[inner] < least[radius - 1 : len(data) - radius - 1]) & (hashes[inner] <= least[2 * radius :])
    found = np.flatnonzero(border)
    owner = np.searchsorted(bounds, found, side="right") - 1
    # all bytes behind the compared hashes must lie in the same text
    own = (found - bounds[owner] >= radius + HASHED - 1) & (bounds[owner + 1] - found > radius)
    return np.union1d(found[own], bounds[1:][np.diff(bounds) > 0] - 1) + 1


def text_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, owners and digests of the chunks of all texts."""
    data, bounds = raw_bytes(texts)
    ends = chunk_ends(data, bounds)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    joined, digest = data.tobytes(), xxhash.xxh3_64_intdigest
    digests = np.fromiter((digest(joined[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends))
    return starts, ends, owner, digests.view(np.int64)


def digests_of(text: Column) -> Column:
    """Array of a text's chunk digests, in order."""

    def lists(texts: pa.Array) -> pa.Array:
        _, _, owner, digests = text_chunks(texts)
        ends = bounds_of(np.bincount(owner, minlength=len(texts)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(digests))

    @F.arrow_udf("array<bigint>")
    def chunks(texts: pa.Array) -> pa.Array:
        return by_slice(texts, lists, pa.list_(pa.int64()))

    return chunks(text)


def cut_repeats(texts: pa.Array, repeated: pa.Array, least_run: int) -> pa.Array:
    """The texts without long runs of the given chunks; borders move inwards to whole characters."""
    out = []
    for part, at in zip(parts := list(slices(texts)), bounds_of(np.array([len(p) for p in parts], np.int64))):
        starts, ends, owner, digests = text_chunks(part)
        own = repeated.slice(int(at), len(part))
        sizes = pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False)
        marks = set(zip(np.repeat(np.arange(len(part)), sizes).tolist(), own.flatten().to_pylist()))
        hit = np.array([key in marks for key in zip(owner.tolist(), digests.tolist())], bool)
        data, bounds = raw_bytes(part)
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        last = np.concatenate((first[1:], [len(hit)])).astype(np.int64) - 1
        change = np.zeros(len(data) + 1, np.int64)
        for a, b in zip(starts[first][hit[first]], ends[last][hit[first]]):
            while a < b and data[a] & 0xC0 == 0x80:
                a += 1
            while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
                b -= 1
            if b - a >= least_run:
                change[a] += 1
                change[b] -= 1
        stays = np.cumsum(change[:-1]) == 0
        kept = np.concatenate(([0], np.cumsum(stays)))[bounds].astype(np.int32)
        out.append(pa.Array.from_buffers(pa.string(), len(part), [None, pa.py_buffer(kept), pa.py_buffer(data[stays])]))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def without_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text", least_run: int = LEAST_RUN) -> DataFrame:
    """The documents without passages that a document with a smaller id has, all other columns unchanged."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        return cut_repeats(texts, repeated, least_run)

    known = docs.where(F.col(doc).isNotNull()).select(F.col(doc).alias("doc_id"), digests_of(F.col(text)).alias("digests"))
    chunks = stored(known, "chunks").select("doc_id", F.explode("digests").alias("digest"))
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = chunks.join(shared, "digest").where("doc_id > first")
    repeats = repeats.groupBy("doc_id").agg(F.collect_set("digest").alias("repeated"))  # bounded by a document's chunks
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(doc).alias("doc_id"))
    joined = rows.join(repeats, "doc_id", "left")
    own = F.col("row")[text]
    new_text = F.when(F.col("repeated").isNull() | own.isNull(), own).otherwise(
        cut.asNondeterministic()(F.coalesce(own, F.lit("")), F.coalesce("repeated", F.array().cast("array<bigint>")))
    )
    result = joined.select("row", new_text.alias("left"))
    return result.select(*[F.col("left").alias(c) if c == text else F.col("row")[c].alias(c) for c in names])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without repeated passages, and how many characters that took away."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.char_length("text").alias("n_chars"))
    left = without_repeats(docs)
    return left.select("doc_id", "text", (F.col("n_chars") - F.char_length("text")).alias("chars_removed"))
