"""Corpus-wide lookups for blocks of documents.

Some operators need a corpus statistic for nearly every word or byte of every text. One row for each would be far
more than the texts themselves. Here documents are gathered into blocks of bounded size; a block asks once for each
distinct 64-bit key, the keys travel as sorted packed arrays, and the answers return in the same order. A key
that stands in every block costs one entry a block, so frequent keys burden no task.

Every block sends one packed row to each range of keys, and there are four to eight ranges for each block, so that a range's
rows take little memory. For inputs of many
terabytes, raise ``BLOCK_BYTES`` with the memory of the executors to keep the number of these rows low.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from halyard.llm.tables import stored_by
from halyard.llm.text import slices

BLOCK_BYTES = 8 << 20
#: Ranges of keys for each block, at least.
RANGES = 4
#: Type and length of a packed array.
HEADER = struct.Struct("<8sq")

Arrays = list[np.ndarray]


def pack(arrays: Arrays) -> bytes:
    """Arrays as compressed bytes; the bytes of numbers are regrouped by significance, which compresses well.

    Most packed arrays are short, so each has a plain header of a few bytes.
    """
    parts = []
    for array in arrays:
        planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), array.itemsize).T
        parts += [HEADER.pack(array.dtype.str.encode(), len(array)), planes.tobytes()]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(data: bytes) -> Arrays:
    """The arrays of ``pack``."""
    data, arrays, at = zstandard.ZstdDecompressor().decompress(data), [], 0
    while at < len(data):
        name, length = HEADER.unpack_from(data, at)
        kind = np.dtype(name.rstrip(b"\0").decode())
        planes = np.frombuffer(data, np.uint8, length * kind.itemsize, at + HEADER.size).reshape(kind.itemsize, length)
        arrays.append(np.array(planes.T, order="C").view(kind).ravel())
        at += HEADER.size + planes.size
    return arrays


def blocks(docs: DataFrame, encode: Callable[[pa.RecordBatch], Arrays]) -> DataFrame:
    """(block, data): what ``encode`` keeps of each run of documents; docs has the text as its last column.

    The blocks are written once and bucketed by name, so that answers are brought to them without moving them again.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.columns[-1], BLOCK_BYTES):
                rows = pa.RecordBatch.from_arrays([*(c.slice(at, len(part)) for c in batch.columns[:-1]), part], batch.schema.names)
                at += len(part)
                block = int.from_bytes(os.urandom(8), "little") >> 1  # a lasting name, as the table is written once
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack(encode(rows))], pa.binary())], ["block", "data"])

    return stored_by(docs.mapInArrow(gather, "block bigint, data binary"), "block")


def answered(table: DataFrame, ask: Callable[..., Arrays], settle: Callable[..., np.ndarray], *earlier: DataFrame) -> DataFrame:
    """(block, answers): one answer for each row that a block asks for, found among the rows of all blocks.

    ``ask`` gets a block's data and its answers to earlier questions and returns rows as arrays, the first of which holds
    sorted 64-bit keys. ``settle`` gets all rows of a range of keys, in any order, and returns their answers.
    """
    bits = int(np.ceil(np.log2(max(1, RANGES * table.count()))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *data in zip(*batch.columns):
                keys, *values = ask(*(unpack(x.as_py()) for x in data))
                edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1)) if bits else [0, len(keys)]
                packed = [pack([np.diff(keys[a:b], prepend=np.uint64(0)), *(v[a:b] for v in values)]) for a, b in zip(edges[:-1], edges[1:])]
                names = pa.array([block.as_py()] * len(packed), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int64()), names, pa.array(packed, pa.binary())], ["part", "block", "asked"])

    def tell(rows: pa.Table) -> pa.Table:
        parts = [unpack(x.as_py()) for x in rows.column("asked")]
        keys = np.concatenate([np.cumsum(k, dtype=np.uint64) for k, *_ in parts])
        answers = settle(keys, *(np.concatenate(v) for v in list(zip(*parts))[1:]))
        edges = np.cumsum([0] + [len(k) for k, *_ in parts])
        told = pa.array([pack([answers[a:b]]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())
        return pa.table([rows.column("part"), rows.column("block"), told], ["part", "block", "told"])

    def gather(rows: pa.Table) -> pa.Table:
        parts = [unpack(x.as_py())[0] for x in rows.sort_by("part").column("told")]
        return pa.table([rows.column("block").slice(0, 1), pa.array([pack([np.concatenate(parts)])], pa.binary())], ["block", "answers"])

    asked = with_answers(table, *earlier).mapInArrow(deal, "part bigint, block bigint, asked binary")
    told = asked.groupBy("part").applyInArrow(tell, "part bigint, block bigint, told binary")
    return stored_by(told.groupBy("block").applyInArrow(gather, "block bigint, answers binary"), "block")


def with_answers(table: DataFrame, *answers: DataFrame) -> DataFrame:
    """The blocks with a further column for each table of answers."""
    for i, own in enumerate(answers):
        table = table.join(own.withColumnRenamed("answers", f"answers_{i}").hint("merge"), "block")
    return table
