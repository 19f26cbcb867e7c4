"""Packing of tokenised documents into training sequences of fixed length.

Only texts longer than a sequence are cut. All that the plan needs is how many pieces there are of each length, a
table of at most ``capacity`` rows. The longest pieces come first; what is missing to a full sequence is looked up
among single lengths, sums of two and sums of three that are still available, and the combination found is used
as often as its pieces last. Where no combination fits exactly, the largest piece that fits goes in and the search
starts again for the rest. The pieces are then numbered within their length and find their place in the plan,
so neither pieces nor sequences pass through one task.

Null and empty texts become a lone end token; repeated rows are packed each; no documents give no sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.tables import stored
from halyard.llm.text import slices
from halyard.llm.tokens import encoder, tokenizer_file

CAPACITY, END = 4096, 1
SLICE = 4 << 20
#: Pieces of one length that are numbered in one group, on average.
NUMBERED = 100_000


def token_pieces(docs: DataFrame, doc: str, text: str, path: str, capacity: int = CAPACITY, end: int = END, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each document's tokens and an end token, cut where too long."""
    kind = f"array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:array<int>>>"
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]

    @F.arrow_udf(kind)
    def cut(texts: pa.Array) -> pa.Array:
        columns: tuple[list, ...] = ([], [], [], [], [])
        ends = [0]
        for part in slices(texts, SLICE):
            ids, bounds = encoder(path).encode(part)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.empty(b - a + 1, "<u4")
                own[:-1], own[-1] = ids[a:b], end
                for piece, start in enumerate(range(0, len(own), capacity)):
                    chosen = own[start : start + capacity]
                    for column, value in zip(columns, (piece, start, len(chosen), zlib.crc32(chosen), chosen if keep_ids else None)):
                        column.append(value)
                ends.append(len(columns[0]))
        rows = pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    pieces = docs.select(F.col(doc).alias("doc_id"), F.explode(cut(F.col(text))).alias("p")).select("doc_id", "p.*")
    return pieces if keep_ids else pieces.drop("ids")


class Lengths:
    """How many pieces of each length are free, and in how many ways two free ones add up to each sum."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.free, self.pairs = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
        self.capacity = capacity
        for length, n in counts.items():
            self.change(length, n)

    def change(self, length: int, n: int) -> None:
        """Add pieces of a length, or take them away."""
        before, self.free[length] = self.free[length], self.free[length] + n
        after = self.free[length]
        if (before > 0) != (after > 0):
            others = np.flatnonzero(self.free[: self.capacity - length + 1])
            self.pairs[length + others[others != length]] += 1 if after else -1
        if (before > 1) != (after > 1) and 2 * length <= self.capacity:
            self.pairs[2 * length] += 1 if after > 1 else -1

    def two(self, total: int, left: np.ndarray) -> list[int]:
        """Two lengths with this sum, the larger as large as possible."""
        if total < 2 or not self.pairs[total]:
            return []
        upper = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (left[upper] > 0) & (left[total - upper] > (upper == total - upper))
        at = int(fits.argmax())
        return [int(upper[at]), int(total - upper[at])] if fits[at] else []

    def exact_fill(self, gap: int, left: np.ndarray) -> list[int]:
        """One, two or three lengths that add up to the gap, large ones first; ``left`` is what the sequence leaves free."""
        if left[gap]:
            return [gap]
        if pair := self.two(gap, left):
            return pair
        first = np.flatnonzero(left[: max(0, gap - 1)])[::-1]
        for length in first[self.pairs[gap - first] > 0].tolist():
            left[length] -= 1
            pair = self.two(gap - length, left)
            left[length] += 1
            if pair:
                return [length, *pair]
        return []


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first number, sequence, pieces a sequence, offset)."""
    lengths = Lengths(counts, capacity)
    free, used, sequence, runs = lengths.free, np.zeros(capacity + 1, np.int64), 0, []
    for longest in range(capacity, 0, -1):
        while free[longest]:
            left = free.copy()
            left[longest] -= 1
            chosen, gap = [longest], capacity - longest
            while gap:
                fitting = lengths.exact_fill(gap, left)
                if not fitting:
                    below = np.flatnonzero(left[: gap + 1])
                    if not len(below):
                        break
                    fitting = [int(below[-1])]
                for length in fitting:
                    left[length] -= 1
                    gap -= length
                chosen += fitting
            each = Counter(chosen)
            times = min(int(free[length]) // n for length, n in each.items())
            offset = 0
            for length, n in each.items():
                runs.append((length, int(used[length]), sequence, n, offset))
                used[length] += times * n
                lengths.change(length, -times * n)
                offset += n * length
            sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with sequence_id and their offset in that sequence; pieces come from ``token_pieces``.

    Token ids take no part in the numbering of pieces of one length; they are joined to the result by row.
    """
    names = pieces.columns
    whole = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    pieces = whole.drop("ids")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `capacity` rows
    plan = packing_plan(counts, capacity)
    parts = max(1, max(counts.values(), default=0) // NUMBERED)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    salted = pieces.withColumn("part", part)
    sizes = salted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = salted.withColumn("k", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")))
    numbered = numbered.join(sizes.select("length", "part", before.alias("before")), ["length", "part"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        size, k = length.to_numpy(), number.to_numpy()
        run = plan[np.searchsorted(plan[:, 0] << 44 | plan[:, 1], size << 44 | k, side="right") - 1]
        k = k - run[:, 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + k // run[:, 3]), pa.array(run[:, 4] + k % run[:, 3] * size)], ["sequence_id", "offset"])

    placed = numbered.withColumn("at", place.asNondeterministic()("length", F.col("k") - 1 + F.col("before")))
    placed = placed.select(*pieces.columns, "at.sequence_id", "at.offset")
    result = placed.join(whole.select("row", "ids"), "row") if "ids" in names else placed
    return result.select(*names, "sequence_id", "offset")


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from placed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # bounded by the length of a sequence
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most 4096 tokens, and on request their token ids."""
    return packed(token_pieces(docs, doc, text, tokenizer_file(tokenizer_dir), keep_ids=keep_ids))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
