"""Short codes for vectors: product quantisation with Orchard's search for the nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook. A round assigns every part to its nearest entry
and then moves each entry to the mean of its parts. The search keeps, for every entry, all others sorted by distance. It
starts at one entry, walks that entry's list, jumps to the list of each better entry it meets, skips entries it has
visited, and stops beyond twice the current distance, where nothing can be nearer.

All arithmetic is on whole numbers, so results don't depend on the partitioning. Vectors that are null, or that hold null
or non-finite components, are left out. Equal vectors get equal codes; rows with one id and different vectors are
ordered by vector when the first entries are chosen. With fewer vectors than entries the codebooks are shorter; without
any vector they are empty, and so is the result. Vectors of unequal length, or with components too large for exact sums
of squares, raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.tables import looked_up, stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Largest whole component: four times the squared distance of parts with up to 128 components stays below 2**63.
LARGEST = 1 << 25
#: Parts that are searched together.
SEARCHED = 1 << 17


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    lost = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~lost


def matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """The vectors as rows of whole numbers, each component times ``scale`` and rounded down."""
    if not len(vectors):
        return np.zeros((0, 0))
    sizes = np.diff(vectors.offsets.to_numpy())
    if (sizes != sizes[0]).any():
        raise ValueError("the vectors differ in length")
    return np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(len(vectors), -1)


def parted(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Whole components of the vectors by row, part and place within the part."""
    whole = matrix(vectors, scale)
    if whole.size and np.abs(whole).max() > LARGEST:
        raise ValueError(f"components times {scale} exceed {LARGEST}")
    if whole.shape[1] % parts:
        raise ValueError(f"vectors of {whole.shape[1]} components have no {parts} equal parts")
    return whole.astype(np.int64).reshape(len(whole), parts, -1)


def nearest(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest of several, and its squared distance."""
    parts, entries, width = books.shape
    between = ((books[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    lists = np.argsort(between, axis=2, kind="stable").reshape(-1, entries)
    gaps = np.take_along_axis(between.reshape(-1, entries), lists, axis=1)
    points, first = x.reshape(-1, width), np.tile(entries * np.arange(parts), len(x))
    flat = books.reshape(-1, width)
    best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    error = ((points - flat[first]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), entries), bool)
    visited[:, 0] = True
    left = np.arange(len(points))
    while len(left):
        row = first[left] + best[left]
        left = left[gaps[row, place[left]] <= 4 * error[left]]
        entry = lists[first[left] + best[left], place[left]]
        place[left] += 1
        new = ~visited[left, entry]
        seen, entry = left[new], entry[new]
        visited[seen, entry] = True
        distance = ((points[seen] - flat[first[seen] + entry]) ** 2).sum(axis=1)
        better = (distance < error[seen]) | ((distance == error[seen]) & (entry < best[seen]))
        moved = seen[better]
        best[moved], error[moved], place[moved] = entry[better], distance[better], 0
        left = left[place[left] < entries]
    return best.reshape(len(x), parts), error.reshape(len(x), parts)


@dataclass
class Codebooks:
    """Entries by part, index and place within the part, and the factor that makes components whole."""

    entries: np.ndarray
    scale: int

    def encode(self, vectors: DataFrame, vector: str) -> DataFrame:
        """All columns of the rows with a complete vector, and ``code`` (two hex digits a part) and ``error``."""
        books, scale = self.entries, self.scale

        @F.arrow_udf("code string, error bigint")
        def coded(batch: pa.Array) -> pa.Array:
            codes, errors = [], [np.zeros(0, np.int64)]
            for start in range(0, len(batch), step := max(1, SEARCHED // len(books))):
                index, error = nearest(parted(batch.slice(start, step), len(books), scale), books)
                codes += [row.tobytes().hex() for row in index.astype(np.uint8)]
                errors.append(error.sum(axis=1))
            return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors))], ["code", "error"])

        found = vectors.where(complete(F.col(vector))).withColumn("coded", coded(F.col(vector)))
        return found.select(*vectors.columns, "coded.code", "coded.error")

    def digest(self) -> str:
        """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def part_sums(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Count of parts and sum of their components for each entry, one small table for each task."""
    parts, entries, width = books.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, step := max(1, SEARCHED // parts)):
            x = parted(batch.column(0).slice(start, step), parts, scale)
            index, _ = nearest(x, books)
            ones = np.concatenate([x, np.ones((*x.shape[:2], 1), np.int64)], axis=2)
            for part in range(parts):
                own = (index[:, part, None] == np.arange(entries)).astype(float)
                totals[part] += (own.T @ ones[:, part]).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["slot", "total"])


def train(
    vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> Codebooks:
    """Codebooks after ``rounds`` rounds over all complete vectors, starting from those with the smallest keys.

    The table is read once for each round. Each task sends one sum for each entry's component, whatever the rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(complete(F.col("vector")))
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    books = parted(first.column(0).combine_chunks(), parts, scale).swapaxes(0, 1).copy()
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(lambda batches, b=books: part_sums(batches, b, scale), "slot bigint, total bigint")
        totals = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), object)
        for slot, total in sums.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(20,0)"))).collect():
            totals[slot] = int(total)
        totals = totals.reshape(*books.shape[:2], -1)
        counts = totals[:, :, -1:]
        books = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books).astype(np.int64)
    return Codebooks(books, scale)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every complete embedding, the error of its whole label, and a digest of the codebooks."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = train(table, "vec_id", "embedding")
    group = F.concat(F.isnull("label").cast("string"), F.coalesce(F.col("label").cast("string"), F.lit("")))
    coded = stored(books.encode(table, "embedding").select("vec_id", "code", "error", group.alias("group")), "codes")
    labels = coded.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
    found = looked_up(coded, stored(labels, "labels"), "group")
    return found.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
