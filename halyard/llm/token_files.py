"""Token counts of documents in flat token files.

Such files hold nothing but token ids of a fixed width, each document followed by a separator id; there is no index.
Files are cut into blocks that are read and searched on their own. A document may start blocks before the one in
which it ends, so a prefix scan over the blocks' last separators gives each block the place where its first document
begins. Only one row per block takes part in that scan.

Two separators in a row enclose an empty document. Tokens after the last separator of a file form a last document.
Empty files have no documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4 << 20


def read_range(path: str, start: int, length: int) -> bytes:
    """Bytes of a file in any store that Arrow reaches."""
    store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path).replace("s3a://", "s3://"))
    with store.open_input_file(name) as file:
        return file.read_at(length, start)


def separators(batches: Iterator[pa.RecordBatch], separator: int, kind: str, block: int) -> Iterator[pa.RecordBatch]:
    """Places of the separators in each block (path, size, first), counted from the start of the file."""
    width = np.dtype(kind).itemsize
    for batch in batches:
        for row in batch.to_pylist():
            count = min(block, row["size"] - row["first"])
            tokens = np.frombuffer(read_range(row["path"], row["first"] * width, count * width), kind)
            ends = np.flatnonzero(tokens == separator) + row["first"]
            if row["first"] + count == row["size"] and tokens[-1] != separator:
                ends = np.append(ends, row["size"])
            columns = [pa.array([row["path"]]), pa.array([row["first"]]), pa.array([ends], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "first", "ends"])


def token_counts(spark: SparkSession, path: str, separator: int, kind: str = "<u2", block: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, n_tokens) for each document of all token files in a folder.

    ``document`` counts from 0 in each file, ``start`` is the place of its first token; ``kind`` is the width of an id.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).select("path", "length")
    sized = files.select("path", F.floor(F.col("length") / width).alias("size")).where("size > 0")
    blocks = sized.withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(block).cast("bigint"))))
    found = blocks.repartition("path", "first").mapInArrow(
        lambda batches: separators(batches, separator, kind, block), "path string, first bigint, ends array<bigint>"
    )
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.select(
        "path", "ends", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
    )
    starts = F.transform(F.concat(F.array("last"), "ends"), lambda end: end + 1)
    each = placed.select("path", "documents", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))))
    return each.select("path", (F.col("documents") + F.col("pos")).alias("document"), "col.start", (F.col("col.end") - F.col("col.start")).alias("n_tokens"))
