"""Quality rules from compressibility.

Repetitive text compresses far better than prose and random text hardly at all. Each text is compressed as a
whole and in fixed chunks with zstandard; the share of bytes that remains must lie inside limits that depend on
the length, because short texts compress less. Word-level statistics are computed beside it.

The result is a struct column, so columns of the input never clash with it. Null and empty texts have no words and
fail the base rule; repeated rows get equal results; an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.text import bounds_of, by_slice, mix, raw_bytes, split_words, sums, word_codes

#: (shortest length in bytes, least and greatest share of bytes that may remain after compression).  The limits lie
#: just outside what labelled good texts reach: they fall with the length, as longer texts compress better.
DOCUMENT_BANDS = (
    (0, 0.50, 1.60), (128, 0.50, 1.10), (256, 0.50, 0.90), (362, 0.54, 0.80), (512, 0.51, 0.75), (724, 0.48, 0.72),
    (1024, 0.465, 0.70), (1448, 0.445, 0.70), (2048, 0.44, 0.70), (2896, 0.43, 0.70), (4096, 0.42, 0.70),
    (5793, 0.41, 0.70), (8192, 0.40, 0.70), (16384, 0.39, 0.70), (32768, 0.37, 0.70),
)
#: The same for one full chunk, and the share of chunks that may lie outside.
CHUNK_BYTES, CHUNK_BAND, CHUNKS_OUTSIDE = 2048, (0.40, 0.70), 0.5
SYMBOLS = "#*$%&|<>"
WINDOW = 5

RESULT = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("ratio", pa.float64()), ("chunks", pa.int64()), ("chunks_outside", pa.int64())]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_())]
)
RESULT_SQL = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "ratio:double,chunks:bigint,chunks_outside:bigint,base_failed:boolean,kept:boolean>"
)


def repeated_window_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of five words found twice or more in that text."""
    bounds = bounds_of(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(counts), np.int64)
    inside = owner[:n] == owner[WINDOW - 1 :]
    key = mix(owner[:n] + 1)
    for i in range(WINDOW):
        key = mix(key ^ (codes[i : i + n].astype(np.uint64) + np.uint64(1)))
    at = np.flatnonzero(inside)
    order = np.argsort(key[at], kind="stable")
    ranked = key[at][order]
    same = ranked[1:] == ranked[:-1]
    twice = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    edges = np.zeros(len(codes) + 1, np.int64)
    hits = at[order[twice]]
    edges[hits] += 1
    np.subtract.at(edges, hits + WINDOW, 1)
    return sums(np.cumsum(edges[:-1]) > 0, bounds)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    full = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy(zero_copy_only=False) > 0
    codes, distinct = word_codes(lines)
    keys = owner[full] * max(1, len(distinct)) + codes[full]
    first = np.bincount(np.unique(keys) // max(1, len(distinct)), minlength=len(texts))
    return np.bincount(owner[full], minlength=len(texts)) - first


def compression(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the share of bytes left after compression, its full chunks, and those outside the chunk band."""
    data, bounds = raw_bytes(texts)
    squeeze = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    ratio, chunks, outside = np.ones(len(texts)), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    low, high = CHUNK_BAND[0] * CHUNK_BYTES, CHUNK_BAND[1] * CHUNK_BYTES
    for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
        if stop > start:
            ratio[i] = len(squeeze(data[start:stop])) / (stop - start)
        for at in range(start, stop - CHUNK_BYTES + 1, CHUNK_BYTES):
            chunks[i] += 1
            outside[i] += not low <= len(squeeze(data[at : at + CHUNK_BYTES])) <= high
    return ratio, chunks, outside


def judge(texts: pa.Array) -> pa.Array:
    """Statistics and verdict of each text."""
    words, counts = split_words(texts)
    codes, _ = word_codes(words)
    data, bounds = raw_bytes(texts)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    chars = sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), bounds_of(counts))
    repeats = repeated_window_words(codes, counts)
    ratio, chunks, outside = compression(texts)
    failed = (counts < 10) | (100 * repeats > 20 * counts)
    floors, lows, highs = (np.array(x) for x in zip(*DOCUMENT_BANDS))
    band = np.searchsorted(floors, np.diff(bounds), side="right") - 1
    kept = ~failed & (ratio >= lows[band]) & (ratio <= highs[band]) & (outside <= CHUNKS_OUTSIDE * chunks)
    columns = (counts, chars, sums(symbol[data], bounds), duplicate_lines(texts), repeats, ratio, chunks, outside, failed, kept)
    return pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(columns, RESULT)], fields=list(RESULT))


def quality(text: Column) -> Column:
    """Struct of a text's statistics, whether the base rule fails and whether the text is kept."""

    @F.arrow_udf(RESULT_SQL)
    def rules(texts: pa.Array) -> pa.Array:
        return by_slice(texts, judge, RESULT)

    return rules(text)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns unchanged."""
    return docs.where(quality(F.col(text))["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
        "q.base_failed", "q.kept", "q.ratio", "q.chunks", "q.chunks_outside",
    )
