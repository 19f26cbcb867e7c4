"""Vectorised helpers over Arrow string arrays, shared by the corpus operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
#: Bytes of a word that are hashed eight at a time for all words together; longer words are hashed one by one.
LONG_WORD = 64


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a batch with at most ``limit`` bytes each, or a single longer text; nulls become empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def by_slice(texts: pa.Array, function: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """``function`` over all slices of a batch, as one array; memory follows the slice, not the batch."""
    parts = [function(part) for part in slices(texts)]
    return pa.concat_arrays(parts).cast(kind) if parts else pa.array([], kind)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate(([0], np.cumsum(full)))
    return words.filter(pa.array(full)), np.diff(before[lists.offsets.to_numpy()])


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Numbers that are equal for equal words, and the distinct words they stand for."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the bounds of each text in it."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    joined = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return joined, bounds - bounds[0]


def bounds_of(counts: np.ndarray) -> np.ndarray:
    """Start of each group and the end of the last, for consecutive groups of the given sizes."""
    return np.concatenate(([0], np.cumsum(counts))).astype(np.int64)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each group."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads close numbers over all bits."""
    x = values.astype(np.uint64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last, for texts with the given bounds."""
    inner = (data != 32) & ((data < 9) | (data > 13))
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inner[:-1], inner[1:]
    full = bounds[:-1][np.diff(bounds) > 0]
    before[full], after[full[1:] - 1] = False, False
    return np.flatnonzero(inner & ~before), np.flatnonzero(inner & ~after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    eight = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))
    kept = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    size = ends - starts
    total = mix(size)
    for at in range(0, LONG_WORD, 8):
        own = np.flatnonzero(size > at)
        total[own] = mix(total[own] ^ (eight[starts[own] + at] & kept[np.minimum(size[own] - at, 8)]))
    for i in np.flatnonzero(size > LONG_WORD):
        total[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return total
