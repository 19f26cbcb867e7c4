"""Exact removal of repeated byte strings.

Every byte that lies in a 50-byte string which also starts in a document with a smaller id is removed. Comparing all
such strings at once would take many times the corpus. Texts are therefore parsed into phrases first: a rolling hash
runs over each string's 24-byte parts, and the part with the smallest hash is the trigger of the string. Consecutive
strings with the same trigger form a phrase, and equal strings always have equal triggers. A first lookup compares
whole phrases. Only where documents differ within a shared trigger does a second one compare single strings, and then
only those of the first document with each phrase.

Matches never cross texts and are judged on the input. Null and empty texts have no bytes. A document without an id
neither loses bytes nor takes any from others; rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.lookup import Arrays, answered, blocks, unpack, with_answers
from halyard.llm.text import bounds_of, mix, raw_bytes

SIZE, TRIGGER = 50, 24
WIDTH = SIZE - TRIGGER + 1
#: Bytes that are hashed at a time; larger arrays cost more in fresh memory than in work.
STEP = 1 << 18
#: Answers for a phrase: a smaller document has it; its strings have to be compared one by one.
REPEATED, OPEN = 1, 2


def encode(rows: pa.RecordBatch) -> Arrays:
    """Ids, whether they are known, bounds and bytes of the texts."""
    data, bounds = raw_bytes(rows.column("text"))
    ids = rows.column("doc_id")
    return [pc.fill_null(ids, 0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False), bounds, data]


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from theirs."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers."""
    return np.ndarray(max(0, len(text) - 7), "<u8", text.tobytes(), strides=(1,))


def triggers(text: np.ndarray) -> np.ndarray:
    """The trigger of the string that starts at each place."""
    eight = mix(eights(text))
    least, span = joined(joined(eight[:-16], eight[8:-8]), eight[16:]), 1
    while span < WIDTH:  # smallest hash of the next parts
        step = min(span, WIDTH - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    return least


def string_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the 50-byte strings at the given places; words are those of ``eights``."""
    total = np.zeros(len(starts), np.uint64)
    for at in (*range(0, SIZE - 8, 8), SIZE - 8):
        total = joined(total, mix(words[starts + at]))
    return total


def phrases(data: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, document, trigger and hash of every phrase of the texts with an id."""
    ids, known, bounds, text = data
    whole = np.zeros(len(text) + 1, bool)  # places where a string of a text with an id starts
    for a, b in zip(bounds[:-1][known], bounds[1:][known]):
        whole[a : max(a, b - SIZE + 1)] = True
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for at in range(0, len(text) - SIZE + 1, STEP):
        part = text[at : at + STEP + SIZE - 1]
        start = np.flatnonzero(whole[at : at + len(part) - SIZE + 1])
        if not len(start):
            continue
        trigger = triggers(part)[start]
        new = np.concatenate(([True], (trigger[1:] != trigger[:-1]) | (np.diff(start) != 1)))
        run = np.flatnonzero(new)
        new |= (np.arange(len(start)) - run[np.cumsum(new) - 1]) % WIDTH == 0  # first and last string cover a phrase
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(start)))
        words = eights(part)
        ends = string_hashes(words, start[first + size - 1]) + size.astype(np.uint64)
        found.append((start[first] + at, size, trigger[first], mix(string_hashes(words, start[first]) ^ mix(ends))))
    start, size, trigger, digest = map(np.concatenate, zip(*found))
    return start, size, ids[np.searchsorted(bounds, start, side="right") - 1], trigger, digest


def groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by their columns, and which of them begin a new value of all columns but the last."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns[:-1]], axis=0)
    return order, new


def first_holders(*columns: np.ndarray) -> tuple[Arrays, np.ndarray, np.ndarray]:
    """Distinct values with their smallest document (the last column), which of them each row has, and rows of later ones."""
    order, new = groups(*columns)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    distinct = [c[order[new]] for c in columns]
    return distinct, which, columns[-1] > distinct[-1][which]


def ask_phrases(data: Arrays) -> Arrays:
    _, _, docs, trigger, digest = phrases(data)
    return first_holders(trigger, digest, docs)[0]


def settle_phrases(trigger: np.ndarray, digest: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the phrase; if not, whether others have its trigger in other phrases."""
    answers = np.zeros(len(docs), np.uint8)
    if len(docs):
        order, new = groups(trigger, digest, docs)
        own = docs[order]
        later = own > own[new][np.cumsum(new) - 1]
        begins = np.concatenate(([True], trigger[order][1:] != trigger[order][:-1]))
        first = np.flatnonzero(begins)
        differs = (np.add.reduceat(new.astype(np.int64), first) > 1)[np.cumsum(begins) - 1]
        answers[order] = np.where(later, REPEATED, np.where(differs, OPEN, 0))
    return answers


def open_strings(data: Arrays, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last string of all repeated phrases; start, hash and document of the strings that have to be compared."""
    start, size, docs, trigger, digest = phrases(data)
    _, which, later = first_holders(trigger, digest, docs)
    told = np.where(later, REPEATED, answers[which])
    gone, held = told == REPEATED, told == OPEN
    compared = np.repeat(start[held] - bounds_of(size[held])[:-1], size[held]) + np.arange(size[held].sum())
    return start[gone], (start + size - 1)[gone], compared, string_hashes(eights(data[3]), compared), np.repeat(docs[held], size[held])


def ask_strings(data: Arrays, answers: Arrays) -> Arrays:
    *_, whole, docs = open_strings(data, answers[0])
    return first_holders(whole, docs)[0]


def settle_strings(whole: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the string."""
    return first_holders(whole, docs)[2].astype(np.uint8)


def repeated_bytes(data: Arrays, answers: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which bytes of a block lie in a string that a smaller document has."""
    first, last, start, whole, docs = open_strings(data, answers)
    _, which, later = first_holders(whole, docs)
    hits = start[later | found[which].astype(bool)]
    change = np.zeros(len(data[3]) + 1, np.int8)  # a place begins and ends at most two runs, and at most 51 overlap
    for begins, ends in ((first, last), (hits, hits)):
        change[begins] += 1
        change[ends + SIZE] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text: what was removed and what is left."""
    for batch in batches:
        for packed in zip(*batch.columns):
            data, (answers,), (found,) = (unpack(x.as_py()) for x in packed)
            ids, known, bounds, text = data
            gone = repeated_bytes(data, answers, found)
            own = [gone[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            removed = [np.count_nonzero(g) for g in own]
            spans = [np.count_nonzero(g[1:] > g[:-1]) + int(g[:1].sum()) for g in own]
            left = [text[a:b][~g].tobytes() for a, b, g in zip(bounds[:-1], bounds[1:], own)]
            columns = [pa.array(ids, mask=~known), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_substrings(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row; kept holds the remaining bytes."""
    table = blocks(docs.select(F.col(doc).cast("bigint").alias("doc_id"), F.col(text).alias("text")), encode)
    shared = answered(table, ask_phrases, settle_phrases)
    found = answered(table, ask_strings, settle_strings, shared)
    return with_answers(table, shared, found).drop("block").mapInArrow(results, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated bytes of every document, and a digest of what is left."""
    found = without_substrings(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
