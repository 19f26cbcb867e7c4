"""Scores of texts under a bigram model with deleted interpolation.

The model mixes three estimates of a word: its share among all successors of the word before it, its share of all
words, and a uniform one that also covers unknown words. How far the first can be trusted depends on how often the
context was seen, so contexts are put into buckets by frequency and each bucket has its own weights. They are learned
by expectation-maximisation on held-out counts: every training word is deleted from the counts before it is
predicted. For that, a histogram of the estimates by bucket is enough, and its size is bounded.

Words are split at white space and A-Z lower-cased; each text ends with an end token, which also precedes its first
word. Null and empty texts consist of the end token alone. Documents without an id are held out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.lookup import Arrays, answered, blocks, unpack, with_answers
from halyard.llm.text import bounds_of, mix, split_words, word_codes

#: Steps of the histogram for each halving of a probability, the least one told apart, and the rounds of learning.
STEPS, FLOOR, ROUNDS = 2, 40, 100
BUCKETS = 41
END = np.uint64(2)


def encode(rows: pa.RecordBatch) -> Arrays:
    """Ids, held-out marks and word counts of the texts, the distinct words' hashes and the words as numbers.

    Hashes of words are even and those of pairs odd, so that both can be asked for together.
    """
    words, counts = split_words(pc.ascii_lower(rows.column("text")))
    codes, distinct = word_codes(words)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(w) for w in distinct.to_pylist()), np.uint64, len(distinct)) & ~np.uint64(1)
    known = rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
    ids = pc.fill_null(rows.column("doc_id"), 0).to_numpy(zero_copy_only=False)
    return [ids, known, rows.column("held_out").to_numpy(zero_copy_only=False), counts, np.append(hashes, END), codes.astype(np.int32)]


def tokens(data: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token and the one before it, as positions in the hashes, and the text it belongs to."""
    counts, end, codes = data[3], len(data[4]) - 1, data[5]
    stops = bounds_of(counts + 1)[1:] - 1
    now = np.full(len(codes) + len(counts), end, np.int64)
    inner = np.ones(len(now), bool)
    inner[stops] = False
    now[inner] = codes
    before = np.concatenate(([end], now[:-1])).astype(np.int64)[: len(now)]
    return now, before, np.repeat(np.arange(len(counts)), counts + 1)


def pairs_of(data: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs' hashes, and which of them each token ends."""
    now, before, _ = tokens(data)
    hashes = data[4]
    return np.unique(mix(hashes[now] ^ mix(hashes[before] + np.uint64(1))) | np.uint64(1), return_inverse=True)


def ask(data: Arrays) -> Arrays:
    """All words and pairs of a block with their counts in training texts."""
    now, _, owner = tokens(data)
    training = ~data[2][owner]
    pairs, which = pairs_of(data)
    keys = np.concatenate((data[4], pairs))
    counts = np.concatenate((np.bincount(now[training], minlength=len(data[4])), np.bincount(which[training], minlength=len(pairs))))
    order = np.argsort(keys)
    return [keys[order], counts[order].astype(np.int32)]


def totals_of(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row the sum of the counts of its key."""
    _, which = np.unique(keys, return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)[which]
    return totals.astype(np.int32) if totals.max(initial=0) < 2**31 else totals


def counted(data: Arrays, answers: Arrays) -> Arrays:
    """For each token: its count, that of its context and that of the pair in all training texts."""
    now, before, _ = tokens(data)
    pairs, which = pairs_of(data)
    order = np.argsort(np.concatenate((data[4], pairs)))
    totals = np.empty(len(order), np.int64)
    totals[order] = answers[0]
    return [totals[now], totals[before], totals[len(data[4]) + which]]


def bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(BUCKETS - 1, np.ceil(np.log2(context + 1.0))).astype(np.int64)


def level(share: np.ndarray) -> np.ndarray:
    """Histogram step of a probability; the last one stands for zero."""
    with np.errstate(divide="ignore"):
        return np.minimum(STEPS * FLOOR, np.round(-STEPS * np.log2(share))).astype(np.int64)


def deleted_shares(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    """Training tokens by context bucket and by their two estimates without the token itself."""
    width = STEPS * FLOOR + 1
    for batch in batches:
        for data, answers in zip(batch.column(0), batch.column(1)):
            data = unpack(data.as_py())
            word, context, pair = (x[~data[2][tokens(data)[2]]] for x in counted(data, unpack(answers.as_py())))
            cell = (bucket(context - 1) * width + level((pair - 1) / np.maximum(1, context - 1))) * width + level((word - 1) / max(1, total - 1))
            cells, n = np.unique(cell, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])


def learned_weights(cells: np.ndarray, n: np.ndarray, vocabulary: int) -> np.ndarray:
    """Weights (bucket, estimate) by expectation-maximisation; the estimates are pair, word and uniform."""
    width = STEPS * FLOOR + 1
    share = lambda steps: np.where(steps == width - 1, 0.0, 2.0 ** (-steps / STEPS))
    estimates = np.stack([share(cells // width % width), share(cells % width), np.full(len(cells), 1 / (vocabulary + 1))], axis=1)
    owner, weights = cells // width**2, np.full((BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        parts = weights[owner] * estimates
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.full((BUCKETS, 3), 1e-3)  # a bucket without words keeps even weights
        np.add.at(sums, owner, parts)
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def scores(batches: Iterator[pa.RecordBatch], total: int, vocabulary: int, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each text."""
    for batch in batches:
        for data, answers in zip(batch.column(0), batch.column(1)):
            data = unpack(data.as_py())
            word, context, pair = counted(data, unpack(answers.as_py()))
            owner, texts = tokens(data)[2], len(data[0])
            own = weights[bucket(context)]
            chance = own[:, 0] * pair / np.maximum(1, context) + own[:, 1] * word / max(1, total) + own[:, 2] / (vocabulary + 1)
            plain = (word + 0.1) / (total + 0.1 * (vocabulary + 1))
            sums = lambda values: np.bincount(owner, values, minlength=texts)
            columns = [
                pa.array(data[0], mask=~data[1]), pa.array(data[2]), pa.array(data[3] + 1), pa.array(sums(word > 0).astype(np.int64)),
                pa.array(np.full(texts, total)), pa.array(sums(np.log10(plain))), pa.array(sums(np.log10(chance))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def training_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words that training texts have, and how many tokens these texts hold."""
    for batch in batches:
        for data in map(unpack, batch.column(0).to_pylist()):
            now, _, owner = tokens(data)
            training = ~data[2][owner]
            words = data[4][np.unique(now[training])]
            n = np.zeros(len(words), np.int64)
            n[:1] = training.sum()
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def scored(docs: DataFrame, doc: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """Per document: its tokens, known tokens, a smoothed unigram score and the model's log10 probability.

    The documents whose id's CRC-32 is divisible by ``folds`` are held out; the model learns from all others.
    """
    held_out = F.crc32(F.coalesce(F.col(doc).cast("string"), F.lit("")).cast("binary")) % folds == 0
    rows = docs.select(F.col(doc).cast("bigint").alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    table = blocks(rows, encode)
    totals = table.select("data").mapInArrow(training_totals, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary, total = totals.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    known = with_answers(table, answered(table, ask, totals_of)).drop("block")
    cells = known.mapInArrow(lambda x: deleted_shares(x, total), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learned_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(float), vocabulary)
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return known.mapInArrow(lambda x: scores(x, total, vocabulary, weights), schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document."""
    return scored(spark.read.parquet(f"{folder}/documents.parquet"))
