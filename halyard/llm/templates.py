"""Removal of template lines that recur across documents.

Lines are parsed like log messages in a tree of fixed depth: by their number of tokens, then by their leading tokens,
tokens with a digit counting as one. In each leaf, tokens that are frequent at their place are constant and all
others are variable fields, so lines that differ only in a name, a date or a number share one template. A template
that recurs across enough documents is boilerplate, and its lines are dropped everywhere. Short lines have no room for
fields: only lines that agree in every token, numbers included, share a template.

Copies of whole documents repeat every line without any of them being boilerplate. Equal texts therefore count as one
document, and a template counts once for each different surrounding (the longest other line of the document), and only recurs if the surroundings vary;
copies are left to the near-duplicate step. All counts are partial sums, so frequent lines burden no single task.

Null texts stay null and have no lines; lines without tokens are never dropped; a document of which no line is left
is dropped; repeated rows are treated alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.tables import HOT_SHARE, stored
from halyard.llm.text import bounds_of, by_slice, mix, raw_bytes, slices, word_bounds, word_hashes

LEADING = 3
LEAST_DOCUMENTS = 10
#: Lines with fewer tokens have no variable fields.
LEAST_TOKENS = 4
#: Least share of a template's tokens that are constant, and of its documents that differ around it.
CONSTANT, VARIED = 0.75, 0.5
#: Leaves that are broadcast as a table; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

LINE = pa.struct([("leaf", pa.int64()), ("line", pa.int64()), ("around", pa.int64()), ("tokens", pa.list_(pa.int32()))])
LINES_SQL = "array<struct<leaf:bigint,line:bigint,around:bigint,tokens:array<int>>>"


def parse(texts: pa.Array, least_tokens: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text that each line belongs to, the token count of each line, and the hashes of all tokens.

    Tokens with a digit count as one, but not in lines of fewer than ``least_tokens``.
    """
    data, bounds = raw_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    owner = np.sort(np.concatenate((np.arange(len(texts)), np.searchsorted(bounds, breaks, side="right") - 1)))
    begins = np.sort(np.concatenate((bounds[:-1], breaks + 1)), kind="stable")
    starts, ends = word_bounds(data, bounds)
    counts = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
    tokens = word_hashes(data, starts, ends)
    numbers = np.searchsorted(starts, np.flatnonzero((data >= 48) & (data <= 57)), side="right") - 1
    tokens[numbers[np.repeat(counts >= least_tokens, counts)[numbers]]] = 1
    return owner, counts, tokens


def line_hashes(counts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaf and identity of each line, from its tokens."""
    bounds = bounds_of(counts)
    leaf = mix(counts)
    for i in range(LEADING):
        own = counts > i
        leaf[own] = mix(leaf[own] ^ mix(tokens[bounds[:-1][own] + i] + np.uint64(i)))
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], counts)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens + mix(place + 7)), dtype=np.uint64)))
    return leaf.view(np.int64), mix(total[bounds[1:]] - total[bounds[:-1]] + mix(counts)).view(np.int64)


def parsed_lines(texts: pa.Array) -> pa.Array:
    """The distinct lines of each text that have tokens, with leaf, identity, surrounding and tokens."""
    owner, counts, tokens = parse(texts, LEAST_TOKENS)
    leaf, line = line_hashes(counts, tokens)
    order = np.lexsort((line, -counts, owner))
    first = np.searchsorted(owner[order], np.arange(len(texts)))
    longest = line[order][first]
    differs = np.flatnonzero(line[order] != longest[owner[order]])
    second = np.zeros(len(texts), np.int64)
    rows, at = np.unique(owner[order][differs], return_index=True)
    second[rows] = line[order][differs[at]]
    around = np.where(line == longest[owner], second[owner], longest[owner])
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owner[order]) != 0) | (np.diff(line[order]) != 0)
    chosen = order[new & (counts[order] > 0)]
    bounds = bounds_of(counts)
    sizes = counts[chosen]
    gather = np.repeat(bounds[:-1][chosen] - bounds_of(sizes)[:-1], sizes) + np.arange(sizes.sum())
    held = pa.ListArray.from_arrays(pa.array(bounds_of(sizes), pa.int32()), pa.array(tokens[gather].astype(np.uint32).view(np.int32)))
    rows = pa.StructArray.from_arrays([pa.array(leaf[chosen]), pa.array(line[chosen]), pa.array(around[chosen]), held], fields=list(LINE))
    ends = bounds_of(np.bincount(owner[chosen], minlength=len(texts)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def lines_of(text: Column) -> Column:
    """Array of a text's parsed lines."""

    @F.arrow_udf(LINES_SQL)
    def lines(texts: pa.Array) -> pa.Array:
        return by_slice(texts, parsed_lines, pa.list_(LINE))

    return lines(text)


def small_side(table: DataFrame) -> DataFrame:
    """The table, marked for a broadcast if its rows are few enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def recurring_lines(lines: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Identities of the lines whose template recurs across documents; lines has ``text_key`` and ``lines`` per document."""
    leaves = lines.select(F.explode(F.array_distinct("lines.leaf")).alias("leaf")).groupBy("leaf").count()
    busy = small_side(stored(leaves.where(F.col("count") >= least_documents).select("leaf"), "leaves"))
    each = lines.select("text_key", F.explode("lines").alias("l")).select("text_key", "l.*").join(busy, "leaf")
    texts = each.groupBy("leaf", "line", "around", "text_key").agg(F.first("tokens").alias("tokens"))  # copies count once
    around = texts.groupBy("leaf", "line", "around").agg(F.count("*").alias("docs"), F.first("tokens").alias("tokens"))
    distinct = around.groupBy("leaf", "line").agg(F.sum("docs").alias("docs"), F.count("*").alias("varied"), F.first("tokens").alias("tokens"))
    distinct = stored(distinct, "lines")
    placed = distinct.select("leaf", "line", "docs", "varied", F.posexplode("tokens").alias("place", "token"))
    frequent = placed.groupBy("leaf", "place", "token").agg(F.sum("docs").alias("n")).where(F.col("n") >= least_documents)
    constant = placed.join(frequent, ["leaf", "place", "token"]).groupBy("leaf", "line", "docs", "varied").agg(
        F.count("*").alias("constant"), F.sum(F.xxhash64("place", "token").cast("decimal(20,0)")).alias("template")
    )
    sized = constant.join(distinct.select("leaf", "line", F.size("tokens").alias("tokens")), ["leaf", "line"])
    sized = sized.where(F.col("constant") >= CONSTANT * F.col("tokens"))
    templates = sized.groupBy("leaf", "template").agg(F.sum("docs").alias("docs"), F.sum("varied").alias("varied"))
    chosen = templates.where((F.col("varied") >= least_documents) & (F.col("varied") >= VARIED * F.col("docs")))
    return sized.join(chosen.select("leaf", "template"), ["leaf", "template"]).select("line").distinct()


def remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without the lines of the given identities; null if no line with a token is left."""
    owner, counts, tokens = parse(texts, LEAST_TOKENS)
    _, line = line_hashes(counts, tokens)
    within = lambda rows, lines: mix(rows) ^ lines.view(np.uint64)
    marked = np.repeat(np.arange(len(texts)), pc.list_value_length(dropped).to_numpy(zero_copy_only=False))
    stays = ~np.isin(within(owner, line), within(marked, dropped.flatten().to_numpy(zero_copy_only=False)))
    left = np.bincount(owner[stays & (counts > 0)], minlength=len(texts)) > 0
    ends = bounds_of(np.bincount(owner[stays], minlength=len(texts)))
    lines = pc.split_pattern(texts, "\n").flatten().filter(pa.array(stays))
    return pc.if_else(pa.array(left), pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines), "\n"), pa.scalar(None, pa.string()))


def line_report(docs: DataFrame, text: str = "text", least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The parsed lines of all texts, and for each text with template lines their identities."""
    key = F.xxhash64(text)
    lines = stored(docs.select(key.alias("text_key"), lines_of(F.col(text)).alias("lines")), "parsed")
    every = lines.select("text_key", F.explode("lines.line").alias("line"))
    found = every.join(small_side(stored(recurring_lines(lines, least_documents), "templates")), "line")
    return lines, found.distinct().groupBy("text_key").agg(F.collect_list("line").alias("dropped"))  # bounded by a text's lines


def with_dropped(rows: DataFrame, lines: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the array ``dropped`` of their text in ``found``, null if it has none.

    Texts with a large share of all copies are few, so theirs are broadcast and the copies are dealt out by row number.
    All others are joined by a shuffle even if they seem small: lists of lines take far more memory than their files do.
    """
    copies = lines.groupBy("text_key").agg(F.count("*").alias("rows"))
    frequent = copies.where(F.col("rows") > HOT_SHARE * lines.count()).select("text_key")
    none = F.array().cast("array<bigint>")
    frequent = stored(frequent.join(found, "text_key", "left").select("text_key", F.coalesce("dropped", none).alias("known")), "frequent")
    known = F.col("known").isNotNull()
    dealt = rows.join(F.broadcast(frequent), "text_key", "left").select(
        "row", "known", known.alias("frequent"), F.when(known, F.monotonically_increasing_id()).otherwise(F.col("text_key")).alias("text_key")
    )
    joined = dealt.join(found.withColumn("frequent", F.lit(False)).hint("merge"), ["text_key", "frequent"], "left")
    own = F.when(F.size("known") > 0, F.col("known"))
    return joined.select("row", F.coalesce(own, "dropped").alias("dropped"))


def without_templates(docs: DataFrame, text: str = "text", least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents without template lines, all other columns unchanged."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        parts, at = [pa.array([], pa.string())], 0
        for part in slices(texts):
            parts.append(remove_lines(part, dropped.slice(at, len(part))))
            at += len(part)
        return pa.concat_arrays(parts)

    lines, found = line_report(docs, text, least_documents)
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.xxhash64(text).alias("text_key"))
    joined = with_dropped(rows, lines, stored(found, "found"))
    own = F.col("row")[text]
    touched = F.when(F.col("dropped").isNotNull(), own)  # only these texts are handed to Python
    shorter = cut.asNondeterministic()(touched, F.coalesce("dropped", F.array().cast("array<bigint>")))
    new_text = F.when(F.col("dropped").isNull(), own).otherwise(shorter)
    result = joined.select("row", new_text.alias("left")).where(own.isNull() | F.col("left").isNotNull())
    return result.select(*[F.col("left").alias(c) if c == text else F.col("row")[c].alias(c) for c in names])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that keeps a line, without its template lines, and how many characters that took away."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.char_length("text").alias("n_chars"))
    left = without_templates(docs)
    return left.select("doc_id", "text", (F.col("n_chars") - F.char_length("text")).alias("chars_dropped"))
