"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

An anchor's positives are its best rows of the same label. Each positive asks for the best rows of other labels whose
score lies between two shares of its own. These windows overlap. Their upper limits cut the scores into disjoint slots, in
which every task keeps the best few rows of each anchor. All slots of an anchor, merged from high to low, form one list;
each window reads it from its upper limit down until its lower limit or until it has enough.

Anchors are sent to all rows in groups of bounded size; only the kept rows of each task are shuffled. Rows without label,
or with a vector that is null or holds null or non-finite components, take no part. Higher scores come first, then smaller
ids. A repeated row counts each time as positive or negative, and once as anchor. An anchor without positives, and a
positive with a negative score or an empty window, have no rows. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.tables import stored
from halyard.llm.vector_codes import complete, matrix

POSITIVES, NEGATIVES, SCALE = 5, 10, 256
#: Lower and upper limit of a negative's score, in percent of the positive's.
LIMITS = (30, 90)
#: Anchors that are compared with all rows in one pass, about.
GROUP = 8192
#: Scores that are computed at once.
CELLS = 1 << 21
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def best_rows(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool,
    lowest: np.ndarray, highest: np.ndarray, count: int, scale: int,
) -> Iterator[pa.RecordBatch]:
    """The best ``count`` rows of each anchor and slot among the rows of one task.

    ``lowest`` and ``highest`` hold the bounds of each anchor's slots. ``same`` asks for rows of the anchor's own label
    other than itself, otherwise for rows of all other labels.
    """
    lowest = lowest.copy()
    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
    for batch in batches:
        for start in range(0, batch.num_rows, step := max(1, CELLS // max(1, len(ids)))):
            row_id, row_label, row_vector = (c.slice(start, step) for c in batch.columns)
            row_id, row_label = (c.to_numpy(zero_copy_only=False) for c in (row_id, row_label))
            scores = vectors @ matrix(row_vector, scale).T
            fits = (labels[:, None] == row_label) == same
            if same:
                fits &= ids[:, None] != row_id
            found = [kept]
            for slot in range(lowest.shape[1]):
                anchor, row = np.nonzero(fits & (scores >= lowest[:, slot, None]) & (scores <= highest[:, slot, None]))
                found.append([anchor, np.full(len(anchor), slot), scores[anchor, row], row_id[row]])
            anchor, slot, score, own = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((own, -score, slot, anchor))
            group = (anchor * lowest.shape[1] + slot)[order]
            first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
            rank = np.arange(len(group)) - np.repeat(first, np.diff(np.concatenate((first, [len(group)]))))
            last = order[rank == count - 1]
            lowest[anchor[last], slot[last]] = score[last]
            order = order[rank < count]
            kept = [anchor[order], slot[order], score[order], own[order]]
    anchor, slot, score, own = kept
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score.astype(np.int64)), pa.array(own)],
        ["anchor_id", "slot", "score", "row_id"],
    )


def best_of_all(rows: DataFrame, anchors: pa.Table, same: bool, lowest: np.ndarray, highest: np.ndarray, count: int, scale: int) -> DataFrame:
    """(anchor_id, slot, score, row_id, rank): the best ``count`` rows of each anchor and slot among all rows."""
    ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    vectors = matrix(anchors.column("vector").combine_chunks(), scale)
    sent = rows.sparkSession.sparkContext.broadcast((ids, labels, vectors, same, lowest, highest, count, scale))
    found = rows.mapInArrow(lambda batches: best_rows(batches, *sent.value), "anchor_id bigint, slot int, score bigint, row_id bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def slots(positives: pa.Table, ids: np.ndarray, limits: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each anchor's disjoint slots, cut at the upper limits of its positives, from high to low."""
    place = {anchor: i for i, anchor in enumerate(ids.tolist())}
    tops: list[list[int]] = [[] for _ in place]
    least = np.full(len(ids), np.inf)
    for anchor, score in zip(positives.column("anchor_id").to_pylist(), positives.column("score").to_pylist()):
        if score >= 0:
            at = place[anchor]
            tops[at].append(limits[1] * score // 100)
            least[at] = min(least[at], -(-limits[0] * score // 100))
    width = max([1, *(len(set(t)) for t in tops)])
    highest, lowest = np.full((len(ids), width), -np.inf), np.full((len(ids), width), np.inf)
    for at, top in enumerate(tops):
        cuts = sorted(set(top), reverse=True)
        highest[at, : len(cuts)] = cuts
        lowest[at, : len(cuts)] = [max(below + 1, least[at]) for below in [*cuts[1:], -np.inf]]
    return lowest, highest


def hard_negatives(
    rows: DataFrame, anchor: Column, key: str, label: str, vector: str,
    positives: int = POSITIVES, negatives: int = NEGATIVES, limits: tuple[int, int] = LIMITS, scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds.

    ``limits`` are percentages from 0 to 100 of the positive's score. A score is the inner product of two vectors whose
    components are multiplied by ``scale`` and rounded down; it is exact below 2**53. ``key`` and ``label`` are whole numbers.
    """
    spark = rows.sparkSession
    usable = rows.where(complete(F.col(vector)) & F.col(label).isNotNull() & F.col(key).isNotNull())
    parts = [F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector")]
    chosen = usable.where(anchor).select(*parts).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
    chosen = stored(chosen.select("id", "first.label", "first.vector"), "anchors")
    usable = usable.select(*parts)
    groups = -(-chosen.count() // GROUP)
    done = []
    for group in range(groups):
        anchors = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        if not len(anchors):
            continue
        ends = np.full((len(anchors), 1), np.inf)
        liked = stored(best_of_all(usable, anchors, True, -ends, ends, positives, scale), "positives")
        bounds = slots(liked.select("anchor_id", "score").toArrow(), anchors.column("id").to_numpy(), limits)
        others = best_of_all(usable, anchors, False, *bounds, negatives, scale)
        merged = others.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "row_id"))).alias("others"))
        score = F.col("score")
        window = F.filter("others", lambda x: (-100 * x["minus"] <= limits[1] * score) & (-100 * x["minus"] >= limits[0] * score))
        found = liked.join(merged, "anchor_id").select("anchor_id", "row_id", "score", F.posexplode(F.slice(window, 1, negatives)).alias("at", "other"))
        done.append(stored(found.select(
            "anchor_id", F.col("row_id").alias("positive_id"), (F.col("at") + 1).alias("rank"), F.col("other.row_id").alias("negative_id"),
            F.col("score").alias("positive_score"), (-F.col("other.minus")).alias("negative_score"),
        ), "negatives"))
    result = spark.createDataFrame([], RESULT)
    for part in done:
        result = result.union(part)
    return result
