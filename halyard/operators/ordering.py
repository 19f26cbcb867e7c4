"""Global order without a single-partition window, and stable pseudo-random values.

``ordered_prefix`` gives every row its 0-based position in a global order (and
exclusive running sums of weight columns) in a way that scales: rows are
range-partitioned on the full sort key (the sampled bounds split even a block of
equal leading keys), sorted inside each partition and checkpointed so that the
partitioning is fixed; per-partition totals (one row per partition) become
offsets, and a vectorised pass adds the local running sums.  No task ever holds
more than one range partition.

``stable_uniform`` is a uniform value in [0, 1) from a hash of a seed and row
content.  It does not depend on partitioning, so splits and samples repeat.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.session import work_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_prefix(df: DataFrame, order_by: list[Column], weights: dict[str, Column] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based global position in ``order_by``) and ``_before_<w>`` sums.

    ``_before_<w>`` is the sum of weight ``w`` over all rows strictly before the
    row in the global order.  Rows equal in every sort key get consecutive but
    arbitrary positions.
    """
    weights = weights or {}
    work_dir(df.sparkSession)
    n = _partitions(df, partitions)
    staged = df
    for name, expr in weights.items():
        staged = staged.withColumn(f"_w_{name}", expr.cast("double"))
    ranged = staged.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    totals = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_w_{w}").alias(f"_s_{w}") for w in weights]
    ).collect()
    by_pid = {r["_pid"]: r for r in totals}
    num_parts = ranged.rdd.getNumPartitions()
    offsets: dict[int, list[float]] = {}
    running = [0.0] * (1 + len(weights))
    for pid in range(num_parts):
        offsets[pid] = list(running)
        row = by_pid.get(pid)
        if row is not None:
            running[0] += row["_n"]
            for i, w in enumerate(weights):
                running[i + 1] += row[f"_s_{w}"] or 0.0

    names = list(weights)
    out_fields = list(ranged.schema.fields) + [T.StructField("_pos", T.LongType())] + [
        T.StructField(f"_before_{w}", T.DoubleType()) for w in names]
    out_schema = T.StructType(out_fields)

    def scan(batches):
        state = None
        for batch in batches:
            if len(batch) == 0:
                continue
            if state is None:
                base = offsets.get(int(batch["_pid"].iloc[0]), [0.0] * (1 + len(names)))
                state = list(base)
            pos = state[0] + np.arange(len(batch), dtype=np.int64)
            batch = batch.copy()
            batch["_pos"] = pos.astype(np.int64)
            state[0] += len(batch)
            for i, w in enumerate(names):
                vals = batch[f"_w_{w}"].fillna(0.0).to_numpy(dtype=np.float64)
                cum = np.cumsum(vals)
                batch[f"_before_{w}"] = state[i + 1] + cum - vals
                state[i + 1] += float(cum[-1]) if len(cum) else 0.0
            yield batch

    return ranged.mapInPandas(scan, out_schema).drop("_pid", *[f"_w_{w}" for w in names])


def equal_count_bin(pos: Column, total: Column, bins: int) -> Column:
    """1-based bin of 0-based position ``pos`` among ``total`` rows; sizes differ by at most one, earlier larger."""
    q = F.floor(total / bins)
    rem = total - q * bins
    big = rem * (q + 1)
    return (F.when(pos < big, F.floor(pos / (q + 1)) + 1)
            .otherwise(rem + F.floor((pos - big) / q) + 1)).cast("int")


def equal_count_groups(df: DataFrame, order_by: list[Column], bins: int) -> DataFrame:
    """Add ``bin`` 1..bins over a global order (a distributed ``ntile``)."""
    ranked = ordered_prefix(df, order_by)
    total = ranked.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    return ranked.withColumn("bin", equal_count_bin(F.col("_pos"), F.lit(total), bins)).drop("_pos")


def average_ranks(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Average (mid) ranks of the distinct non-null values of ``value``, within ``by`` groups.

    Returns one row per (group, value): ``n`` rows holding it and ``avg_rank``.
    Rows are first collapsed to distinct values with counts (map-side combine),
    then ordered with ``ordered_prefix``.
    """
    by = by or []
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    scanned = ordered_prefix(counts, [F.col(c) for c in by] + [F.col(value)], {"n": F.col("n")})
    if by:
        starts = scanned.groupBy(*by).agg(F.min("_before_n").alias("_start"))
        scanned = scanned.join(starts, on=by, how="inner")
    else:
        scanned = scanned.withColumn("_start", F.lit(0.0))
    return scanned.select(*by, value, "n",
                          (F.col("_before_n") - F.col("_start") + (F.col("n") + 1) / 2.0).alias("avg_rank"))


def stable_uniform(seed: int, *cols) -> Column:
    """A uniform value in [0, 1) from ``xxhash64`` of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def row_number_within(by: list[str], order_by: list[Column]) -> Column:
    """``row_number`` within each ``by`` group (a partitioned window, one shuffle)."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def to_pandas_small(df: DataFrame, limit: int) -> pd.DataFrame:
    """Collect a result whose size is bounded by parameters, refusing anything larger."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"result has more than {limit} rows; refusing to collect")
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
