"""Cleaning operators: binning, duplicate groups, mode filling, interpolation, sentinels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() and abs(x) < 1e15 else repr(float(x))


def bin_labels(edges: list[float], fmt=_fmt) -> list[str]:
    """Labels of right-closed bins; the first bin is closed on both sides."""
    return [("[" if i == 0 else "(") + f"{fmt(edges[i])},{fmt(edges[i + 1])}]" for i in range(len(edges) - 1)]


def cut_expr(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins (a, b], the lowest including its left edge; outside gives null."""
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (value >= lo) & (value <= hi) if i == 0 else (value > lo) & (value <= hi)
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    return expr


def cut_fixed(df: DataFrame, value: str, breaks: list[float]) -> DataFrame:
    """Add ``bin`` for fixed right-closed breaks."""
    return df.withColumn("bin", cut_expr(F.col(value), breaks, bin_labels(breaks)))


def quantile_edges(df: DataFrame, value: str, n: int) -> list[float]:
    """Distinct exact quantile edges (linear interpolation) at 0, 1/n, ..., 1 (n + 1 numbers)."""
    probs = F.array(*[F.lit(i / n) for i in range(n + 1)])
    row = df.agg(F.percentile(F.col(value).cast("double"), probs).alias("q")).collect()[0]
    edges = row["q"] or []
    out: list[float] = []
    for e in edges:
        if not out or e > out[-1]:
            out.append(float(e))
    return out


def cut_quantiles(df: DataFrame, value: str, n: int) -> DataFrame:
    """Add ``bin`` at exact quantile edges; equal values share a bin, so bins may be fewer."""
    edges = quantile_edges(df, value, n)
    if len(edges) < 2:
        label = F.lit(f"[{repr(edges[0])},{repr(edges[0])}]") if edges else F.lit(None).cast("string")
        return df.withColumn("bin", F.when(F.col(value).isNotNull(), label))
    return df.withColumn("bin", cut_expr(F.col(value), edges, bin_labels(edges, repr)))


def duplicate_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every member of each group of rows equal in ``cols``, with ``group_size``.

    Rows are counted by a hash of the columns first, so only those whose hash
    repeats are grouped by all columns; each group of size k >= 2 is then
    emitted k times.
    """
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    repeated = hashed.groupBy("_h").count().where(F.col("count") > 1)
    groups = hashed.join(repeated, "_h", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return groups.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("group_size").cast("int")))).drop("_copy")


def _mode_struct(cnt: str, val: str) -> Column:
    return F.min(F.struct((-F.col(cnt)).alias("neg"), F.col(val).alias("v")))


def group_mode_fill(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Fill nulls in ``col`` with the mode of its ``by`` group, then the global mode.

    Modes count repeats and break ties to the smallest value.  Null group keys
    form their own group.  Adds ``<col>_filled`` and ``was_filled``.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_k"))
    group_mode = counts.groupBy(*by).agg(_mode_struct("_k", col).alias("_m")).select(*by, F.col("_m.v").alias("_group_mode"))
    global_mode = counts.groupBy(col).agg(F.sum("_k").alias("_k")).agg(_mode_struct("_k", col).alias("_m")) \
        .select(F.col("_m.v").alias("_global_mode"))
    cond = None
    for b in by:
        c = df[b].eqNullSafe(group_mode[b])
        cond = c if cond is None else cond & c
    joined = df.join(group_mode, on=cond, how="left").drop(*[group_mode[b] for b in by])
    joined = joined.crossJoin(F.broadcast(global_mode))
    return joined.withColumns({
        f"{col}_filled": F.coalesce(F.col(col), F.col("_group_mode"), F.col("_global_mode")),
        "was_filled": F.col(col).isNull(),
    }).drop("_group_mode", "_global_mode")


def interpolate(df: DataFrame, cols: list[str], by: list[str], order_by: str) -> DataFrame:
    """Linear interpolation by row position within each ``by`` group.

    Leading nulls stay null; trailing nulls take the last value; a wholly null
    series stays null.  Uses the previous and next non-null value and their
    positions from two windows over the same partitioning.
    """
    w = Window.partitionBy(*by).orderBy(order_by)
    pos = df.withColumn("_pos", F.row_number().over(w))
    before = Window.partitionBy(*by).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*by).orderBy("_pos").rowsBetween(0, Window.unboundedFollowing)
    out = pos
    for c in cols:
        p_val = F.last(F.col(c), ignorenulls=True).over(before)
        p_pos = F.last(F.when(F.col(c).isNotNull(), F.col("_pos")), ignorenulls=True).over(before)
        n_val = F.first(F.col(c), ignorenulls=True).over(after)
        n_pos = F.first(F.when(F.col(c).isNotNull(), F.col("_pos")), ignorenulls=True).over(after)
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(p_val.isNull(), F.lit(None))
                  .when(n_val.isNull(), p_val)
                  .otherwise(p_val + (n_val - p_val) * (F.col("_pos") - p_pos) / (n_pos - p_pos)))
        out = out.withColumn(c, filled.cast("double"))
    return out.drop("_pos")


def nullify(df: DataFrame, sentinels: list, cols: list[str] | None = None) -> DataFrame:
    """Turn sentinel values (such as -9) into nulls in the given columns."""
    cols = cols or df.columns
    return df.withColumns({c: F.when(~F.col(c).isin(*sentinels) | F.col(c).isNull(), F.col(c)) for c in cols})
