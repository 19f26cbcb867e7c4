"""Profiling aggregates: describe, shape measures, box statistics, histograms, missing values.

Every profile is one grouped aggregate (partial aggregation on the map side)
over all requested columns at once; the small aggregated result is then
reshaped.  Quantiles use Spark's exact ``percentile`` (linear interpolation),
whose buffer holds distinct values with their counts, so a hot group costs
memory in proportion to its distinct values, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.functions.scalar import is_blank


def _q(c: str, p) -> Column:
    return F.percentile(F.col(c), F.lit(p))


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of each column, per group (long form)."""
    by = by or []
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("sd"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__q")[0].alias("q25"),
                     F.col(f"{c}__q")[1].alias("q50"), F.col(f"{c}__q")[2].alias("q75"),
                     F.col(f"{c}__max").alias("max")) for c in cols]
    return wide.select(*by, F.explode(F.array(*rows)).alias("r")).select(*by, "r.*")


def measures(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Mean, median, mode, population sd and variance, range, IQR, skew (biased and adjusted), excess kurtosis."""
    v = F.col(value).cast("double")
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.mode(v, True).alias("mode"), F.stddev_pop(v).alias("sd_pop"), F.var_pop(v).alias("var_pop"),
        (F.max(v) - F.min(v)).alias("value_range"),
        F.skewness(v).alias("_skew"), F.kurtosis(v).alias("_kurt"))
    n = F.col("n").cast("double")
    ok = F.col("var_pop") > 0
    skew = F.when(ok, F.col("_skew"))
    return agg.select(
        *by, "n", "mean", F.col("_q")[1].alias("median"), "mode", "sd_pop", "var_pop", "value_range",
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        skew.alias("skew_biased"),
        F.when(ok & (n >= 3), skew * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew_adjusted"),
        F.when(ok, F.col("_kurt")).alias("kurtosis_biased"))


def quartiles(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """q1, median, q3, iqr and 1.5-IQR fences per group."""
    v = F.col(value).cast("double")
    q = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"), F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"iqr": iqr, "lower_fence": F.col("q1") - 1.5 * iqr, "upper_fence": F.col("q3") + 1.5 * iqr})


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per side (a value on a fence is inside)."""
    fences = quartiles(df, value, by)
    v = F.col(value).cast("double")
    joined = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull()).join(
        fences.select(*by, "lower_fence", "upper_fence"), on=by, how="inner")
    inside = (F.col("_v") >= F.col("lower_fence")) & (F.col("_v") <= F.col("upper_fence"))
    sides = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(F.col("_v") < F.col("lower_fence")).alias("n_low"),
        F.count_if(F.col("_v") > F.col("upper_fence")).alias("n_high"))
    out = fences.join(sides, on=by, how="inner")
    return out.select(*by, "n", "q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low",
                      "whisker_high", "n_low", "n_high",
                      (100.0 * F.col("n_low") / F.col("n")).alias("pct_low"),
                      (100.0 * F.col("n_high") / F.col("n")).alias("pct_high"))


def histogram(df: DataFrame, value: str, bins: int, by: list[str] | None = None) -> DataFrame:
    """Equal-width counts over the overall [min, max]; the last bin is closed.

    Empty bins appear with count 0, and ``normal_density`` is the expected count
    of each bin under a normal law with the group's mean and population sd.
    """
    by = by or []
    v = F.col(value).cast("double")
    rng = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = df.where(v.isNotNull()).crossJoin(F.broadcast(rng)).select(
        *by, v.alias("_v"),
        F.when(width > 0, F.least(F.floor((v - F.col("lo")) / width), F.lit(bins - 1))).otherwise(0)
        .cast("int").alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    moments = binned.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.avg("_v").alias("_mean"),
                                      F.stddev_pop("_v").alias("_sd"))
    grid = F.broadcast(df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))).crossJoin(
        F.broadcast(rng))
    frame = moments.crossJoin(grid)
    lo_i = F.col("lo") + F.col("bin") * width
    hi_i = F.col("lo") + (F.col("bin") + 1) * width
    mid = (lo_i + hi_i) / 2.0
    dens = F.exp(-0.5 * F.pow((mid - F.col("_mean")) / F.col("_sd"), 2)) / (F.col("_sd") * F.sqrt(F.lit(2 * 3.141592653589793)))
    out = frame.join(counts, on=by + ["bin"], how="left")
    return out.select(*by, "bin", lo_i.alias("lo"), hi_i.alias("hi"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      F.when(F.col("_sd") > 0, dens * F.col("_n") * width).alias("normal_density"))


def missing_profile(df: DataFrame, cols: list[str] | None = None, blank_is_missing: bool = True) -> DataFrame:
    """Null count and percent per column in one pass; blank text counts as missing when asked."""
    cols = cols or df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        cond = is_blank(c) if (blank_is_missing and types[c] == "string") else F.col(c).isNull()
        aggs.append(F.count_if(cond).alias(f"m__{c}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("n_missing")) for c in cols]
    return wide.select("__rows", F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "r.n_missing",
        F.try_divide(100.0 * F.col("r.n_missing"), F.col("__rows")).alias("pct_missing"))


def top_value(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: rows, nulls, distinct count, most frequent value as text (ties to the smallest) and its count."""
    parts = []
    for c in cols:
        t = F.col(c).cast("string")
        counts = df.groupBy(t.alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
        parts.append(counts.select(F.lit(c).alias("column_name"), "value", "cnt"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    nonnull = F.col("value").isNotNull()
    return stacked.groupBy("column_name").agg(
        F.sum("cnt").alias("n_rows"), F.sum(F.when(~nonnull, F.col("cnt")).otherwise(0)).alias("n_null"),
        F.count(F.when(nonnull, 1)).alias("n_distinct"),
        F.min(F.when(nonnull, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v")))).alias("_top"),
    ).select("column_name", "n_rows", "n_null", "n_distinct", F.col("_top.v").alias("top_value"),
             (-F.col("_top.neg")).alias("top_count"))


def missing_patterns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per pattern of null columns (comma-joined names, '' when complete)."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    k = sum(F.col(c).isNull().cast("int") for c in cols)
    grouped = df.groupBy(names.alias("pattern")).agg(F.count(F.lit(1)).alias("n_rows"), F.first(k).alias("n_missing_cols"))
    total = df.agg(F.count(F.lit(1)).alias("_t"))
    return grouped.crossJoin(F.broadcast(total)).select(
        "pattern", "n_rows", F.col("n_missing_cols").cast("int"), (F.col("n_rows") / F.col("_t")).alias("share"))
