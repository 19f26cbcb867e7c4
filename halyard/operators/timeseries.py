"""Many-series time-series operators: resampling, differences, autocorrelation, unit roots, ARIMA.

Series are long tables ``(key..., seq, value)``.  Lag products come from an
equi-join on (key, seq - lag) with the lags exploded on one side, so the work
per series is spread over tasks.  Models are fitted by regressions on lagged values:
Spark adds up covariances over all rows, and one small matrix per series is solved.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions import distributions as D


def monthly_mean(df: DataFrame, keys: list[str], ts: str, value: str, start: str | None = None) -> DataFrame:
    """Calendar-month mean per series after an optional cut-off; months in order get ``seq`` 1, 2, ..."""
    d = df.where(F.col(ts) >= F.lit(start).cast("date")) if start else df
    m = d.groupBy(*keys, F.trunc(ts, "month").alias("month")).agg(F.count(F.col(value)).alias("n_obs"),
                                                                 F.avg(value).alias("value"))
    w = Window.partitionBy(*keys).orderBy("month")
    return m.withColumn("seq", F.row_number().over(w).cast("int"))


def differences(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    d1 = F.col(value) - F.lag(value, 1).over(w)
    out = df.withColumn("d1", d1)
    return out.withColumn("d2", F.col("d1") - F.lag("d1", 1).over(w))


def acf(df: DataFrame, keys: list[str], seq: str, value: str, max_lag: int) -> DataFrame:
    """Autocorrelation with the series mean and divisor n on both sides, lags 1..max_lag."""
    x = df.where(F.col(value).isNotNull())
    stats = x.groupBy(*keys).agg(F.avg(value).alias("_m"), F.count(F.lit(1)).alias("n"))
    xc = x.join(stats, keys).select(*keys, seq, (F.col(value) - F.col("_m")).alias("_c"), "n")
    denom = xc.groupBy(*keys).agg(F.sum(F.col("_c") * F.col("_c")).alias("_d"), F.first("n").alias("n"))
    lags = df.sparkSession.range(1, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    left = xc.crossJoin(F.broadcast(lags)).select(*keys, (F.col(seq) - F.col("lag")).alias("_s0"), "lag",
                                                  F.col("_c").alias("_a"))
    right = xc.select(*keys, F.col(seq).alias("_s0"), F.col("_c").alias("_b"))
    prods = left.join(right, keys + ["_s0"]).groupBy(*keys, "lag").agg(F.sum(F.col("_a") * F.col("_b")).alias("_num"))
    grid = denom.crossJoin(F.broadcast(lags))
    out = grid.join(prods, keys + ["lag"], "left")
    return out.select(*keys, "lag", "n", F.try_divide(F.coalesce(F.col("_num"), F.lit(0.0)), F.col("_d")).alias("acf"))


def _pacf_from_acf(r: np.ndarray) -> np.ndarray:
    """Durbin-Levinson recursion: partial autocorrelations from autocorrelations r[1..K]."""
    k_max = len(r)
    out = np.full(k_max, np.nan)
    phi = np.zeros(0)
    for k in range(1, k_max + 1):
        if k == 1:
            a = r[0]
            phi = np.array([a])
        else:
            num = r[k - 1] - np.dot(phi, r[k - 2::-1][:k - 1])
            den = 1 - np.dot(phi, r[:k - 1])
            a = num / den if den != 0 else np.nan
            phi = np.concatenate([phi - a * phi[::-1], [a]])
        out[k - 1] = a
    return out


def acf_pacf(acf_df: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``pacf`` and the 95% ``bound`` to an acf table, per series."""
    schema = acf_df.select(*keys, "lag", "n", "acf").schema.add("pacf", "double").add("bound", "double")

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag").reset_index(drop=True)
        pdf["pacf"] = _pacf_from_acf(pdf["acf"].to_numpy(dtype=float))
        pdf["bound"] = 1.96 / math.sqrt(pdf["n"].iloc[0])
        return pdf[[f.name for f in schema.fields]]

    return acf_df.select(*keys, "lag", "n", "acf").groupBy(*keys).applyInPandas(per_series, schema)


def ljung_box(acf_df: DataFrame, keys: list[str], fitdf: int | Column = 0) -> DataFrame:
    """Portmanteau Q at each lag h from an acf table; df = h - fitdf (a number, or a column made of keys)."""
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    q = F.col("n") * (F.col("n") + 2) * F.sum(F.col("acf") * F.col("acf") / (F.col("n") - F.col("lag"))).over(w)
    out = acf_df.select(*keys, "lag", q.alias("q"), (F.col("lag") - fitdf).cast("int").alias("df"))
    return out.withColumn("p_value", F.when(F.col("df") > 0, D.chi2_sf_col(F.col("q"), F.col("df").cast("double"))))


def regressions(df: DataFrame, keys: list[str], slots: str, models: list[list[int]]) -> DataFrame:
    """Least squares of slot 0 of the array column ``slots`` on other slots, for every series and model.

    A model lists the slots that it uses.  Spark adds up the covariances of all slots in one pass, so every model
    is fitted to the same rows and only one small matrix per series is solved.  Returns the keys, ``model`` (place in
    ``models``), ``n_rows``, ``intercept``, ``coef`` and ``se`` (one value per slot after the first, 0 and null where
    unused) and ``rss``.  Constant slots get the coefficient 0.
    """
    cells = df.select(*keys, slots, F.posexplode(slots).alias("_i", "_a")).select(
        *keys, "_i", "_a", F.posexplode(slots).alias("_j", "_b"))
    cells = cells.groupBy(*keys, "_i", "_j").agg(F.count(F.lit(1)).alias("_n"), F.avg("_a").alias("_mean"),
                                                 F.covar_pop("_a", "_b").alias("_cov"))
    schema = df.select(*keys).schema
    for name, kind in (("model", T.IntegerType()), ("n_rows", T.LongType()), ("intercept", T.DoubleType()),
                       ("coef", T.ArrayType(T.DoubleType())), ("se", T.ArrayType(T.DoubleType())),
                       ("rss", T.DoubleType())):
        schema = schema.add(name, kind)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        size, n = int(pdf["_i"].max()) + 1, int(pdf["_n"].iloc[0])
        cov, mean = np.zeros((size, size)), np.zeros(size)
        cov[pdf["_i"], pdf["_j"]] = pdf["_cov"]
        mean[pdf["_i"]] = pdf["_mean"]
        rows = []
        for number, model in enumerate(models):
            used = [i for i in model if cov[i, i] > 0]
            inverse = np.linalg.pinv(cov[np.ix_(used, used)], hermitian=True) if used else np.zeros((0, 0))
            b = inverse @ cov[used, 0]
            rss = max(n * float(cov[0, 0] - b @ cov[used, 0]), 0.0)
            free = n - len(used) - 1
            coef, se = np.zeros(size), [None] * size
            coef[used] = b
            for place, i in enumerate(used):
                se[i] = math.sqrt(rss / free * inverse[place, place] / n) if free > 0 else None
            rows.append([*pdf[keys].iloc[0], number, n, float(mean[0] - coef @ mean), coef[1:].tolist(), se[1:], rss])
        return pd.DataFrame(rows, columns=schema.names)

    return cells.groupBy(*keys).applyInPandas(solve, schema)


def _dot(coef: str, values: str) -> Column:
    return F.aggregate(F.zip_with(coef, values, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)


def _numbered(df: DataFrame, keys: list[str], seq: str, value: str) -> tuple[DataFrame, WindowSpec]:
    """Rows with a value, their place ``_at`` in the series and its length ``n``; and the series' order."""
    order = Window.partitionBy(*keys).orderBy(seq)
    known = df.where(F.col(value).isNotNull())
    return known.withColumns({"_at": F.row_number().over(order),
                              "n": F.count(F.lit(1)).over(Window.partitionBy(*keys))}), order


def adf(df: DataFrame, keys: list[str], seq: str, value: str) -> DataFrame:
    """Augmented Dickey-Fuller regression with constant and trend, lag trunc((n - 1)^(1/3)), per series.

    ``gamma`` is the coefficient of the previous value and ``statistic`` its t value, null where the series is too
    short or constant.
    """
    rows, order = _numbered(df, keys, seq, value)
    rows = rows.withColumn("lag", F.pow(F.col("n") - 1, F.lit(1.0 / 3.0)).cast("int"))
    most = rows.agg(F.max("lag")).first()[0] or 0
    rows = rows.withColumn("_d", F.col(value) - F.lag(value).over(order))
    past = [F.when(F.col("lag") >= i, F.lag("_d", i).over(order)).otherwise(0.0) for i in range(1, most + 1)]
    rows = rows.withColumn("_x", F.array("_d", F.col("_at").cast("double"), F.lag(value).over(order), *past))
    fits = regressions(rows.where(F.col("_at") > F.col("lag") + 1), [*keys, "n", "lag"], "_x",
                       [list(range(1, most + 3))])
    gamma = F.when(F.col("se")[1].isNotNull(), F.col("coef")[1])
    return fits.select(*keys, "n", "lag", gamma.alias("gamma"), F.try_divide(gamma, F.col("se")[1]).alias("statistic"))


# --- ARIMA(p, 1, q) with drift by two regressions ------------------------------------------------

def arima_rows(df: DataFrame, keys: list[str], seq: str, value: str, p: int, q: int, depth: int = 12) -> DataFrame:
    """First differences ``x`` with ``past``: the p differences and q shocks before them.

    The shocks are the residuals ``e`` of an autoregression over ``depth`` differences (a fifth of the series if that
    is fewer), as in the method of Hannan and Rissanen.  Rows without a full past are left out, so all orders up to
    (p, q) are fitted to the same observations.
    """
    order = Window.partitionBy(*keys).orderBy(seq)
    diffs = df.where(F.col(value).isNotNull()).withColumn("x", F.col(value) - F.lag(value).over(order))
    rows, order = _numbered(diffs, keys, seq, "x")
    rows = rows.withColumn("_depth", F.least(F.lit(depth), F.floor(F.col("n") / 5)))
    lags = [F.when(F.col("_depth") >= i, F.lag("x", i).over(order)).otherwise(0.0) for i in range(1, depth + 1)]
    rows = rows.withColumn("_lags", F.array(*lags)).where(F.col("_at") > F.col("_depth"))
    long_fit = regressions(rows.withColumn("_x", F.concat(F.array("x"), "_lags")), keys, "_x",
                           [list(range(1, depth + 1))]).select(*keys, "intercept", "coef")
    rows = rows.join(long_fit, keys).withColumn("e", F.col("x") - F.col("intercept") - _dot("coef", "_lags"))
    past = F.array(*[F.lag("x", i).over(order) for i in range(1, p + 1)],
                   *[F.lag("e", i).over(order) for i in range(1, q + 1)])
    rows = rows.withColumn("past", past).where(F.forall("past", lambda v: v.isNotNull()))
    return rows.drop("_at", "_depth", "_lags", "n", "intercept", "coef")


@F.pandas_udf(T.BooleanType())
def _stationary(phi: pd.Series) -> pd.Series:
    return phi.map(lambda c: bool(np.all(np.abs(np.roots(np.concatenate([[1.0], -np.asarray(c)]))) < 1)))


def arima_fits(rows: DataFrame, keys: list[str], orders: list[tuple[int, int]], p: int, q: int) -> DataFrame:
    """Every (p, 1, q) order fitted to the rows of ``arima_rows``, ranked by AIC per observation.

    Orders whose differences wouldn't settle (``stationary`` is false) come last.
    """
    models = [[*range(1, a + 1), *range(p + 1, p + b + 1)] for a, b in orders]
    fits = regressions(rows.withColumn("_x", F.concat(F.array("x"), "past")), keys, "_x", models)
    n, k = F.col("n_rows"), F.col("p") + F.col("q") + 2  # drift and variance count as well
    fits = fits.withColumns({
        "p": F.array(*[F.lit(a) for a, _ in orders])[F.col("model")], "d": F.lit(1),
        "q": F.array(*[F.lit(b) for _, b in orders])[F.col("model")],
        "sigma2": F.col("rss") / n, "stationary": _stationary(F.slice("coef", 1, p))})
    fits = fits.withColumn("loglik", -n / 2 * (F.log(2 * math.pi * F.col("sigma2")) + 1))
    fits = fits.withColumns({
        "aic": (-2 * F.col("loglik") + 2 * k) / n,
        "aicc": (-2 * F.col("loglik") + 2 * k + F.try_divide(2 * k * (k + 1), F.greatest(n - k - 1, F.lit(1)))) / n,
        "bic": (-2 * F.col("loglik") + k * F.log(n)) / n})
    best_first = Window.partitionBy(*keys).orderBy(F.desc("stationary"), "aic", "p", "q")
    return fits.withColumn("rank", F.row_number().over(best_first)).drop("model", "se", "rss")


def arima_residuals(rows: DataFrame, fit: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the ``residual`` of their series' fit, and that in units of its standard deviation."""
    joined = rows.join(fit.select(*keys, "p", "q", "intercept", "coef", "sigma2"), keys)
    joined = joined.withColumn("residual", F.col("x") - F.col("intercept") - _dot("coef", "past"))
    return joined.withColumn("std_residual", F.try_divide(F.col("residual"), F.sqrt("sigma2"))).drop("coef", "intercept")


def arima_forecasts(rows: DataFrame, fit: DataFrame, keys: list[str], seq: str, value: str, p: int, q: int,
                    horizon: int) -> DataFrame:
    """Levels 1 to ``horizon`` steps ahead of every series, with standard errors: (keys..., h, forecast, se)."""
    recent = F.struct(F.col(value).alias("level"),
                      F.concat(F.array("x"), F.slice("past", 1, p)).alias("x"),
                      F.concat(F.array("e"), F.slice("past", p + 1, q)).alias("e"))
    last = rows.groupBy(*keys).agg(F.max_by(recent, seq).alias("_last")).select(*keys, "_last.*")
    state = last.join(fit.select(*keys, "intercept", "coef", "sigma2"), keys)
    schema = state.select(*keys).schema.add("h", T.IntegerType()).add("forecast", "double").add("se", "double")

    def ahead(batches):
        for batch in batches:
            out = []
            for s in batch.to_dict("records"):
                phi, theta = np.asarray(s["coef"][:p]), np.asarray(s["coef"][p:])
                x, e = list(s["x"])[::-1], list(s["e"])[::-1]
                level, weights, spread = s["level"], [], 0.0
                for h in range(horizon):
                    x.append(s["intercept"] + sum(phi[i] * x[-1 - i] for i in range(p))
                             + sum(theta[j] * e[-1 - j] for j in range(q)))
                    e.append(0.0)
                    level += x[-1]
                    # the weight of a shock h steps ago in today's difference; its sum is the weight in the level
                    weights.append(1.0 if h == 0 else sum(phi[i] * weights[h - 1 - i] for i in range(min(p, h)))
                                   + (theta[h - 1] if h <= q else 0.0))
                    spread += sum(weights) ** 2
                    out.append([*(s[k] for k in keys), h + 1, level, math.sqrt(s["sigma2"] * spread)])
            yield pd.DataFrame(out, columns=schema.names)

    return state.mapInPandas(ahead, schema)
