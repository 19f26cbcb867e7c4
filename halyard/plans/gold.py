"""Monthly price series jobs: resampling, differences, autocorrelation, unit roots, ARIMA.

The jobs are written for many series keyed by ``series``; the gold price
table is one such series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators import timeseries as TS
from halyard.sources.tables import read_table

START = "1979-01-01"
ORDERS = [(1, 0), (2, 0), (3, 0), (0, 1), (0, 2), (2, 1)]
MOST_P, MOST_Q = 3, 2  # the highest orders among these
KEYS = ["series"]


def monthly(prices: DataFrame, start: str = START) -> DataFrame:
    return TS.monthly_mean(prices.withColumn("series", F.lit("gold")), KEYS, "Date", "Value", start)


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return monthly(read_table(spark, folder, "gold_prices"))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder).select("month", "seq", "n_obs", "value")


def difference(spark: SparkSession, folder: str) -> DataFrame:
    return TS.differences(_monthly(spark, folder), KEYS, "seq", "value").select("month", "value", "d1", "d2")


def _diffs(spark: SparkSession, folder: str) -> DataFrame:
    d = TS.differences(_monthly(spark, folder), KEYS, "seq", "value").where(F.col("d1").isNotNull())
    return d.select(*KEYS, (F.col("seq") - 1).alias("seq"), F.col("d1").alias("x"))


def acf_pacf(spark: SparkSession, folder: str, max_lag: int = 20) -> DataFrame:
    a = TS.acf(_diffs(spark, folder), KEYS, "seq", "x", max_lag)
    return TS.acf_pacf(a, KEYS).select("lag", "acf", "pacf", "bound")


def ljung_box(spark: SparkSession, folder: str, max_lag: int = 20) -> DataFrame:
    a = TS.acf(_diffs(spark, folder), KEYS, "seq", "x", max_lag)
    return TS.ljung_box(a, KEYS).select("lag", "q", "df", "p_value")


def adf(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-root statistics of the monthly level and of its first difference."""
    level = _monthly(spark, folder).select(F.lit("level").alias("series"), "seq", F.col("value").alias("x"))
    diff = _diffs(spark, folder).select(F.lit("diff1").alias("series"), "seq", "x")
    return TS.adf(level.unionByName(diff), KEYS, "seq", "x").select("series", "n", "lag", "gamma", "statistic")


def _arima(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the monthly differences with their past, and all fitted orders."""
    rows = TS.arima_rows(_monthly(spark, folder), KEYS, "seq", "value", MOST_P, MOST_Q)
    return rows, TS.arima_fits(rows, KEYS, ORDERS, MOST_P, MOST_Q)


def arima_select(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate orders with drift, all fitted to the same months, ranked by AIC per observation."""
    _, fits = _arima(spark, folder)
    return fits.select("rank", F.format_string("ARIMA(%d,1,%d)", "p", "q").alias("model"), "p", "d", "q", "n_rows",
                       "aic", "aicc", "bic", "sigma2", "loglik", "stationary")


def forecast(spark: SparkSession, folder: str, horizon: int = 12) -> DataFrame:
    """Forecast the chosen model ``horizon`` months ahead with standard errors and 95% bounds."""
    rows, fits = _arima(spark, folder)
    ahead = TS.arima_forecasts(rows, fits.where("rank = 1"), KEYS, "seq", "value", MOST_P, MOST_Q, horizon)
    last = _monthly(spark, folder).groupBy(*KEYS).agg(F.max("month").alias("_last"))
    return ahead.join(last, KEYS).select(
        "h", F.add_months("_last", F.col("h")).alias("month"), "forecast", "se",
        (F.col("forecast") - 1.959964 * F.col("se")).alias("lo95"),
        (F.col("forecast") + 1.959964 * F.col("se")).alias("hi95"))


def residual_checks(spark: SparkSession, folder: str, max_lag: int = 20) -> DataFrame:
    """What the chosen model leaves unexplained, and whether it still holds a pattern.

    Rows of kind ``residual`` hold a month's residual in standard deviations.  Rows of kind ``ljung_box`` hold the
    test statistic over lags 1 to ``at``, its degrees of freedom (reduced by p + q) and its p-value.
    """
    rows, fits = _arima(spark, folder)
    left = TS.arima_residuals(rows, fits.where("rank = 1"), KEYS).withColumn("n_terms", F.col("p") + F.col("q"))
    keys = [*KEYS, "n_terms"]
    tests = TS.ljung_box(TS.acf(left.select(*keys, "seq", "residual"), keys, "seq", "residual", max_lag), keys,
                         F.col("n_terms"))
    return left.select(F.lit("residual").alias("kind"), F.col("seq").alias("at"), "month",
                       F.col("std_residual").alias("value"), F.lit(None).cast("int").alias("df"),
                       F.lit(None).cast("double").alias("p_value")).unionByName(
        tests.select(F.lit("ljung_box").alias("kind"), F.col("lag").alias("at"), F.lit(None).cast("date").alias("month"),
                     F.col("q").alias("value"), "df", "p_value"))


MONTHLY_SERIES_SQL = """
SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS seq, n_obs, value
FROM (SELECT CAST(date_trunc('month', Date) AS DATE) AS month, count(Value) AS n_obs, avg(Value) AS value
      FROM gold_prices WHERE Date >= DATE '1979-01-01' GROUP BY 1)
"""

DIFFERENCE_SQL = f"""
WITH m AS ({MONTHLY_SERIES_SQL}), d AS (SELECT month, seq, value, value - lag(value) OVER (ORDER BY seq) AS d1 FROM m)
SELECT month, value, d1, d1 - lag(d1) OVER (ORDER BY seq) AS d2 FROM d
"""
