"""Unit-root tests and ARIMA models against direct numpy regressions and simulated series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.operators import timeseries as TS
from halyard.plans import gold
from tests.helpers import folder

KEYS = ["series"]
SCHEMA = "series string, seq int, value double"


def _series(spark, values: dict):
    return spark.createDataFrame([(name, i + 1, None if v is None else float(v)) for name, vals in values.items()
                                  for i, v in enumerate(vals)], SCHEMA)


def _adf_direct(y: np.ndarray) -> tuple[int, float, float]:
    n = len(y)
    k = int((n - 1) ** (1 / 3))
    d = np.diff(y)
    x = np.array([[1.0, t, y[t]] + [d[t - i] for i in range(1, k + 1)] for t in range(k, n - 1)])
    target = d[k:]
    b = np.linalg.lstsq(x, target, rcond=None)[0]
    rest = target - x @ b
    cov = rest @ rest / (len(target) - x.shape[1]) * np.linalg.inv(x.T @ x)
    return k, b[2], b[2] / np.sqrt(cov[2, 2])


def test_unit_root_statistics_of_series_of_different_length(spark):
    rng = np.random.default_rng(1)
    values = {"walk": np.cumsum(rng.normal(size=300)) + 1000, "noise": rng.normal(size=70), "constant": np.ones(40)}
    out = {r["series"]: r for r in TS.adf(_series(spark, values), KEYS, "seq", "value").collect()}
    for name in ("walk", "noise"):
        lag, gamma, statistic = _adf_direct(values[name])
        got = out[name]
        assert (got["n"], got["lag"]) == (len(values[name]), lag)
        assert got["gamma"] == pytest.approx(gamma, rel=1e-6)
        assert got["statistic"] == pytest.approx(statistic, rel=1e-6)
    assert out["constant"]["statistic"] is None


def test_unit_root_statistics_of_gold(spark):
    out = {r["series"]: r for r in gold.adf(spark, folder("sf0.01")).collect()}
    y = np.array([r["value"] for r in gold.monthly_series(spark, folder("sf0.01")).orderBy("seq").collect()])
    for name, series in (("level", y), ("diff1", np.diff(y))):
        lag, gamma, statistic = _adf_direct(series)
        assert (out[name]["n"], out[name]["lag"]) == (len(series), lag)
        assert out[name]["gamma"] == pytest.approx(gamma, rel=1e-6)
        assert out[name]["statistic"] == pytest.approx(statistic, rel=1e-6)


def _simulated(n: int, phi: list[float], theta: list[float], drift: float, seed: int) -> np.ndarray:
    e = np.random.default_rng(seed).normal(size=n + 50)
    x = np.zeros(n + 50)
    for t in range(3, n + 50):
        x[t] = sum(p * x[t - 1 - i] for i, p in enumerate(phi)) + e[t] + sum(q * e[t - 1 - i] for i, q in enumerate(theta))
    return 100 + np.cumsum(x[50:] + drift)


def test_orders_share_their_observations_and_the_true_one_wins(spark):
    values = {"ar": _simulated(3000, [0.5, -0.4], [], 0.2, 2), "ma": _simulated(3000, [], [0.6], 0.0, 3)}
    df = _series(spark, values)
    rows = TS.arima_rows(df, KEYS, "seq", "value", 3, 2)
    fits = TS.arima_fits(rows, KEYS, gold.ORDERS, 3, 2).cache()
    assert fits.count() == 2 * len(gold.ORDERS)
    assert fits.groupBy("series").agg(F.count_distinct("n_rows")).collect()[0][1] == 1
    best = {r["series"]: r for r in fits.where("rank = 1").collect()}
    true = {(r["series"], r["p"], r["q"]): r for r in fits.collect()}
    ar, ma = true["ar", 2, 0], true["ma", 0, 1]
    assert ar["coef"][:2] == pytest.approx([0.5, -0.4], abs=0.05)
    assert ma["coef"][3] == pytest.approx(0.6, abs=0.06)
    assert ar["sigma2"] == pytest.approx(1.0, abs=0.08) and ma["sigma2"] == pytest.approx(1.0, abs=0.08)
    assert ar["aic"] == pytest.approx(best["ar"]["aic"], abs=0.003)
    assert ma["aic"] == pytest.approx(best["ma"]["aic"], abs=0.003)
    assert true["ar", 1, 0]["aic"] > ar["aic"] + 0.05


def test_forecasts_follow_the_fitted_recursion(spark):
    y = _simulated(400, [0.7], [], 0.5, 4)
    rows = TS.arima_rows(_series(spark, {"s": y}), KEYS, "seq", "value", 1, 1)
    fit = TS.arima_fits(rows, KEYS, [(1, 0)], 1, 1)
    got = TS.arima_forecasts(rows, fit, KEYS, "seq", "value", 1, 1, 30).orderBy("h").collect()
    f = fit.first()
    x, level, want = y[-1] - y[-2], y[-1], []
    for _ in range(30):
        x = f["intercept"] + f["coef"][0] * x
        level += x
        want.append(level)
    assert [r["forecast"] for r in got] == pytest.approx(want)
    weights = np.cumsum(f["coef"][0] ** np.arange(30))
    assert [r["se"] for r in got] == pytest.approx(list(np.sqrt(f["sigma2"] * np.cumsum(weights ** 2))))


def test_gold_jobs_agree_on_the_chosen_model(spark):
    sf = folder("sf0.01")
    ranked = gold.arima_select(spark, sf).orderBy("rank").collect()
    assert len(ranked) == len(gold.ORDERS) and len({r["n_rows"] for r in ranked}) == 1
    ahead = gold.forecast(spark, sf).orderBy("h").collect()
    assert len(ahead) == 12 and all(r["lo95"] < r["forecast"] < r["hi95"] for r in ahead)
    assert [r["se"] for r in ahead] == sorted(r["se"] for r in ahead)
    checks = gold.residual_checks(spark, sf).collect()
    left = np.array([r["value"] for r in checks if r["kind"] == "residual"])
    assert len(left) == ranked[0]["n_rows"]
    assert left.mean() == pytest.approx(0, abs=1e-6) and left.std() == pytest.approx(1, abs=1e-6)
    tests = sorted((r for r in checks if r["kind"] == "ljung_box"), key=lambda r: r["at"])
    terms = ranked[0]["p"] + ranked[0]["q"]
    assert [r["df"] for r in tests] == [lag - terms for lag in range(1, 21)]
    r1 = (left[1:] @ left[:-1]) / (left @ left)
    n = len(left)
    assert tests[0]["value"] == pytest.approx(n * (n + 2) * r1 ** 2 / (n - 1), rel=1e-6)


def test_short_and_empty_series(spark):
    short = _series(spark, {"short": [1, 2, 4, 3, None, 5, 6, 8], "one": [1.0]})
    rows = TS.arima_rows(short, KEYS, "seq", "value", 1, 1)
    assert [r["series"] for r in TS.arima_fits(rows, KEYS, [(1, 0)], 1, 1).collect()] == ["short"]
    empty = short.where("series = 'none'")
    assert TS.adf(empty, KEYS, "seq", "value").count() == 0
    assert TS.arima_fits(TS.arima_rows(empty, KEYS, "seq", "value", 1, 1), KEYS, [(1, 0)], 1, 1).count() == 0
