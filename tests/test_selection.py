"""Stepwise selection and Cox tests against plain numpy fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from halyard.plans import liver_tests, selection
from tests.helpers import folder


def deviance(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.pinv(x.T @ (x * (p * (1 - p))[:, None])) @ (x.T @ (y - p))
    eta = x @ b
    return 2 * (np.logaddexp(0, eta) - y * eta).sum()


def test_stepwise_selection(spark):
    """Rows made up for the test: two terms matter, one copies another, and one text column has a single level."""
    rng = np.random.default_rng(8)
    n = 1500
    df = pd.DataFrame({c: rng.normal(size=n).round(3) for c in selection.NUMERIC})
    for c in selection.CATEGORICAL:
        df[c] = rng.choice(["a", "b", "c"], n)
    df["pdays"], df["loan"] = 2 * df["age"] + 1, "only"
    df["y"] = np.where(rng.uniform(size=n) < 1 / (1 + np.exp(-(df.age + 1.2 * (df.job == "b") - 0.5))), "yes", "no")
    table, places = selection.design(spark.createDataFrame(df))
    steps = selection.stepwise(table, places)

    y = (df.y == "yes").to_numpy(float)
    blocks = {c: df[[c]].to_numpy() for c in selection.NUMERIC}
    blocks |= {c: np.column_stack([df[c] == v for v in sorted(df[c].unique())[1:]] or [np.zeros(n)]).astype(float) for c in selection.CATEGORICAL}

    def aic(terms):
        x = np.column_stack([np.ones(n), *[blocks[t] for t in sorted(terms)]])
        return deviance(x, y) + 2 * np.linalg.matrix_rank(x)

    now = set(places)
    assert steps[0]["aic"] == pytest.approx(aic(now), abs=1e-5)
    for step in steps[1:]:
        now = now ^ {step["term"]}
        assert step["aic"] == pytest.approx(aic(now), abs=1e-5) and step["n_terms"] == len(now)
        assert step["action"] == ("add" if step["term"] in now else "drop")
    assert all(aic(now ^ {t}) > aic(now) - 0.002 for t in places)
    assert {"job", "age", "pdays"} <= now  # dropping one of two equal terms changes neither deviance nor rank
    assert steps[-1]["aic"] < steps[0]["aic"] - 5


def test_separated_outcome(spark):
    """A term that separates the outcome has no finite fit; its deviance is the limit, 0."""
    rows = [(float(i > 20), 1.0, float(i > 20), float(i % 7)) for i in range(60)]
    steps = selection.stepwise(spark.createDataFrame(rows, "y double, x0 double, x1 double, x2 double"), {"split": [1], "other": [2]})
    assert [s["term"] for s in steps] == [None, "other"] and steps[-1]["aic"] == pytest.approx(4, abs=1e-5)


def plain_cox(time, event, x):
    """Log-likelihood, gradient and information with Breslow ties, by one loop over the events."""
    def parts(b):
        r = np.exp(x @ b)
        total, g, h = 0.0, np.zeros(len(b)), np.zeros((len(b), len(b)))
        for t in np.unique(time[event == 1]):
            risk, own = time >= t, (time == t) & (event == 1)
            mean = (r[risk] @ x[risk]) / r[risk].sum()
            total += (x[own] @ b).sum() - own.sum() * np.log(r[risk].sum())
            g += x[own].sum(0) - own.sum() * mean
            h += own.sum() * ((x[risk].T * r[risk]) @ x[risk] / r[risk].sum() - np.outer(mean, mean))
        return total, g, h

    b = np.zeros(x.shape[1])
    start = parts(b)
    for _ in range(25):
        _, g, h = parts(b)
        b = b + np.linalg.solve(h, g)
    return b, start, parts(b)


def test_cox_tests(spark):
    rows = {r.test: r for r in liver_tests.cox_tests(spark, folder("sf0.1")).collect()}
    df = pd.read_parquet(f"{folder('sf0.1')}/liver_cases.parquet")
    status = df.Status.str.strip().str.upper()
    df = df[status.isin(["D", "C", "CL"]) & df.N_Days.notna() & df.Drug.notna()].assign(event=(status == "D").astype(int))
    df = df.sort_values(["Bilirubin", "ID"]).reset_index(drop=True)
    sizes = [len(df) // 3 + (i < len(df) % 3) for i in range(3)]
    bins, t = np.repeat([1, 2, 3], sizes), (df.Drug == "Active").to_numpy(float)
    x = np.column_stack([t, bins == 2, bins == 3, t * (bins == 2), t * (bins == 3)]).astype(float)
    b, (ll0, g0, h0), (ll, _, h) = plain_cox(df.N_Days.to_numpy(), df.event.to_numpy(), x)
    cov = np.linalg.inv(h)
    wald = lambda at: b[at] @ np.linalg.solve(cov[np.ix_(at, at)], b[at])
    expected = {"likelihood_ratio": 2 * (ll - ll0), "score": g0 @ np.linalg.solve(h0, g0), "wald": wald([0, 1, 2, 3, 4]),
                "type3_drug": wald([0]), "type3_tertile": wald([1, 2]), "type3_interaction": wald([3, 4])}
    assert {t: r.chi_square for t, r in rows.items()} == pytest.approx(expected, rel=1e-5)
    assert rows["wald"].n == len(df) and rows["wald"].aic == pytest.approx(-2 * ll + 10) and rows["wald"].aic_null == pytest.approx(-2 * ll0)
