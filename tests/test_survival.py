"""Cox partial likelihood (Efron and Breslow ties) against a direct numpy maximisation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.operators import survival as S


def _loglik(beta, t, e, x, ties):
    eta = x @ beta
    r = np.exp(eta)
    ll = 0.0
    for tt in np.unique(t[e == 1]):
        dead = (t == tt) & (e == 1)
        risk = t >= tt
        d = dead.sum()
        ll += eta[dead].sum()
        for l_ in range(d):
            f = l_ / d if ties == "efron" else 0.0
            ll -= np.log(r[risk].sum() - f * r[dead].sum())
    return ll


def _newton(t, e, x, ties):
    b = np.zeros(x.shape[1])
    for _ in range(50):
        eps = 1e-5
        g = np.array([(_loglik(b + eps * np.eye(len(b))[i], t, e, x, ties)
                       - _loglik(b - eps * np.eye(len(b))[i], t, e, x, ties)) / (2 * eps) for i in range(len(b))])
        h = np.zeros((len(b), len(b)))
        for i in range(len(b)):
            for j in range(len(b)):
                ei, ej = eps * np.eye(len(b))[i], eps * np.eye(len(b))[j]
                h[i, j] = (_loglik(b + ei + ej, t, e, x, ties) - _loglik(b + ei - ej, t, e, x, ties)
                           - _loglik(b - ei + ej, t, e, x, ties) + _loglik(b - ei - ej, t, e, x, ties)) / (4 * eps * eps)
        step = np.linalg.solve(h, g)
        b = b - step
        if np.max(np.abs(step)) < 1e-9:
            break
    return b


@pytest.mark.parametrize("ties", ["efron", "breslow"])
def test_cox_matches_direct_maximisation(spark, ties):
    rng = np.random.default_rng(5)
    n = 120
    x = rng.normal(size=(n, 2))
    t = np.ceil(rng.exponential(10 / np.exp(0.7 * x[:, 0] - 0.4 * x[:, 1]))).astype(int)  # integer times: many ties
    e = (rng.random(n) < 0.7).astype(int)
    df = spark.createDataFrame([(int(a), int(b), float(c), float(d)) for a, b, c, d in zip(t, e, x[:, 0], x[:, 1])],
                               "time long, event int, x1 double, x2 double").repartition(3)
    res = S.cox_fit(df, "time", "event", {"x1": F.col("x1"), "x2": F.col("x2")}, ties=ties)
    want = _newton(t, e, x - x.mean(axis=0), ties)
    np.testing.assert_allclose(res.coef, want, rtol=1e-5, atol=1e-7)
    assert res.loglik == pytest.approx(_loglik(want, t, e, x - x.mean(axis=0), ties), rel=1e-9)
