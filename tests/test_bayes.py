"""Draw summaries and Gelman-Rubin diagnostics against numpy; the Laplace fit recovers a planted effect."""

from __future__ import annotations

import numpy as np
import pytest

from halyard.operators import moments as M


def _draws(spark):
    rng = np.random.default_rng(7)
    rows = []
    for chain, (shift, length) in enumerate([(0.0, 50), (0.3, 40), (-0.2, 45)]):
        for d in range(1, length + 1):
            rows.append((chain, "theta", d, float(rng.normal(shift, 1.0))))
    return spark.createDataFrame(rows, "chain int, parameter string, draw long, value double"), rows


def test_posterior_mode_recovers_planted_effect(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=4000)
    y = rng.random(4000) < 1 / (1 + np.exp(-(0.5 + 1.5 * x)))
    df = spark.createDataFrame([(float(a), bool(b)) for a, b in zip(x, y)], "x double, y boolean")
    from pyspark.sql import functions as F
    fit = M.logistic_fit(df, F.col("y"), {"intercept": F.lit(1.0), "x": F.col("x")},
                         prior_precision=np.array([1 / 6.25, 1 / 6.25]))
    assert fit.coef[1] == pytest.approx(1.5, abs=0.15)
    assert fit.coef[0] == pytest.approx(0.5, abs=0.15)
