"""Models over the country panel against numpy fits of the same rows."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from halyard.functions import distributions as D
from halyard.plans import country, country_models
from halyard.sources.tables import read_table
from tests.helpers import folder

NAMES = ["adult_mortality", "bmi", "polio", "hiv_aids", "ln_gdp", "schooling"]


@pytest.fixture(scope="module")
def panel(spark):
    return country.clean_panel(read_table(spark, folder("sf0.01"), "country_health")).toPandas()


@pytest.fixture(scope="module")
def cases(panel):
    df = panel[panel.gdp > 0].assign(ln_gdp=lambda d: np.log(d.gdp)).dropna(subset=["life_expectancy", *NAMES])
    x = df[NAMES].to_numpy()
    return df.life_expectancy.to_numpy(), np.column_stack([np.ones(len(df)), (x - x.mean(0)) / x.std(0)])


def test_glm_reaches_a_flat_objective(spark, cases):
    y, x = cases
    rows = country_models.life_glm(spark, folder("sf0.01")).collect()
    assert len(rows) == 14
    for family in ("poisson", "gamma"):
        own = {r.term: r for r in rows if r.family == family}
        coef = np.array([own[t].coef for t in ["intercept", *NAMES]])
        m = np.exp(x @ coef)
        slope = x.T @ ((m - y) if family == "poisson" else (1 - y / m)) / len(y) + 0.1 * np.r_[0.0, coef[1:]]
        assert np.abs(slope).max() < 1e-5
        assert own["bmi"].n == len(y)
        assert own["bmi"].mse == pytest.approx(((y - m) ** 2).mean(), rel=1e-9)
        assert own["bmi"].r2 == pytest.approx(1 - ((y - m) ** 2).mean() / y.var(), rel=1e-9)


def residuals_of(y, x):
    return y - x @ np.linalg.lstsq(x, y, rcond=None)[0]


def test_assumptions(spark, cases):
    y, x = cases
    rows = {r.transformation: r for r in country_models.ols_assumptions(spark, folder("sf0.01")).collect()}

    def height(lam):
        z = np.log(y) if lam == 0 else (y**lam - 1) / lam
        return (lam - 1) * np.log(y).sum() - len(y) / 2 * math.log((residuals_of(z, x) ** 2).sum() / len(y))

    best = rows["box_cox"]["lambda"]
    assert height(best) >= max(height(best - 1e-3), height(best + 1e-3), *[height(v) for v in np.linspace(-4, 10, 29)])
    quantiles = np.array([NormalDist().inv_cdf((i - 0.375) / (len(y) + 0.25)) for i in range(1, len(y) + 1)])
    for r in rows.values():
        lam = r["lambda"]
        z = (y**lam - 1) / lam
        e = residuals_of(z, x)
        u, fitted = len(y) * e**2 / (e**2).sum(), z - e
        half = np.cov(u, fitted)[0, 1] ** 2 / fitted.var(ddof=1) * (len(y) - 1) / 2
        assert r.ncv_chi_square == pytest.approx(half, rel=1e-5)
        assert r.ncv_p_value == pytest.approx(D.chi2_sf(half, 1), rel=1e-3, abs=1e-12)
        assert r.normality == pytest.approx(np.corrcoef(np.sort(e), quantiles)[0, 1] ** 2, rel=1e-8)


def test_normality_tells_normal_from_skewed(spark):
    rng = np.random.default_rng(3)
    x, noise = rng.normal(size=2000), rng.normal(size=2000)
    found = []
    for error in (noise, np.exp(noise)):
        cases = spark.createDataFrame([(float(5 + a + e), 1.0, float(a)) for a, e in zip(x, error)], "y double, one double, x double")
        found.append(country_models.fit_checks(cases, 1.0, 1.0)["normality"])
    assert found[0] > 0.995 and found[1] < 0.9


def test_correspondence(spark, panel):
    rows = country_models.bmi_correspondence(spark, folder("sf0.01")).toPandas()
    for year, own in rows.groupby("year"):
        cases = panel[(panel.year == year) & panel.bmi.notna() & panel.status.isin(["Developed", "Developing"])]
        levels = np.select([cases.bmi < 18.5, cases.bmi <= 24.9, cases.bmi <= 39.9], [0, 1, 2], 3)
        table = np.array([[((cases.status == s) & (levels == v)).sum() for v in np.unique(levels)] for s in ("Developed", "Developing")])
        expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
        assert own.inertia.iloc[0] * table.sum() == pytest.approx(((table - expected) ** 2 / expected).sum())
        for _, side in own.groupby("variable"):
            assert (side.mass * side.coordinate).sum() == pytest.approx(0, abs=1e-12)
            assert (side.mass * side.coordinate**2).sum() == pytest.approx(own.inertia.iloc[0])
        assert own[own.level == "Developed"].coordinate.iloc[0] > 0


def test_correspondence_with_one_level():
    inertia, rows, _ = country_models.correspondence(np.array([[3.0, 5.0]]))
    assert inertia == pytest.approx(0) and np.allclose(rows, 0)
