"""Imputation rounds, the L1 selection, the proportional-hazards test and clusters of few tickers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halyard.operators import survival as S
from halyard.plans import country, liver, stock
from tests.helpers import folder


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory):
    """A folder with made-up cases: every lab follows one hidden severity, edema too; one lab has no value."""
    rng = np.random.default_rng(5)
    n = 600
    severity = rng.normal(size=n)
    df = pd.DataFrame({"ID": np.arange(n), "N_Days": rng.integers(1, 4000, n), "Status": "D"})
    for i, c in enumerate(liver.LABS):
        df[c] = 50 + (i + 1) * severity + rng.normal(scale=0.05, size=n)
    for c in liver.FOREST_CATEGORICAL:
        df[c] = np.where(severity > 0, "Y", "N")
    truth = df.copy()
    for i, c in enumerate(["Bilirubin", "Copper", "Edema"]):
        df[c] = df[c].where(np.arange(n) % 5 != i, None)
    df["Platelets"] = np.nan
    path = str(tmp_path_factory.mktemp("cases"))
    table = spark.createDataFrame(df.astype(object).where(df.notna(), None).to_dict("records"), ", ".join(
        f"{c} {'long' if c in ('ID', 'N_Days') else 'double' if c in liver.LABS else 'string'}" for c in df))
    table.write.mode("overwrite").parquet(f"{path}/liver_cases.parquet")
    return path, truth.set_index("ID")


def test_regression_rounds_recover_missing_labs(spark, cases):
    path, truth = cases
    got = liver.iterative_impute(spark, path).toPandas().set_index("ID").sort_index()
    assert len(got) == len(truth)
    for i, c in enumerate(["Bilirubin", "Copper"]):
        gap = got.index % 5 == i
        assert (got[f"{c}_imputed"] == gap).all()
        assert np.abs(got[c] - truth[c])[gap].max() < 0.5
        assert (got[c] == truth[c])[~gap].all()
    assert got["Platelets"].isna().all()


def test_forest_rounds_return_the_filled_table(spark, cases):
    path, truth = cases
    got = liver.forest_impute(spark, path, rounds=2).toPandas().set_index("ID").sort_index()
    assert len(got) == len(truth)
    gap = got.index % 5 == 0
    assert (got["Bilirubin"] == truth["Bilirubin"])[~gap].all() and got["Bilirubin"].notna().all()
    assert np.abs(got["Bilirubin"] - truth["Bilirubin"])[gap].mean() < 0.3
    assert (got["Edema"] == truth["Edema"]).mean() > 0.97
    assert got["Platelets"].isna().all()
    first = got.iloc[0]
    assert sorted(first["imputed"]) == ["Bilirubin"]
    assert 0 < dict(first["nrmse"])["Copper"] < 0.4 and dict(first["misclassified_share"])["Edema"] < 0.1


def test_hazards_test_uses_the_covariance_of_the_terms(spark):
    rng = np.random.default_rng(6)
    n = 400
    a = rng.normal(size=n)
    x = np.column_stack([a, 0.8 * a + 0.6 * rng.normal(size=n)])
    t = np.ceil(rng.exponential(200 * np.exp(-0.5 * x[:, 0])))
    e = (rng.random(n) < 0.8).astype(int)
    df = spark.createDataFrame([(float(t[i]), int(e[i]), float(x[i, 0]), float(x[i, 1])) for i in range(n)],
                               "t double, e int, a double, b double")
    terms = {"a": F.col("a"), "b": F.col("b")}
    fit = S.cox_fit(df, "t", "e", terms, ties="breslow")
    w = np.exp(x @ fit.coef)
    left = np.array([x[i] - w[t >= t[i]] @ x[t >= t[i]] / w[t >= t[i]].sum() for i in range(n) if e[i]])
    g = t[e == 1] - t[e == 1].mean()
    u, scale = g @ left, g @ g
    out = {r["term"]: r for r in S.proportional_hazards(df, "t", "e", terms)}
    assert out["GLOBAL"]["chi2"] == pytest.approx(len(g) * u @ fit.cov @ u / scale, rel=1e-5)
    for i, name in enumerate("ab"):
        assert out[name]["chi2"] == pytest.approx(len(g) * (fit.cov @ u)[i] ** 2 / fit.cov[i, i] / scale, rel=1e-5)
        assert out[name]["rho"] == pytest.approx(np.corrcoef(g, (left @ fit.cov)[:, i])[0, 1], abs=1e-5)


def test_more_clusters_than_tickers(spark):
    sf = folder("sf0.01")
    rows = stock.elbow(spark, sf).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 21))
    assert rows[-1]["inertia"] == pytest.approx(0, abs=1e-9)
    tickers = spark.read.parquet(f"{sf}/stock_bars.parquet").select("ticker").distinct().count()
    assert stock.cluster_series(spark, sf).agg(F.sum("n_tickers")).first()[0] == tickers


def test_clean_panel_comes_with_its_missing_profile(spark, tmp_path):
    panel = country.panel_clean(spark, folder("sf0.01"), str(tmp_path))
    written = [p for p in tmp_path.rglob("*_missing") if p.is_dir()]
    assert len(written) == 1 and panel.count() > 0
    assert spark.read.parquet(str(written[0])).count() == country.missing_before_after(spark, folder("sf0.01")).count()
