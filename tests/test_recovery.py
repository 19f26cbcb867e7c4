"""Recovery models against numpy computations and planted effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from halyard.functions import distributions as D
from halyard.plans import recovery
from tests.helpers import folder


@pytest.fixture(scope="module")
def cohort():
    df = pd.read_parquet(f"{folder('sf0.1')}/rehab_cohort.parquet").astype(float)
    return df.where((df != -9) | (df.columns == "CASEID"))


def test_posterior_effects(spark, cohort):
    got = recovery.patient_posterior_effects(spark, folder("sf0.1")).toPandas().set_index("CASEID")
    assert len(got) == len(cohort)
    known = cohort.dropna(subset=list(recovery.PROFILE.values())).set_index("CASEID")
    assert got.loc[~got.index.isin(known.index)].isna().all(axis=None)
    draws = pd.read_parquet(f"{folder('sf0.1')}/effect_draws.parquet").drop_duplicates()
    wide = draws.pivot(index=["chain", "draw"], columns="parameter", values="value").dropna(subset=[*recovery.BASELINE, *recovery.EFFECT])
    age, stay = ((known[c] - known[c].mean()) / known[c].std() for c in ("AGE_CAT", "LOS"))
    for case in known.index[::97]:
        a, s = age[case], stay[case]
        h, d, c = (known.loc[case, f"COMORB_{x}"] for x in ("HYPERTENSION", "DIABETES", "HEART"))
        effect = wide.b_trt + wide.b_trt_age * a + wide.b_trt_hypertension * h + wide.b_trt_diabetes * d
        base = wide.b_intercept + wide.b_age * a + wide.b_los * s + wide.b_hypertension * h + wide.b_diabetes * d + wide.b_heart * c
        expected = [effect.mean(), effect.std(), *effect.quantile([0.025, 0.975]), (effect > 0).mean(), (1 / (1 + np.exp(-base))).mean()]
        assert got.loc[case, recovery.SUMMARY].tolist() == pytest.approx(expected, rel=1e-9)


def test_posterior_effects_without_draws(spark):
    draws = spark.createDataFrame([(1, 1, "b_trt", 0.5)], "chain bigint, draw bigint, parameter string, value double")
    rows = recovery.posterior_effects(recovery.patients(spark, folder("sf0.001")), draws).collect()
    assert rows and all(r.effect_mean is None for r in rows)


def test_gibbs_regression(spark, cohort, tmp_path):
    rows = {r.parameter: r for r in recovery.bayes_regression(spark, folder("sf0.1"), str(tmp_path)).collect()}
    df = cohort.dropna(subset=["FIMTOTAL_F", *recovery.REGRESSORS])
    scaled = df[recovery.REGRESSORS].copy()
    scaled.iloc[:, 1:] = ((scaled - scaled.mean()) / scaled.std()).iloc[:, 1:]
    x, y = np.column_stack([np.ones(len(df)), scaled]), df.FIMTOTAL_F.to_numpy()
    tau = 1 / (y - x @ np.linalg.lstsq(x, y, rcond=None)[0]).var(ddof=x.shape[1])
    cov = np.linalg.inv(tau * x.T @ x + np.eye(x.shape[1]) / 1000)
    for name, mean, sd in zip(["intercept", *recovery.REGRESSORS], cov @ (tau * x.T @ y), np.sqrt(np.diag(cov))):
        assert abs(rows[name].mean - mean) < 0.05 * sd
        assert rows[name].sd == pytest.approx(sd, rel=0.03)
        assert abs(rows[name].q025 - (mean - 1.96 * sd)) < 0.1 * sd
    assert rows["sigma"].mean == pytest.approx(tau**-0.5, rel=0.01)
    assert spark.read.parquet(f"{tmp_path}/rehab_regression_draws").count() == 4 * 5000 * 7


def test_followup_prediction(spark, cohort):
    got = recovery.followup_prediction(spark, folder("sf0.1")).toPandas().set_index("CASEID")
    df = cohort.dropna(subset=["FIMTOTAL_F", *recovery.SCORE_TERMS])
    x, y = np.column_stack([np.ones(len(df)), df[recovery.SCORE_TERMS]]), df.FIMTOTAL_F.to_numpy()
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    free = len(y) - x.shape[1]
    error = ((y - x @ coef) ** 2).sum() / free
    asked = cohort[cohort.FIMTOTAL_F.isna()].set_index("CASEID")
    assert sorted(got.index) == sorted(asked.index)
    new = np.column_stack([np.ones(len(asked)), asked[recovery.SCORE_TERMS]])
    half = D.t_ppf(0.975, free) * np.sqrt(error * (1 + np.einsum("ij,jk,ik->i", new, np.linalg.inv(x.T @ x), new)))
    own = got.loc[asked.index]
    np.testing.assert_allclose(own.predicted, new @ coef, rtol=1e-8)
    np.testing.assert_allclose(own.high - own.predicted, half, rtol=1e-8)
    np.testing.assert_allclose(own.predicted - own.low, half, rtol=1e-8)


def test_leaderboard(spark, cohort, tmp_path):
    rows = recovery.recovery_leaderboard(spark, folder("sf0.1"), str(tmp_path)).toPandas().set_index("model")
    held = pd.read_parquet(f"{tmp_path}/rehab_recovery_predictions")
    assert 0.15 < rows.n_test.iloc[0] / cohort.FIMTOTAL_F.notna().sum() < 0.25 and rows.n_test.nunique() == 1
    assert rows.loc["mean", "r2"] <= 0 and (rows.loc[["linear", "forest", "boosted"], "r2"] >= 0.7).all()
    for name, own in held.groupby("model"):
        gap = own.prediction - own.label
        assert rows.loc[name, "mse"] == pytest.approx((gap**2).mean()) and rows.loc[name, "mae"] == pytest.approx(gap.abs().mean())
        assert rows.loc[name, "r2"] == pytest.approx(1 - (gap**2).sum() / ((own.label - own.label.mean()) ** 2).sum())
        assert rows.loc[name, "rmsle"] == pytest.approx(np.sqrt(((np.log1p(own.prediction.clip(0)) - np.log1p(own.label)) ** 2).mean()))
    assert sorted(rows["rank"]) == [1, 2, 3, 4, 5] and rows.sort_values("rank").rmse.is_monotonic_increasing


def test_effects_are_recovered(spark):
    """Cases made up for the test: treatment helps those with a high x by 6 points, and in the second scenario nobody."""
    rng = np.random.default_rng(4)
    x, z, t = rng.uniform(size=4000), rng.normal(size=4000), rng.integers(0, 2, 4000)
    scenarios = {}
    for name, effect in (("planted", 6.0), ("none", 0.0)):
        truth = np.where(x > 0.5, effect, 0.0)
        table = pd.DataFrame({"id": np.arange(4000), "treated": t, "true_effect": truth, "x": x, "z": z})
        scenarios[name] = spark.createDataFrame(table.assign(outcome=20 + 5 * z + truth * t + rng.normal(size=4000) * 4))
    rows = {r.scenario: r for r in recovery.effect_recovery(scenarios, ["x", "z"]).collect()}
    assert rows["planted"].correlation > 0.85 and rows["none"].correlation is None
    for r in rows.values():
        assert r.n == 4000 and abs(r.mean_predicted - r.mean_true) < 0.6 and r.coverage > 0.75
