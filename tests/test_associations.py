"""Associations of clinical columns, scale reliability and the spam threshold curve against pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from halyard.plans import country, liver, sms
from tests.helpers import folder


def close(a, b):
    return (a is None or a != a) and (b is None or b != b) or a == pytest.approx(b, abs=1e-8)


def plain_association(df, a, b, categorical):
    kinds = [("binary" if df[c].nunique() == 2 else "categorical") if c in categorical else "numeric" for c in (a, b)]
    if "constant" in [("constant" if df[c].nunique() < 2 else "") for c in (a, b)]:
        return None
    if "numeric" in kinds and "categorical" not in kinds:
        code = lambda c: df[c].rank(method="dense") if c in categorical else df[c].astype(float)
        return np.corrcoef(code(a), code(b))[0, 1]
    if "numeric" in kinds:
        level, value = (a, b) if b not in categorical else (b, a)
        mean = df.groupby(level)[value].transform("mean")
        return ((mean - df[value].mean()) ** 2).sum() / ((df[value] - df[value].mean()) ** 2).sum()
    seen = pd.crosstab(df[a], df[b]).to_numpy()
    wanted = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / len(df)
    return np.sqrt(((seen - wanted) ** 2 / wanted).sum() / len(df) / (min(seen.shape) - 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mixed_association(spark, scale):
    df = pd.read_parquet(f"{folder(scale)}/liver_cases.parquet").drop(columns="ID")
    df["Status"] = df["Status"].str.strip(" ").str.upper()
    df = df.dropna()
    categorical = {c for c in df if df[c].dtype == object or pd.api.types.is_string_dtype(df[c])} | {"Stage"}
    rows = liver.mixed_association(spark, folder(scale)).collect()
    assert len({(r.col_a, r.col_b) for r in rows}) == len(rows) == len(df.columns) * (len(df.columns) - 1)
    for r in rows:
        assert r.n == len(df)
        assert close(r.value, plain_association(df, r.col_a, r.col_b, categorical)), r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_correlation(spark, scale):
    df = pd.read_parquet(f"{folder(scale)}/liver_cases.parquet").drop(columns="ID")
    flags = df.isna().astype(float)
    gaps = [c for c in df if 0 < flags[c].sum() < len(df)]
    wanted = {(a, b, "flag"): (flags[a], flags[b]) for a in gaps for b in gaps if a != b}
    for b in df.select_dtypes("number"):
        own = df[b].notna()
        wanted |= {(a, b, "value"): (flags[a][own], df[b][own].astype(float)) for a in gaps if a != b}
    rows = liver.missing_correlation(spark, folder(scale)).collect()
    assert {(r.null_col, r.other_col, r.kind) for r in rows} == set(wanted) and len(rows) == len(wanted)
    for r in rows:
        x, y = wanted[r.null_col, r.other_col, r.kind]
        constant = x.nunique() < 2 or y.nunique() < 2
        assert r.n == len(x) and close(r.correlation, None if constant else np.corrcoef(x, y)[0, 1]), r


def test_scale_reliability(spark):
    panel = country.panel_clean(spark, folder("sf0.01")).select(*country.INDICATORS).toPandas().dropna()
    z = (panel - panel.mean()) / panel.std()
    first = np.linalg.svd(z.to_numpy(), full_matrices=False)[2][0]
    first = first * np.sign(first.sum())
    alpha = lambda x: x.shape[1] / (x.shape[1] - 1) * (1 - x.var().sum() / x.sum(axis=1).var())
    keyed = z * np.where(first < 0, -1, 1)
    rows = country.scale_reliability(spark, folder("sf0.01")).collect()
    assert [r.indicator for r in rows] == country.INDICATORS
    for i, r in enumerate(rows):
        rest = keyed.drop(columns=r.indicator)
        assert r.reversed == (first[i] < 0)
        assert close(r.alpha, alpha(keyed)) and close(r.alpha_without, alpha(rest))
        assert close(r.item_rest_r, np.corrcoef(keyed[r.indicator], rest.sum(axis=1))[0, 1])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spam_threshold_curve(spark, scale):
    rows = sms.spam_threshold_curve(spark, folder(scale)).orderBy("threshold").collect()
    total = len(pd.read_parquet(f"{folder(scale)}/sms_messages.parquet"))
    assert [r.threshold for r in rows] == [i / 100 for i in range(101)]
    assert len({(r.n_test, r.tp + r.fn) for r in rows}) == 1 and rows[0].fn == 0 and rows[0].tp + rows[0].fp == rows[0].n_test
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))
    if total >= 1000:
        assert 0.15 * total <= rows[0].n_test <= 0.25 * total
        assert rows[50].precision >= 0.8 and rows[50].recall >= 0.7
