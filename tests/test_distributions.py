"""Tails against closed forms and known quantiles."""

from __future__ import annotations

import math

import pytest

from halyard.functions import distributions as D


@pytest.mark.parametrize("x", [1e-8, 0.3, 2.0, 9.5, 80.0, 900.0])
def test_chi_square(x):
    assert D.chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-10)
    assert D.chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
    assert D.chi2_sf(x, 6) == pytest.approx(math.exp(-x / 2) * (1 + x / 2 + x * x / 8), rel=1e-10)


@pytest.mark.parametrize("t", [1e-6, 0.4, 1.96, 12.0, 1e4])
def test_student_t(t):
    assert D.t_two_sided(t, 1) == pytest.approx(2 * math.atan2(1, t) / math.pi, rel=1e-10)
    assert D.t_two_sided(-t, 2) == pytest.approx(2 / (2 + t * t) / (1 + t / math.sqrt(2 + t * t)), rel=1e-10)
    assert D.t_two_sided(t, 1e12) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-6, abs=1e-300)


@pytest.mark.parametrize("f", [1e-6, 0.7, 3.0, 55.0])
def test_f_law(f):
    for df in (1, 7, 400, 10**7):
        assert D.f_sf(f, 2, df) == pytest.approx(math.exp(-df / 2 * math.log1p(2 * f / df)), rel=1e-6)
        assert D.f_sf(f, 1, df) == pytest.approx(D.t_two_sided(math.sqrt(f), df), rel=1e-6)
        assert D.f_sf(f, df, 3) == pytest.approx(1 - D.f_sf(1 / f, 3, df), abs=1e-7)


def test_large_degrees_of_freedom():
    assert D.chi2_sf(1e6, 1e6) == pytest.approx(0.5, abs=3e-4)
    assert D.chi2_sf(1e6 - 20000, 1e6) == pytest.approx(1, abs=1e-9)


def test_quantiles_and_unknown_values():
    assert D.t_ppf(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-10)
    assert D.t_ppf(0.025, 1) == pytest.approx(-12.706204736432095, rel=1e-10)
    assert D.norm_ppf(0.975) == pytest.approx(1.959963984540054, rel=1e-12)
    assert D.chi2_sf(None, 1) is None and D.t_two_sided(math.nan, 3) is None and D.f_sf(1.0, 0, 3) is None


def test_columns(spark):
    rows = spark.createDataFrame([(3.84, 1.0), (None, 1.0)], "x double, df double")
    found = rows.select(D.chi2_sf_col("x", "df")).collect()
    assert found[0][0] == pytest.approx(D.chi2_sf(3.84, 1)) and found[1][0] is None
