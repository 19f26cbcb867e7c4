"""Tail probabilities and quantiles of the normal, Student t, chi-square and F laws.

Tails are evaluated on aggregated statistics, a handful of numbers for each test, never on input rows. A tail is the
integral of the density from the statistic to infinity, taken by the double exponential rule: the distance from the lower
end runs through exp(pi / 2 * sinh(s)) at even steps of s, which resolves both a sharp lower end and a long tail.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

STEP = 1 / 512
_S = np.arange(-4.5, 4.5, STEP)
_DISTANCE = np.exp(math.pi / 2 * np.sinh(_S))
_WIDTH = _DISTANCE * math.pi / 2 * np.cosh(_S) * STEP
#: Beyond this argument the ratio of two gamma functions is taken from its expansion, which then is the more exact.
LARGE = 1e5


def known(*values) -> bool:
    return all(v is not None and not math.isnan(v) for v in values)


def tail(log_density: Callable[[np.ndarray], np.ndarray], start: float, spread: float) -> float:
    """Integral of a density from ``start`` to infinity; ``spread`` is about its standard deviation."""
    with np.errstate(over="ignore", under="ignore", invalid="ignore"):
        values = np.exp(log_density(start + spread * _DISTANCE)) * _WIDTH
    return min(1.0, float(spread * np.nansum(values)))


def log_gamma_ratio(x: float, more: float) -> float:
    """ln(gamma(x + more) / gamma(x))."""
    if x < LARGE or more > math.sqrt(x):
        return math.lgamma(x + more) - math.lgamma(x)
    return more * math.log(x) + more * (more - 1) / (2 * x)


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def norm_two_sided(z):
    """Two-sided normal p-value of a z statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0)) if known(z) else None


def norm_ppf(p: float) -> float:
    return NormalDist().inv_cdf(p)


def chi2_sf(x, df):
    """Upper tail of chi-square with df degrees of freedom."""
    if not known(x, df) or df <= 0:
        return None
    if x <= 0:
        return 1.0
    half = df / 2
    constant = half * math.log(2) + math.lgamma(half)
    return tail(lambda u: (half - 1) * np.log(u) - u / 2 - constant, x, math.sqrt(2 * df))


def t_two_sided(t, df):
    """Two-sided p-value of Student t with df degrees of freedom."""
    if not known(t, df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    constant = log_gamma_ratio(df / 2, 0.5) - 0.5 * math.log(df * math.pi)
    return min(1.0, 2 * tail(lambda u: constant - (df + 1) / 2 * np.log1p(u * u / df), abs(t), 1.0))


def t_cdf(t: float, df: float) -> float:
    above = t_two_sided(t, df) / 2
    return 1.0 - above if t > 0 else above


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student t, by halving the interval that holds it."""
    if p < 0.5:
        return -t_ppf(1 - p, df)
    low, high = 0.0, 1.0
    while t_cdf(high, df) < p:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if t_cdf(middle, df) < p else (low, middle)
    return (low + high) / 2


def f_sf(f, df1, df2):
    """Upper tail of the F law."""
    if not known(f, df1, df2) or df1 <= 0 or df2 <= 0:
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    small, large = sorted((df1 / 2, df2 / 2))
    constant = log_gamma_ratio(large, small) - math.lgamma(small) + df1 / 2 * math.log(df1 / df2)
    spread = math.sqrt(2 / df1 + 2 / df2)
    return tail(lambda u: constant + (df1 / 2 - 1) * np.log(u) - (df1 + df2) / 2 * np.log1p(df1 / df2 * u), f, spread)


def column_of(function: Callable) -> Callable:
    """The function as a column function, for p-values in small aggregated tables; null arguments give null."""

    @F.pandas_udf(DoubleType())
    def applied(arguments: pd.DataFrame) -> pd.Series:
        rows = arguments.astype(float).itertuples(index=False)
        return pd.Series([function(*row) for row in rows], dtype="float64")

    return lambda *columns: applied(F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]))


chi2_sf_col = column_of(chi2_sf)
f_sf_col = column_of(f_sf)
t_two_sided_col = column_of(t_two_sided)
norm_two_sided_col = column_of(norm_two_sided)
norm_ppf_col = column_of(norm_ppf)
