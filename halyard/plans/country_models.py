"""Further models of life expectancy and development over the filled country panel."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions import distributions as D
from halyard.operators import glm
from halyard.operators.ordering import ordered_prefix
from halyard.operators.passes import summed
from halyard.operators.results import small_frame
from halyard.plans.country import clean_panel
from halyard.sources.tables import read_table

#: Predictors of life expectancy as SQL expressions over the panel.
PREDICTORS = {"adult_mortality": "adult_mortality", "bmi": "bmi", "polio": "polio", "hiv_aids": "hiv_aids",
              "ln_gdp": "if(gdp > 0, ln(gdp), null)", "schooling": "schooling"}


def life_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Life expectancy, a constant and the standardised predictors, where all are known."""
    panel = clean_panel(read_table(spark, folder, "country_health"))
    known = panel.select(F.col("life_expectancy").alias("y"), *[F.expr(e).alias(n) for n, e in PREDICTORS.items()]).dropna()
    spread = known.agg(*[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("sd")).alias(n) for n in PREDICTORS]).first()
    scaled = [((F.col(n) - (spread[n]["mean"] or 0.0)) / (spread[n]["sd"] or 1.0)).alias(n) for n in PREDICTORS]
    return known.select("y", F.lit(1.0).alias("intercept"), *scaled)


def life_glm(spark: SparkSession, folder: str, penalty: float = 0.05) -> DataFrame:
    """Poisson and Gamma regressions with log link; ``penalty`` weighs the squared coefficients against the mean loss.

    Gamma losses need positive values; life expectancies are.
    """
    cases = life_cases(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    n, total, squares = summed(cases.select("y"), lambda rows: np.array([len(rows), rows.sum(), (rows**2).sum()]), 3)
    terms = ["intercept", *PREDICTORS]
    rows = []
    if n:
        shrink = n * penalty * np.array([0.0] + [1.0] * len(PREDICTORS))
        for family in (glm.poisson, glm.gamma):
            start = np.array([math.log(total / n)] + [0.0] * len(PREDICTORS))
            coef = glm.fit_all(cases, family, [tuple(range(len(terms)))], shrink, [start])[0].coef
            mse = summed(cases, lambda x: ((x[:, 0] - np.exp(x[:, 1:] @ coef)) ** 2).sum(), 1)[0] / n
            variance = squares / n - (total / n) ** 2
            rows += [dict(family=family.__name__, term=t, coef=float(c), n=int(n), mse=mse, r2=1 - mse / variance if variance > 0 else None)
                     for t, c in zip(terms, coef)]
    cases.unpersist()
    return small_frame(spark, rows, "family string, term string, coef double, n bigint, mse double, r2 double")


def residual_squares(cases: DataFrame, lambdas: np.ndarray, scale: float) -> np.ndarray:
    """Residual sum of squares of the model for each Box-Cox power of y / scale, all in one pass."""
    width, count = len(cases.columns) - 1, len(lambdas)

    def parts(rows: np.ndarray) -> np.ndarray:
        x, y = rows[:, 1:], power(rows[:, :1] / scale, lambdas)
        return np.concatenate([(x.T @ x).ravel(), (x.T @ y).ravel(), (y * y).sum(axis=0)])

    total = summed(cases, parts, width * width + width * count + count)
    gram, cross, squares = np.split(total, [width * width, width * (width + count)])
    cross = cross.reshape(width, count)
    return squares - (cross * (np.linalg.pinv(gram.reshape(width, width)) @ cross)).sum(axis=0)


def power(y: np.ndarray, lambdas: np.ndarray) -> np.ndarray:
    """Box-Cox transform of positive values for each power; the logarithm at power 0."""
    near = np.abs(lambdas) < 1e-12
    return np.where(near, np.log(y), np.expm1(np.log(y) * lambdas) / np.where(near, 1.0, lambdas))


def best_power(cases: DataFrame, scale: float, low: float = -10.0, high: float = 10.0, exact: float = 1e-6) -> float:
    """Power with the greatest profile likelihood: a grid of 41 powers a pass, ever closer around the best one.

    ``scale`` is the geometric mean of y, which makes residuals of all powers comparable.
    """
    while True:
        grid = np.linspace(low, high, 41)
        best = int(np.argmin(residual_squares(cases, grid, scale)))
        step = grid[1] - grid[0]
        if step < exact:
            return float(grid[best])
        low, high = max(low, grid[best] - step), min(high, grid[best] + step)


def fit_checks(cases: DataFrame, lam: float, scale: float) -> dict:
    """Score test of constant variance, and how straight the residuals lie against normal quantiles."""
    width = len(cases.columns) - 1
    powers = np.array([lam])

    def normal(rows: np.ndarray) -> np.ndarray:
        x = rows[:, 1:]
        return np.concatenate([(x.T @ x).ravel(), (x.T @ power(rows[:, :1] / scale, powers)).ravel()])

    total = summed(cases, normal, width * (width + 1))
    coef = np.linalg.pinv(total[: width * width].reshape(width, width)) @ total[width * width :]
    fitted = sum((float(b) * F.col(c) for b, c in zip(coef, cases.columns[1:])), F.lit(0.0))
    scaled = F.col("y") / scale
    outcome = F.ln(scaled) if abs(lam) < 1e-12 else (F.pow(scaled, F.lit(lam)) - 1) / lam
    residuals = cases.select(fitted.alias("fitted"), (outcome - fitted).alias("residual"))
    n, rss = residuals.agg(F.count("*"), F.sum(F.col("residual") ** 2)).first()
    u = n * F.col("residual") ** 2 / rss
    explained = residuals.agg(F.pow(F.covar_samp("fitted", u), F.lit(2)) / F.var_samp("fitted") * (n - 1) / 2).first()[0]
    ordered = ordered_prefix(residuals.select("residual"), [F.col("residual")])
    place = (F.col("_pos") + F.lit(0.625)) / (n + 0.25)  # positions count from 0
    straight = ordered.agg(F.corr("residual", D.norm_ppf_col(place)) ** 2).first()[0]
    return dict(n=n, ncv_chi_square=explained, ncv_p_value=D.chi2_sf(explained, 1), normality=straight)


def ols_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of the life expectancy model before and after a Box-Cox transformation of the outcome."""
    cases = life_cases(spark, folder).where("y > 0").persist(StorageLevel.MEMORY_AND_DISK)
    n, logs = cases.agg(F.count("*"), F.sum(F.ln("y"))).first()
    rows = []
    if n > len(PREDICTORS) + 1:
        scale = math.exp(logs / n)
        for name, lam in (("none", 1.0), ("box_cox", best_power(cases, scale))):
            rows.append({"transformation": name, "lambda": lam} | fit_checks(cases, lam, scale))
    cases.unpersist()
    return small_frame(spark, rows, "transformation string, lambda double, n bigint, ncv_chi_square double, ncv_p_value double, normality double")


def correspondence(counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Inertia of a contingency table, and the principal coordinates of its rows and columns, strongest dimension first."""
    share = counts / counts.sum()
    rows, columns = share.sum(axis=1), share.sum(axis=0)
    expected = np.outer(rows, columns)
    left, strength, right = np.linalg.svd((share - expected) / np.sqrt(expected), full_matrices=False)
    return float((strength**2).sum()), left * strength / np.sqrt(rows)[:, None], right.T * strength / np.sqrt(columns)[:, None]


def bmi_correspondence(spark: SparkSession, folder: str, years: tuple[int, ...] = (2000, 2015)) -> DataFrame:
    """Correspondence analysis of development status and BMI class in each of the years."""
    panel = clean_panel(read_table(spark, folder, "country_health"))
    bmi = F.col("bmi")
    level = F.when(bmi < 18.5, "Underweight").when(bmi <= 24.9, "Normal weight").when(bmi <= 39.9, "Overweight").otherwise("Obese")
    cases = panel.where(F.col("year").isin(*years) & F.col("status").isin("Developed", "Developing") & bmi.isNotNull())
    cells = cases.groupBy("year", "status", level.alias("bmi_class")).count().toPandas()
    rows = []
    for year, group in cells.groupby("year"):
        table = group.pivot(index="status", columns="bmi_class", values="count").fillna(0)
        inertia, by_row, by_column = correspondence(table.to_numpy(float))
        sign = -1.0 if min(table.shape) > 1 and by_row[list(table.index).index("Developed"), 0] < 0 else 1.0
        for variable, index, axis, place in (("status", table.index, 1, by_row), ("bmi_class", table.columns, 0, by_column)):
            for name, n, x in zip(index, table.sum(axis=axis), place[:, 0]):
                flat = min(table.shape) == 1
                rows.append(dict(year=int(year), variable=variable, level=name, n=int(n), mass=float(n / table.to_numpy().sum()),
                                 coordinate=0.0 if flat else sign * float(x), inertia=0.0 if flat else inertia))
    return small_frame(spark, rows, "year bigint, variable string, level string, n bigint, mass double, coordinate double, inertia double")
