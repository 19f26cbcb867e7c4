"""Moment kernels: centred cross-products, least squares, logistic and weighted fits.

Spark reduces n rows to p-by-p matrices in one or two aggregate passes (two
passes centre the data first, which keeps sums of large values accurate); the
driver only solves p-by-p systems.  Iterative fits run one aggregate per step
over a persisted input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.functions import distributions as D
from halyard.operators.passes import summed


@dataclass
class Moments:
    names: list[str]
    n: float
    means: np.ndarray
    cross: np.ndarray  # centred (weighted) cross-product matrix
    wsum: float = 0.0


def centered_moments(df: DataFrame, exprs: dict[str, Column], weight: Column | None = None) -> Moments:
    """Means and centred cross-products of the given expressions over rows where all are non-null."""
    names = list(exprs)
    w = weight if weight is not None else F.lit(1.0)
    base = df.select(*[exprs[n].cast("double").alias(f"_x{i}") for i, n in enumerate(names)], w.cast("double").alias("_w"))
    base = base.dropna()
    first = base.agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("sw"),
                     *[F.sum(F.col(f"_x{i}") * F.col("_w")).alias(f"s{i}") for i in range(len(names))]).collect()[0]
    n, sw = float(first["n"]), float(first["sw"] or 0.0)
    if n == 0 or sw == 0:
        k = len(names)
        return Moments(names, n, np.full(k, np.nan), np.full((k, k), np.nan), sw)
    means = np.array([first[f"s{i}"] / sw for i in range(len(names))])
    cen = [F.col(f"_x{i}") - F.lit(float(means[i])) for i in range(len(names))]
    aggs = []
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.sum(cen[i] * cen[j] * F.col("_w")).alias(f"c{i}_{j}"))
    row = base.agg(*aggs).collect()[0]
    c = np.zeros((len(names), len(names)))
    for i in range(len(names)):
        for j in range(i, len(names)):
            c[i, j] = c[j, i] = row[f"c{i}_{j}"]
    return Moments(names, n, means, c, sw)


@dataclass
class OLSResult:
    terms: list[str]
    coef: np.ndarray
    se: np.ndarray
    n: int
    p: int
    rss: float
    tss: float
    cov: np.ndarray
    extras: dict = field(default_factory=dict)

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - self.p)

    @property
    def sigma2(self) -> float:
        return self.rss / (self.n - self.p)


def ols_from_moments(m: Moments, y: str, xs: list[str]) -> OLSResult:
    """Least squares with intercept from centred moments (x names are keys of ``m``)."""
    idx = {n: i for i, n in enumerate(m.names)}
    yi = idx[y]
    xi = [idx[x] for x in xs]
    cxx = m.cross[np.ix_(xi, xi)]
    cxy = m.cross[xi, yi]
    b = np.linalg.solve(cxx, cxy) if xs else np.zeros(0)
    tss = float(m.cross[yi, yi])
    rss = float(tss - b @ cxy) if xs else tss
    n = int(m.n)
    p = len(xs) + 1
    s2 = rss / (n - p) if n > p else float("nan")
    xbar = m.means[xi]
    intercept = m.means[yi] - b @ xbar
    inv = np.linalg.inv(cxx) if xs else np.zeros((0, 0))
    cov = np.zeros((p, p))
    cov[0, 0] = s2 * (1.0 / m.wsum + xbar @ inv @ xbar)
    if xs:
        cov[1:, 1:] = s2 * inv
        cov[0, 1:] = cov[1:, 0] = -s2 * (inv @ xbar)
    coef = np.concatenate([[intercept], b])
    return OLSResult(["intercept"] + xs, coef, np.sqrt(np.diag(cov)), n, p, rss, tss, cov,
                     {"inv": inv, "xbar": xbar})


def ols_table(res: OLSResult) -> list[dict]:
    """Per-term rows with t tests, 95% intervals, R-squared, F test and AIC."""
    n, p = res.n, res.p
    dfree = n - p
    tq = D.t_ppf(0.975, dfree) if dfree > 0 else float("nan")
    f_stat = ((res.tss - res.rss) / (p - 1)) / res.sigma2 if p > 1 and res.sigma2 > 0 else float("nan")
    aic = n * np.log(res.rss / n) + n * (1 + np.log(2 * np.pi)) + 2 * (p + 1)
    rows = []
    for i, term in enumerate(res.terms):
        t = res.coef[i] / res.se[i] if res.se[i] > 0 else float("nan")
        rows.append(dict(term=term, coef=float(res.coef[i]), se=float(res.se[i]), t=float(t),
                         p_value=D.t_two_sided(float(t), dfree), ci_low=float(res.coef[i] - tq * res.se[i]),
                         ci_high=float(res.coef[i] + tq * res.se[i]), n=n, r2=float(res.r2),
                         adj_r2=float(res.adj_r2), f_stat=float(f_stat),
                         f_p_value=D.f_sf(float(f_stat), p - 1, dfree), aic=float(aic)))
    return rows


def correlation_from_moments(m: Moments) -> np.ndarray:
    d = np.sqrt(np.diag(m.cross))
    with np.errstate(divide="ignore", invalid="ignore"):
        return m.cross / np.outer(d, d)


@dataclass
class LogitResult:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    deviance: float
    null_deviance: float
    n: int
    iterations: int
    converged: bool


def logistic_fit(df: DataFrame, y: Column, terms: dict[str, Column], max_iter: int = 50, tol: float = 1e-10,
                 weight: Column | None = None, prior_precision: np.ndarray | None = None) -> LogitResult:
    """Maximum-likelihood logistic regression by Newton steps (IRLS).

    ``terms`` maps term names to expressions and should include the intercept
    as a constant column.  Each step adds up the gradient and the information
    matrix over the persisted design in one pass whose plan never changes;
    step halving guards the likelihood.  With ``prior_precision`` (one value per term) the fit is the
    posterior mode under independent zero-mean normal priors, and ``cov`` is
    the inverse of the posterior Hessian (the Laplace approximation).
    """
    names = list(terms)
    k = len(names)
    w = weight if weight is not None else F.lit(1.0)
    design = df.select(y.cast("double").alias("_y"), w.cast("double").alias("_w"),
                       *[terms[n].cast("double").alias(f"_x{i}") for i, n in enumerate(names)]).dropna()
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        beta = np.zeros(k)

        def step_stats(b):
            def parts(rows):
                yy, ww, x = rows[:, 0], rows[:, 1], rows[:, 2:]
                eta = x @ b
                p = 1 / (1 + np.exp(-np.clip(eta, -700, 700)))
                ll = ww @ (yy * eta - np.logaddexp(0, eta))
                h = (x * (ww * p * (1 - p))[:, None]).T @ x
                return np.concatenate([[ll, len(rows), ww @ yy, ww.sum()], x.T @ (ww * (yy - p)), h.ravel()])

            total = summed(design, parts, 4 + k + k * k)
            (ll, n, sy, sw), g, h = total[:4], total[4:4 + k], total[4 + k:].reshape(k, k)
            if prior_precision is not None:
                ll = ll - 0.5 * float(np.sum(prior_precision * b * b))
                g = g - prior_precision * b
                h = h + np.diag(prior_precision)
            return ll, g, h, n, sy, sw

        ll, g, h, n, sy, sw = step_stats(beta)
        converged, it = False, 0
        for it in range(1, max_iter + 1):
            delta = np.linalg.solve(h, g)
            t = 1.0
            while True:
                cand = beta + t * delta
                ll_c, g_c, h_c, *_ = step_stats(cand)
                if ll_c >= ll - 1e-12 or t < 1e-6:
                    break
                t /= 2
            change = float(np.max(np.abs(t * delta)))
            beta = cand
            ll, g, h = ll_c, g_c, h_c
            if change < tol or abs(np.max(np.abs(g))) < 1e-9:
                converged = True
                break
        cov = np.linalg.inv(h)
        ybar = sy / sw if sw else float("nan")
        null_ll = sw * (ybar * np.log(ybar) + (1 - ybar) * np.log(1 - ybar)) if 0 < ybar < 1 else 0.0
        return LogitResult(names, beta, cov, -2 * ll, -2 * null_ll, int(n), it, converged)
    finally:
        design.unpersist()


def logit_table(res: LogitResult) -> list[dict]:
    se = np.sqrt(np.diag(res.cov))
    rows = []
    for i, term in enumerate(res.terms):
        z = res.coef[i] / se[i]
        rows.append(dict(term=term, coef=float(res.coef[i]), se=float(se[i]), z=float(z),
                         p_value=D.norm_two_sided(float(z)), odds_ratio=float(np.exp(res.coef[i])),
                         ci_low=float(np.exp(res.coef[i] - 1.959964 * se[i])),
                         ci_high=float(np.exp(res.coef[i] + 1.959964 * se[i])), deviance=float(res.deviance),
                         null_deviance=float(res.null_deviance),
                         aic=float(res.deviance + 2 * len(res.terms)), n=res.n))
    return rows


def linear_predictor(coef: np.ndarray, exprs: list[Column]) -> Column:
    return sum((F.lit(float(coef[i])) * exprs[i] for i in range(len(exprs))), F.lit(0.0))


def gram_of_arrays(df: DataFrame, col: str, dim: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Row count, column sums and XᵀX of a fixed-length array column, in one pass.

    Each partition reduces its rows with numpy to one (dim + 1)² block, emitted as
    (cell, value) rows; Spark sums the cells with map-side partial aggregation, so
    the driver receives (dim + 1)² numbers whatever the row count.
    """
    size = dim + 1

    def partial(batches):
        import pandas as pd
        acc = np.zeros((size, size))
        for b in batches:
            vals = b[col].dropna()
            if len(vals) == 0:
                continue
            x = np.vstack(vals.to_numpy()).astype(np.float64)
            x = np.hstack([np.ones((x.shape[0], 1)), x])
            acc += x.T @ x
        cells = np.nonzero(np.triu(np.ones((size, size))))
        yield pd.DataFrame({"cell": (cells[0] * size + cells[1]).astype(np.int64), "value": acc[cells]})

    sums = df.select(col).mapInPandas(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("v"))
    full = np.zeros((size, size))
    for r in sums.collect():
        i, j = divmod(int(r["cell"]), size)
        full[i, j] = full[j, i] = r["v"]
    return float(full[0, 0]), full[0, 1:], full[1:, 1:]


def wls_robust(df: DataFrame, y: Column, terms: dict[str, Column], weight: Column) -> tuple[np.ndarray, np.ndarray, int]:
    """Weighted least squares with the heteroscedasticity-robust (HC0) sandwich covariance.

    Pass one aggregates XᵀWX and XᵀWy; pass two aggregates XᵀW diag(e²) W X with
    the fitted residuals.  Returns coefficients, covariance and row count.
    """
    names = list(terms)
    k = len(names)
    design = df.select(y.cast("double").alias("_y"), weight.cast("double").alias("_w"),
                       *[terms[n].cast("double").alias(f"_x{i}") for i, n in enumerate(names)]).dropna()
    xs = [F.col(f"_x{i}") for i in range(k)]
    w, yy = F.col("_w"), F.col("_y")
    r = design.agg(F.count(F.lit(1)).alias("n"),
                   *[F.sum(w * xs[i] * xs[j]).alias(f"a{i}_{j}") for i in range(k) for j in range(i, k)],
                   *[F.sum(w * xs[i] * yy).alias(f"b{i}") for i in range(k)]).collect()[0]
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = r[f"a{i}_{j}"]
    beta = np.linalg.solve(a, np.array([r[f"b{i}"] for i in range(k)]))
    e = yy - linear_predictor(beta, xs)
    r2 = design.agg(*[F.sum(w * w * e * e * xs[i] * xs[j]).alias(f"m{i}_{j}")
                      for i in range(k) for j in range(i, k)]).collect()[0]
    meat = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            meat[i, j] = meat[j, i] = r2[f"m{i}_{j}"]
    bread = np.linalg.inv(a)
    return beta, bread @ meat @ bread, int(r["n"])
