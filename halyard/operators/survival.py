"""Survival analysis on right-censored data ``(time, event)``.

Rows are first collapsed to one row per distinct (group, time) or time, which
is bounded by the time resolution (days), not by the number of subjects.  Risk
sets are reverse running sums over those distinct times.  The Cox fit runs one
Spark aggregate per Newton step (sums of exp(x'b), x exp(x'b) and x x' exp(x'b)
per distinct time, for all rows and for the events), and the driver combines
the per-time sums into the Efron or Breslow likelihood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.functions import distributions as D


def status_event(status: Column | str, event_codes=("D",), censor_codes=("C", "CL")) -> Column:
    """1 for an event code, 0 for a censoring code, null otherwise (after trim and upper-casing)."""
    s = F.upper(F.trim(F.col(status) if isinstance(status, str) else status))
    return F.when(s.isin(*event_codes), 1).when(s.isin(*censor_codes), 0)


def kaplan_meier(df: DataFrame, time: str, event: str, by: list[str]) -> DataFrame:
    """Survival, Greenwood SE, numbers at risk and median per group at each distinct time."""
    cells = df.groupBy(*by, time).agg(F.sum(event).cast("long").alias("n_event"),
                                      F.sum(1 - F.col(event)).cast("long").alias("n_censor"))
    w_rev = Window.partitionBy(*by).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    w_fwd = Window.partitionBy(*by).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("n_risk", F.sum(F.col("n_event") + F.col("n_censor")).over(w_rev).cast("long"))
    factor = 1.0 - F.col("n_event") / F.col("n_risk")
    gw = F.when(F.col("n_risk") > F.col("n_event"),
                F.col("n_event") / (F.col("n_risk") * (F.col("n_risk") - F.col("n_event")))).otherwise(0.0)
    surv = cells.withColumns({"survival": F.product(factor).over(w_fwd), "_gw": F.sum(gw).over(w_fwd)})
    surv = surv.withColumn("se", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_gw")))
    med = surv.where((F.col("n_event") > 0) & (F.col("survival") <= 0.5)).groupBy(*by).agg(
        F.min(time).alias("median_time")).select(*[F.col(b).alias(f"_m_{b}") for b in by], "median_time")
    cond = None
    for b in by:
        c = F.col(b).eqNullSafe(F.col(f"_m_{b}"))
        cond = c if cond is None else cond & c
    out = surv.join(med, cond, "left")
    return out.select(*by, time, "n_risk", "n_event", "n_censor", "survival", "se", "median_time")


def logrank(df: DataFrame, time: str, event: str, group: str) -> DataFrame:
    """Two-group log-rank test: observed and expected events per group, chi-square with 1 df."""
    cells = df.groupBy(group, time).agg(F.sum(event).alias("d"), F.count(F.lit(1)).alias("m"))
    times = cells.select(time).distinct()
    groups = cells.select(group).distinct()
    grid = times.crossJoin(F.broadcast(groups)).join(cells, [group, time], "left").fillna(0, ["d", "m"])
    w = Window.partitionBy(group).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("n_g", F.sum("m").over(w))
    tot = grid.groupBy(time).agg(F.sum("d").alias("d_t"), F.sum("n_g").alias("n_t"))
    g = grid.join(tot, time).where(F.col("d_t") > 0)
    e = F.col("d_t") * F.col("n_g") / F.col("n_t")
    v = F.when(F.col("n_t") > 1, F.col("d_t") * (F.col("n_g") / F.col("n_t")) * (1 - F.col("n_g") / F.col("n_t"))
               * (F.col("n_t") - F.col("d_t")) / (F.col("n_t") - 1)).otherwise(0.0)
    per = g.groupBy(group).agg(F.sum(e).alias("expected"), F.sum(v).alias("_v"))
    obs = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(event).cast("long").alias("observed"))
    res = obs.join(per, group)
    first = res.orderBy(group).limit(1).select(((F.col("observed") - F.col("expected")) ** 2 / F.col("_v")).alias("chi_square"))
    return res.crossJoin(F.broadcast(first)).select(
        group, "n", "observed", "expected", "chi_square",
        D.chi2_sf_col(F.col("chi_square"), F.lit(1.0)).alias("p_value"))


@dataclass
class CoxResult:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    loglik: float
    loglik0: float
    n: int
    n_events: int
    converged: bool
    score: float = float("nan")  # score statistic of all terms, at zero coefficients


def _cox_sums(design: DataFrame, beta: np.ndarray, k: int):
    """Per-distinct-time sums of exp(xβ) weighted 1, x and xxᵀ, over all rows and over events.

    Each partition reduces its rows with numpy to one row per time it holds;
    Spark then adds those rows per time.  β travels in the task closure, so the
    plan is the same small aggregate at every Newton step.
    """
    iu = [(i, j) for i in range(k) for j in range(i, k)]
    names = (["s0", "d0", "de", "d"] + [f"s1_{i}" for i in range(k)] + [f"d1_{i}" for i in range(k)]
             + [f"dx_{i}" for i in range(k)] + [f"s2_{i}_{j}" for i, j in iu] + [f"d2_{i}_{j}" for i, j in iu])
    b = np.asarray(beta, dtype=float)

    def partial(batches):
        import pandas as pd
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[[f"_x{i}" for i in range(k)]].to_numpy(dtype=float)
            e = (pdf["_e"].to_numpy() == 1).astype(float)
            eta = x @ b
            r = np.exp(eta)
            rx = r[:, None] * x
            rxx = np.stack([rx[:, i] * x[:, j] for i, j in iu], axis=1) if iu else np.zeros((len(x), 0))
            wide = np.hstack([r[:, None], (r * e)[:, None], (eta * e)[:, None], e[:, None], rx, rx * e[:, None],
                              x * e[:, None], rxx, rxx * e[:, None]])
            out = pd.DataFrame(wide, columns=names)
            out.insert(0, "_t", pdf["_t"].to_numpy())
            yield out.groupby("_t", as_index=False).sum()

    schema = "_t double, " + ", ".join(f"{n} double" for n in names)
    per_part = design.select("_t", "_e", *[f"_x{i}" for i in range(k)]) \
        .withColumn("_t", F.col("_t").cast("double")).mapInPandas(partial, schema)
    aggs = [F.sum(n).alias(n) for n in names]
    # One row per distinct time (bounded by the time resolution), moved to the driver through Arrow.
    pdf = per_part.groupBy("_t").agg(*aggs).toPandas().sort_values("_t", ascending=False)
    iu = [(i, j) for i in range(k) for j in range(i, k)]

    def sym(pref):
        m = np.zeros((len(pdf), k, k))
        for i, j in iu:
            m[:, i, j] = m[:, j, i] = pdf[f"{pref}_{i}_{j}"].to_numpy(dtype=float)
        return m

    return {
        "s0": pdf["s0"].to_numpy(dtype=float), "d0": pdf["d0"].to_numpy(dtype=float),
        "de": pdf["de"].to_numpy(dtype=float), "d": np.rint(pdf["d"].to_numpy(dtype=float)).astype(np.int64),
        "s1": pdf[[f"s1_{i}" for i in range(k)]].to_numpy(dtype=float).reshape(len(pdf), k),
        "d1": pdf[[f"d1_{i}" for i in range(k)]].to_numpy(dtype=float).reshape(len(pdf), k),
        "dx": pdf[[f"dx_{i}" for i in range(k)]].to_numpy(dtype=float).reshape(len(pdf), k),
        "s2": sym("s2"), "d2": sym("d2"),
    }


def _cox_step(sums, k: int, ties: str):
    """Log-likelihood, score and information from per-time sums (times in descending order).

    Risk-set sums are running sums over the descending times; each of the d tied
    events at a time contributes one term, with the Efron fraction l/d of the
    tied events' own sums removed (0 for Breslow).
    """
    r0 = np.cumsum(sums["s0"])
    r1 = np.cumsum(sums["s1"], axis=0)
    r2 = np.cumsum(sums["s2"], axis=0)
    d = sums["d"]
    ll, g, h = float(sums["de"].sum()), sums["dx"].sum(axis=0), np.zeros((k, k))
    for tied in range(int(d.max(initial=0)) if ties == "efron" else 1):
        at = np.flatnonzero(d > tied)  # times with one more tied event
        part = tied / d[at]
        weight = np.ones(len(at)) if ties == "efron" else d[at].astype(float)
        a0 = r0[at] - part * sums["d0"][at]
        mean = (r1[at] - part[:, None] * sums["d1"][at]) / a0[:, None]
        ll -= float(weight @ np.log(a0))
        g = g - weight @ mean
        h += np.einsum("n,nij->ij", weight / a0, r2[at] - part[:, None, None] * sums["d2"][at]) - (mean * weight[:, None]).T @ mean
    return ll, g, h


def cox_fit(df: DataFrame, time: str, event: str, terms: dict[str, Column], ties: str = "efron",
            max_iter: int = 30, tol: float = 1e-9, init: dict[str, float] | None = None) -> CoxResult:
    """Cox proportional hazards by Newton steps with step halving; covariates are centred first.

    ``init`` gives starting coefficients by term name (a warm start, as used by
    stepwise selection); the null log-likelihood is always evaluated at zero.
    """
    names = list(terms)
    k = len(names)
    design = df.select(F.col(time).alias("_t"), F.col(event).cast("int").alias("_e"),
                       *[terms[n].cast("double").alias(f"_x{i}") for i, n in enumerate(names)]).dropna()
    means = design.agg(*[F.avg(f"_x{i}").alias(f"m{i}") for i in range(k)]).collect()[0]
    design = design.select("_t", "_e", *[(F.col(f"_x{i}") - F.lit(float(means[f"m{i}"] or 0.0))).alias(f"_x{i}")
                                         for i in range(k)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = design.agg(F.count(F.lit(1)).alias("n"), F.sum("_e").alias("d")).collect()[0]
        beta = np.zeros(k)
        ll, g, h = _cox_step(_cox_sums(design, beta, k), k, ties)
        ll0 = ll
        score = float(g @ np.linalg.pinv(h, hermitian=True) @ g)
        if init and any(init.get(n, 0.0) for n in names):
            start = np.array([init.get(n, 0.0) for n in names])
            ll_s, g_s, h_s = _cox_step(_cox_sums(design, start, k), k, ties)
            if ll_s >= ll:
                beta, ll, g, h = start, ll_s, g_s, h_s
        converged = False
        for _ in range(max_iter):
            delta = np.linalg.solve(h, g)
            t = 1.0
            while True:
                cand = beta + t * delta
                ll_c, g_c, h_c = _cox_step(_cox_sums(design, cand, k), k, ties)
                if ll_c >= ll - 1e-10 or t < 1e-6:
                    break
                t /= 2
            change = abs(ll_c - ll)
            beta, ll, g, h = cand, ll_c, g_c, h_c
            if change < tol:
                converged = True
                break
        try:
            cov = np.linalg.inv(h)
        except np.linalg.LinAlgError:
            cov = np.linalg.pinv(h)
        return CoxResult(names, beta, cov, ll, ll0, int(counts["n"]), int(counts["d"] or 0), converged, score)
    finally:
        design.unpersist()


def cox_table(res: CoxResult) -> list[dict]:
    se = np.sqrt(np.diag(res.cov))
    p = len(res.terms)
    rows = []
    for i, term in enumerate(res.terms):
        z = res.coef[i] / se[i]
        rows.append(dict(term=term, coef=float(res.coef[i]), se=float(se[i]), hazard_ratio=float(np.exp(res.coef[i])),
                         ci_low=float(np.exp(res.coef[i] - 1.959964 * se[i])),
                         ci_high=float(np.exp(res.coef[i] + 1.959964 * se[i])), z=float(z),
                         p_value=D.norm_two_sided(float(z)), lr_statistic=float(2 * (res.loglik - res.loglik0)),
                         neg2_loglik=float(-2 * res.loglik), aic=float(-2 * res.loglik + 2 * p), n=res.n))
    return rows


def proportional_hazards(df: DataFrame, time: str, event: str, terms: dict[str, Column]) -> list[dict]:
    """Test of Grambsch and Therneau on the Schoenfeld residuals of a Cox fit, per term and for all terms.

    Under proportional hazards the residuals don't follow time.  Both tests weigh them by the full covariance of the
    coefficients, as terms of one model aren't independent.  ``rho`` is the correlation of a term's scaled residuals
    with time.  Rows without all terms are left out.
    """
    names = list(terms)
    k = len(names)
    d = df.select(F.col(time).alias("time"), F.col(event).alias("event"), *[terms[n].alias(n) for n in names]).dropna()
    fit = cox_fit(d, "time", "event", {n: F.col(n) for n in names}, ties="breslow")
    means = d.agg(*[F.avg(n).alias(n) for n in names]).first()
    xs = [F.col(n) - F.lit(float(means[n])) for n in names]
    risk = F.exp(sum((F.lit(float(fit.coef[i])) * xs[i] for i in range(k)), F.lit(0.0)))
    sums = d.groupBy("time").agg(F.sum(risk).alias("s"), *[F.sum(risk * xs[i]).alias(f"s{i}") for i in range(k)])
    # one row per distinct time: the sums over those still at risk run over this small table
    later = Window.orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.select("time", *[F.sum(c).over(later).alias(c) for c in ["s"] + [f"s{i}" for i in range(k)]])
    left = d.where("event = 1").join(sums, "time").select(
        F.col("time").cast("double").alias("time"), *[(xs[i] - F.col(f"s{i}") / F.col("s")).alias(f"r{i}") for i in range(k)])
    agg = left.agg(F.count(F.lit(1)).alias("n"), F.var_pop("time").alias("v"),
                   *[F.covar_pop(f"r{i}", "time").alias(f"c{i}") for i in range(k)],
                   *[F.covar_pop(f"r{i}", f"r{j}").alias(f"r{i}_{j}") for i in range(k) for j in range(i, k)]).first()
    c = np.array([agg[f"c{i}"] for i in range(k)])
    spread = np.array([[agg[f"r{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
    scaled, n, v = fit.cov @ c, agg["n"], agg["v"]
    rho = scaled / np.sqrt(np.diag(fit.cov @ spread @ fit.cov) * v)
    chi2 = n * n * scaled ** 2 / (np.diag(fit.cov) * v)
    rows = [dict(term=name, rho=float(rho[i]), chi2=float(chi2[i]), df=1, p_value=D.chi2_sf(float(chi2[i]), 1))
            for i, name in enumerate(names)]
    total = float(n * n * (c @ scaled) / v)
    return rows + [dict(term="GLOBAL", rho=None, chi2=total, df=k, p_value=D.chi2_sf(total, k))]
