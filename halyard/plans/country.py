"""Country health panel: gap filling, association, tests, regression and decomposition.

The panel is a country-by-year table.  Gaps are filled by linear interpolation
within each country's series (one partitioned window), and every later job
works on that filled panel.  Matrix-valued results (correlations, loadings,
canonical correlations) come from one or two Spark aggregates reduced to
p-by-p matrices; only those are factored on the driver.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions import distributions as D
from halyard.operators import moments as M
from halyard.operators.cleaning import interpolate
from halyard.operators.results import small_frame
from halyard.operators.profile import missing_patterns as patterns, missing_profile
from halyard.session import output_path
from halyard.sources.tables import read_table, write_table

INDICATORS = ["life_expectancy", "adult_mortality", "infant_deaths", "bmi", "polio", "hiv_aids", "gdp",
              "population", "schooling"]
OLS_TERMS = ["adult_mortality", "bmi", "polio", "hiv_aids", "ln(gdp)", "schooling"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_health")


def clean_panel(raw: DataFrame) -> DataFrame:
    """Each indicator filled by linear interpolation within its country's yearly series."""
    return interpolate(raw, INDICATORS, ["country"], "year").select("country", "year", "status", *INDICATORS)


def panel_clean(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fill the panel and write it as a table, with a profile of missing values before and after beside it.

    Returns the written panel; the profile lies in the folder whose name ends in ``_missing``.
    """
    path = output_path(spark, "country_panel_clean", out_dir)
    write_table(clean_panel(_raw(spark, folder)), path)
    write_table(missing_before_after(spark, folder), f"{path}_missing")
    return spark.read.parquet(path)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return clean_panel(_raw(spark, folder))


def _small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return small_frame(spark, rows, schema)


def missing_before_after(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    cols = raw.columns
    before = missing_profile(raw, cols, blank_is_missing=False).select(
        "column_name", F.col("n_missing").alias("n_before"), F.col("pct_missing").alias("pct_before"))
    after = missing_profile(clean_panel(raw), cols, blank_is_missing=False).select(
        "column_name", F.col("n_missing").alias("n_after"), F.col("pct_missing").alias("pct_after"))
    return before.join(after, "column_name").select(
        "column_name", "n_before", "pct_before", "n_after", "pct_after",
        (F.col("n_before") - F.col("n_after")).alias("decrease"))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    numeric = [f.name for f in raw.schema.fields if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))]
    return patterns(raw, numeric)


def _pair_stats(df: DataFrame, cols: list[str]) -> dict:
    """Pairwise-complete n and Pearson r for every pair, from Spark's stable co-moment aggregates."""
    aggs = []
    for a, b in itertools.combinations_with_replacement(cols, 2):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n|{a}|{b}"),
                 F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"r|{a}|{b}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for a, b in itertools.combinations_with_replacement(cols, 2):
        out[(a, b)] = out[(b, a)] = (row[f"n|{a}|{b}"], row[f"r|{a}|{b}"])
    return out


def _spearman(df: DataFrame, cols: list[str]) -> dict:
    """Spearman rho per pair: Pearson on average ranks taken over the pair's complete rows.

    The panel is unpivoted to one row per (pair, side, row); average ranks come
    from a window per (pair, side) and a tie count per value.
    """
    idx = df.withColumn("_rid", F.monotonically_increasing_id())
    pairs = list(itertools.combinations(cols, 2))
    structs = [F.struct(F.lit(f"{a}|{b}").alias("pair"), F.col(a).cast("double").alias("x"),
                        F.col(b).cast("double").alias("y")) for a, b in pairs]
    long = idx.select("_rid", F.explode(F.array(*structs)).alias("s")).select("_rid", "s.*").dropna()
    wx = Window.partitionBy("pair").orderBy("x")
    wy = Window.partitionBy("pair").orderBy("y")
    ranked = long.select(
        "pair",
        (F.rank().over(wx) + (F.count(F.lit(1)).over(Window.partitionBy("pair", "x")) - 1) / 2.0).alias("rx"),
        (F.rank().over(wy) + (F.count(F.lit(1)).over(Window.partitionBy("pair", "y")) - 1) / 2.0).alias("ry"))
    res = ranked.groupBy("pair").agg(
        F.try_divide(F.regr_sxy("ry", "rx"), F.sqrt(F.regr_sxx("ry", "rx") * F.regr_syy("ry", "rx"))).alias("rho"))
    out = {}
    for r in res.collect():
        a, b = r["pair"].split("|")
        out[(a, b)] = out[(b, a)] = r["rho"]
    return out


def correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman matrices, pairwise complete, with t tests and ranks against the target."""
    panel = _panel(spark, folder).select(*INDICATORS).cache()
    try:
        stats = _pair_stats(panel, INDICATORS)
        rho = _spearman(panel, INDICATORS)
    finally:
        panel.unpersist()
    target = INDICATORS[0]
    others = sorted([c for c in INDICATORS[1:] if stats[(target, c)][1] is not None],
                    key=lambda c: -abs(stats[(target, c)][1]))
    rank_of = {c: i + 1 for i, c in enumerate(others)}
    rows = []
    for a in INDICATORS:
        for b in INDICATORS:
            n, r = stats[(a, b)]
            ok = r is not None and n is not None and n >= 3
            r = r if ok else None
            s = (1.0 if a == b else rho.get((a, b))) if ok else None
            t = p = None
            if ok and abs(r) < 1:
                t = r * math.sqrt((n - 2) / (1 - r * r))
                p = D.t_two_sided(t, n - 2)
            elif ok:
                p = 0.0
            rows.append(dict(col_a=a, col_b=b, n=n, pearson=r, spearman=s, t=t, p_value=p,
                             rank_vs_target=rank_of.get(b) if a == target and b != target else None))
    return _small_df(spark, rows, "col_a string, col_b string, n bigint, pearson double, spearman double, "
                                  "t double, p_value double, rank_vs_target int")


def prune_correlated(spark: SparkSession, folder: str, threshold: float = 0.85) -> DataFrame:
    """Walk the indicators in order and drop a column correlated above the threshold with an earlier kept one."""
    cols = INDICATORS[1:]
    stats = _pair_stats(_panel(spark, folder).select(*cols), cols)
    kept: list[str] = []
    rows = []
    for c in cols:
        partner, best = None, None
        for k in kept:
            r = stats[(c, k)][1]
            if r is not None and abs(r) > threshold:
                partner, best = k, abs(r)
                break
        if partner is None:
            kept.append(c)
        rows.append(dict(column_name=c, kept=partner is None, partner=partner, abs_r=best))
    return _small_df(spark, rows, "column_name string, kept boolean, partner string, abs_r double")


def status_tests(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of life expectancy by status, and a pooled z-test on per-country means."""
    df = _panel(spark, folder).where(F.col("life_expectancy").isNotNull())
    g = df.groupBy("status").agg(F.count(F.lit(1)).alias("n"), F.avg("life_expectancy").alias("m"),
                                 F.var_samp("life_expectancy").alias("v")).collect()
    total_n = sum(r["n"] for r in g)
    grand = sum(r["n"] * r["m"] for r in g) / total_n
    ssb = sum(r["n"] * (r["m"] - grand) ** 2 for r in g)
    ssw = sum((r["n"] - 1) * (r["v"] or 0.0) for r in g)
    k = len(g)
    f = (ssb / (k - 1)) / (ssw / (total_n - k)) if k > 1 and ssw > 0 else None
    units = df.groupBy("country", "status").agg(F.avg("life_expectancy").alias("u"))
    u = {r["status"]: r for r in units.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.avg("u").alias("m"), F.var_samp("u").alias("v")).collect()}
    rows = [dict(test="anova", statistic=f, df1=k - 1, df2=total_n - k, p_value=D.f_sf(f, k - 1, total_n - k))]
    if "Developed" in u and "Developing" in u:
        a, b = u["Developed"], u["Developing"]
        sp2 = ((a["n"] - 1) * (a["v"] or 0.0) + (b["n"] - 1) * (b["v"] or 0.0)) / (a["n"] + b["n"] - 2)
        z = (a["m"] - b["m"]) / math.sqrt(sp2 * (1 / a["n"] + 1 / b["n"])) if sp2 > 0 else None
        rows.append(dict(test="z_country_means", statistic=z, df1=None, df2=None, p_value=D.norm_two_sided(z)))
    return _small_df(spark, rows, "test string, statistic double, df1 int, df2 int, p_value double")


def _ols_frame(spark: SparkSession, folder: str) -> DataFrame:
    p = _panel(spark, folder)
    p = p.where(F.col("gdp") > 0).withColumn("ln(gdp)", F.log(F.col("gdp")))
    return p.dropna(subset=["life_expectancy"] + [c for c in OLS_TERMS])


def _ols_moments(df: DataFrame) -> M.Moments:
    return M.centered_moments(df, {c: F.col(f"`{c}`") for c in ["life_expectancy"] + OLS_TERMS})


OLS_SCHEMA = ("term string, coef double, se double, t double, p_value double, ci_low double, ci_high double, "
              "n bigint, r2 double, adj_r2 double, f_stat double, f_p_value double, aic double")


def life_ols(spark: SparkSession, folder: str) -> DataFrame:
    res = M.ols_from_moments(_ols_moments(_ols_frame(spark, folder)), "life_expectancy", OLS_TERMS)
    return _small_df(spark, M.ols_table(res), OLS_SCHEMA)


def vif(spark: SparkSession, folder: str) -> DataFrame:
    m = _ols_moments(_ols_frame(spark, folder))
    rows = []
    for j in OLS_TERMS:
        others = [c for c in OLS_TERMS if c != j]
        r = M.ols_from_moments(m, j, others)
        r2 = r.r2
        rows.append(dict(term=j, r2=r2, vif=1 / (1 - r2) if r2 < 1 else None, tolerance=1 - r2))
    return _small_df(spark, rows, "term string, r2 double, vif double, tolerance double")


def ols_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values, residuals, leverage and externally studentised residuals, flagging influential rows."""
    df = _ols_frame(spark, folder)
    res = M.ols_from_moments(_ols_moments(df), "life_expectancy", OLS_TERMS)
    inv, xbar = res.extras["inv"], res.extras["xbar"]
    xs = [F.col(f"`{c}`") - F.lit(float(xbar[i])) for i, c in enumerate(OLS_TERMS)]
    quad = sum((F.lit(float(inv[i, j])) * xs[i] * xs[j] for i in range(len(xs)) for j in range(len(xs))), F.lit(0.0))
    h = F.lit(1.0 / res.n) + quad
    fitted = M.linear_predictor(res.coef, [F.lit(1.0)] + [F.col(f"`{c}`") for c in OLS_TERMS])
    e = F.col("life_expectancy") - fitted
    n, p = res.n, res.p
    s2i = (F.lit(res.rss) - e * e / (1 - h)) / (n - p - 1)
    student = e / F.sqrt(s2i * (1 - h))
    out = df.select("country", "year", fitted.alias("fitted"), e.alias("residual"), h.alias("leverage"),
                    student.alias("student"))
    return out.withColumn("flagged", (F.abs("student") > 3) | (F.col("leverage") > 2.0 * p / n))


def best_subsets(spark: SparkSession, folder: str) -> DataFrame:
    m = _ols_moments(_ols_frame(spark, folder))
    rows = []
    for k in range(1, len(OLS_TERMS) + 1):
        for subset in itertools.combinations(OLS_TERMS, k):
            r = M.ols_from_moments(m, "life_expectancy", list(subset))
            rows.append(dict(terms=",".join(subset), n_terms=k, adj_r2=r.adj_r2))
    rows.sort(key=lambda r: (-r["adj_r2"], r["n_terms"], r["terms"]))
    for i, r in enumerate(rows):
        r["rank"] = i + 1
    return _small_df(spark, rows, "rank int, terms string, n_terms int, adj_r2 double")


def _correlation_matrix(spark: SparkSession, folder: str) -> tuple[np.ndarray, int]:
    df = _panel(spark, folder).dropna(subset=INDICATORS)
    m = M.centered_moments(df, {c: F.col(c) for c in INDICATORS})
    return M.correlation_from_moments(m), int(m.n)


def _eig_desc(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vals, vecs = np.linalg.eigh(r)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def pca(spark: SparkSession, folder: str) -> DataFrame:
    r, _ = _correlation_matrix(spark, folder)
    vals, vecs = _eig_desc(r)
    p = len(INDICATORS)
    cum = np.cumsum(vals) / p
    rows = [dict(component=k + 1, variable=v, eigenvalue=float(vals[k]), explained=float(vals[k] / p),
                 cumulative=float(cum[k]), loading=float(vecs[i, k]), retained=bool(vals[k] > 1))
            for k in range(p) for i, v in enumerate(INDICATORS)]
    return _small_df(spark, rows, "component int, variable string, eigenvalue double, explained double, "
                                  "cumulative double, loading double, retained boolean")


def factorability(spark: SparkSession, folder: str) -> DataFrame:
    """KMO adequacy per variable and overall, and Bartlett's sphericity test."""
    r, n = _correlation_matrix(spark, folder)
    inv = np.linalg.inv(r)
    d = np.sqrt(np.diag(inv))
    q = -inv / np.outer(d, d)
    p = len(INDICATORS)
    off = ~np.eye(p, dtype=bool)
    r2, q2 = np.where(off, r * r, 0.0), np.where(off, q * q, 0.0)
    rows = [dict(variable=v, kmo=float(r2[j].sum() / (r2[j].sum() + q2[j].sum()))) for j, v in enumerate(INDICATORS)]
    chi2 = -(n - 1 - (2 * p + 5) / 6.0) * math.log(np.linalg.det(r))
    dof = p * (p - 1) // 2
    rows.append(dict(variable="overall", kmo=float(r2.sum() / (r2.sum() + q2.sum())), chi2=chi2, df=dof,
                     p_value=D.chi2_sf(chi2, dof)))
    return _small_df(spark, rows, "variable string, kmo double, chi2 double, df int, p_value double")


def reliability(r: np.ndarray) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Of standardised items with correlations ``r``: which are reversed, Cronbach's alpha, alpha without each item,
    and each item's correlation with the sum of the others.

    An item is reversed if it loads negatively on the first principal component, whose loadings sum to a positive number.
    """
    first = np.linalg.eigh(r)[1][:, -1]
    first = first if first.sum() > 0 else -first
    sign = np.where(first < 0, -1.0, 1.0)
    keyed, k = r * np.outer(sign, sign), len(r)
    total, own = keyed.sum(), keyed.sum(axis=1)
    rest = total - 2 * own + 1  # variance of the sum of the other items
    return sign < 0, k / (k - 1) * (1 - k / total), (k - 1) / (k - 2) * (1 - (k - 1) / rest), (own - 1) / np.sqrt(rest)


def scale_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the indicators form one scale: Cronbach's alpha, with and without each of them."""
    r, _ = _correlation_matrix(spark, folder)
    if np.isfinite(r).all():
        turned, alpha, without, rest = reliability(r)
        rows = [dict(indicator=c, reversed=bool(turned[i]), alpha=float(alpha), alpha_without=float(without[i]), item_rest_r=float(rest[i]))
                for i, c in enumerate(INDICATORS)]
    else:  # too few complete rows, or a constant indicator
        rows = [dict(indicator=c) for c in INDICATORS]
    return _small_df(spark, rows, "indicator string, reversed boolean, alpha double, alpha_without double, item_rest_r double")


def _varimax(loadings: np.ndarray, iters: int = 500, tol: float = 1e-10) -> np.ndarray:
    p, k = loadings.shape
    if k < 2:
        return loadings
    h = np.sqrt((loadings ** 2).sum(axis=1, keepdims=True))
    h[h == 0] = 1.0
    a = loadings / h
    rot = np.eye(k)
    last = 0.0
    for _ in range(iters):
        lam = a @ rot
        u, s, vt = np.linalg.svd(a.T @ (lam ** 3 - lam @ np.diag((lam ** 2).sum(axis=0)) / p))
        rot = u @ vt
        if s.sum() - last < tol * s.sum():
            break
        last = s.sum()
    return (a @ rot) * h


def factor_analysis(spark: SparkSession, folder: str, cutoff: float = 0.4, n_factors: int | None = None,
                    iters: int = 200) -> DataFrame:
    """Principal-axis factoring of the correlation matrix with varimax rotation.

    The number of factors defaults to the eigenvalue-above-one rule.  Loadings
    with magnitude below ``cutoff`` are hidden (null) in ``shown``.
    """
    r, _ = _correlation_matrix(spark, folder)
    vals, _ = _eig_desc(r)
    k = n_factors or max(1, int((vals > 1).sum()))
    comm = 1 - 1 / np.diag(np.linalg.inv(r))
    for _ in range(iters):
        rr = r.copy()
        np.fill_diagonal(rr, comm)
        v, w = _eig_desc(rr)
        lo = w[:, :k] * np.sqrt(np.clip(v[:k], 0, None))
        new = (lo ** 2).sum(axis=1)
        if np.max(np.abs(new - comm)) < 1e-8:
            comm = new
            break
        comm = np.clip(new, 0, 1)
    rot = _varimax(lo)
    for j in range(k):
        if rot[np.argmax(np.abs(rot[:, j])), j] < 0:
            rot[:, j] = -rot[:, j]
    rows = [dict(factor=j + 1, variable=v, loading=float(rot[i, j]),
                 shown=float(rot[i, j]) if abs(rot[i, j]) >= cutoff else None,
                 communality=float((rot[i] ** 2).sum())) for j in range(k) for i, v in enumerate(INDICATORS)]
    return _small_df(spark, rows, "factor int, variable string, loading double, shown double, communality double")


CCA_X = ["life_expectancy", "adult_mortality", "infant_deaths"]
CCA_Y = ["gdp", "schooling", "bmi", "polio"]


def cca(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical correlations with sequential Wilks' lambda and Rao's F approximation."""
    df = _panel(spark, folder).dropna(subset=CCA_X + CCA_Y)
    m = M.centered_moments(df, {c: F.col(c) for c in CCA_X + CCA_Y})
    s = m.cross / (m.n - 1)
    p, q = len(CCA_X), len(CCA_Y)
    sxx, syy, sxy = s[:p, :p], s[p:, p:], s[:p, p:]
    mat = np.linalg.solve(sxx, sxy) @ np.linalg.solve(syy, sxy.T)
    eig = np.sort(np.clip(np.real(np.linalg.eigvals(mat)), 0, 1))[::-1][:min(p, q)]
    r = np.sqrt(eig)
    n = m.n
    rows = []
    for k in range(1, len(r) + 1):
        wilks = float(np.prod(1 - r[k - 1:] ** 2))
        pk, qk = p - k + 1, q - k + 1
        mm = n - 1 - (p + q + 1) / 2.0
        den = pk ** 2 + qk ** 2 - 5
        tt = math.sqrt((pk ** 2 * qk ** 2 - 4) / den) if den > 0 else 1.0
        df1 = pk * qk
        df2 = mm * tt - pk * qk / 2.0 + 1
        wt = wilks ** (1 / tt)
        f = (1 - wt) / wt * df2 / df1
        rows.append(dict(k=k, canonical_r=float(r[k - 1]), wilks=wilks, rao_f=f, df1=float(df1), df2=float(df2),
                         p_value=D.f_sf(f, df1, df2)))
    return _small_df(spark, rows, "k int, canonical_r double, wilks double, rao_f double, df1 double, df2 double, "
                                  "p_value double")


def trend_by_status(spark: SparkSession, folder: str) -> DataFrame:
    df = _panel(spark, folder).where(F.col("life_expectancy").isNotNull() & F.col("schooling").isNotNull())
    y, x = F.col("life_expectancy"), F.col("schooling")
    return df.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)).alias("slope"),
        F.regr_avgy(y, x).alias("_my"), F.regr_avgx(y, x).alias("_mx"),
        F.try_divide(F.regr_sxy(y, x) * F.regr_sxy(y, x), F.regr_sxx(y, x) * F.regr_syy(y, x)).alias("r2"),
    ).select("status", "n", "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"), "r2")


POWER_COLUMNS = ["gdp", "population", "hiv_aids", "infant_deaths"]


def _yj(x, lam: float):
    pos = x >= 0
    if abs(lam) < 1e-12:
        a = F.log1p(x)
    else:
        a = (F.pow(x + 1, F.lit(lam)) - 1) / lam
    if abs(lam - 2) < 1e-12:
        b = -F.log1p(-x)
    else:
        b = -(F.pow(1 - x, F.lit(2 - lam)) - 1) / (2 - lam)
    return F.when(pos, a).otherwise(b)


def power_transform(spark: SparkSession, folder: str, lo: float = -5.0, hi: float = 5.0, points: int = 41,
                    rounds: int = 5) -> DataFrame:
    """Yeo-Johnson with maximum-likelihood lambda per column, standardised.

    Each round scores a grid of lambdas for every column in one aggregate
    (sums of psi and psi squared), then narrows the grid around the best.
    """
    panel = _panel(spark, folder).select("country", "year", *POWER_COLUMNS).cache()
    base = panel.agg(*[F.count(c).alias(f"n_{c}") for c in POWER_COLUMNS],
                     *[F.sum(F.signum(c) * F.log1p(F.abs(c))).alias(f"j_{c}") for c in POWER_COLUMNS]).collect()[0]
    ranges = {c: (lo, hi) for c in POWER_COLUMNS}
    best = {}
    for _ in range(rounds):
        grids = {c: np.linspace(ranges[c][0], ranges[c][1], points) for c in POWER_COLUMNS}
        aggs = []
        for c in POWER_COLUMNS:
            x = F.col(c).cast("double")
            for i, lam in enumerate(grids[c]):
                psi = _yj(x, float(lam))
                aggs += [F.sum(psi).alias(f"s|{c}|{i}"), F.sum(psi * psi).alias(f"q|{c}|{i}")]
        row = panel.agg(*aggs).collect()[0]
        for c in POWER_COLUMNS:
            n = base[f"n_{c}"]
            scores = []
            for i, lam in enumerate(grids[c]):
                s, q = row[f"s|{c}|{i}"], row[f"q|{c}|{i}"]
                var = q / n - (s / n) ** 2 if n else float("nan")
                ll = -n / 2 * math.log(var) + (lam - 1) * base[f"j_{c}"] if var and var > 0 else -math.inf
                scores.append(ll)
            i = int(np.argmax(scores))
            best[c] = float(grids[c][i])
            step = (ranges[c][1] - ranges[c][0]) / (points - 1)
            ranges[c] = (max(lo, best[c] - step), min(hi, best[c] + step))
    parts = []
    for c in POWER_COLUMNS:
        lam = best[c]
        psi = _yj(F.col(c).cast("double"), lam)
        t = panel.where(F.col(c).isNotNull()).select("country", "year", F.lit(c).alias("column_name"),
                                                     F.col(c).cast("double").alias("value"), psi.alias("_psi"),
                                                     F.lit(lam).alias("lambda"))
        mom = t.agg(F.avg("_psi").alias("_m"), F.stddev_pop("_psi").alias("_s"))
        parts.append(t.crossJoin(F.broadcast(mom)).select(
            "country", "year", "column_name", "value",
            F.try_divide(F.col("_psi") - F.col("_m"), F.col("_s")).alias("transformed"), "lambda"))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


TREND_BY_STATUS_SQL = """
SELECT status, count(*) AS n, regr_slope(life_expectancy, schooling) AS slope,
       regr_intercept(life_expectancy, schooling) AS intercept, regr_r2(life_expectancy, schooling) AS r2
FROM country_panel_clean_view WHERE life_expectancy IS NOT NULL AND schooling IS NOT NULL GROUP BY status
"""

MISSING_PATTERNS_SQL = """
WITH p AS (SELECT concat_ws(',', CASE WHEN year IS NULL THEN 'year' END,
    CASE WHEN life_expectancy IS NULL THEN 'life_expectancy' END, CASE WHEN adult_mortality IS NULL THEN 'adult_mortality' END,
    CASE WHEN infant_deaths IS NULL THEN 'infant_deaths' END, CASE WHEN bmi IS NULL THEN 'bmi' END,
    CASE WHEN polio IS NULL THEN 'polio' END, CASE WHEN hiv_aids IS NULL THEN 'hiv_aids' END,
    CASE WHEN gdp IS NULL THEN 'gdp' END, CASE WHEN population IS NULL THEN 'population' END,
    CASE WHEN schooling IS NULL THEN 'schooling' END) AS pattern,
    CAST((year IS NULL)::INT + (life_expectancy IS NULL)::INT + (adult_mortality IS NULL)::INT + (infant_deaths IS NULL)::INT
     + (bmi IS NULL)::INT + (polio IS NULL)::INT + (hiv_aids IS NULL)::INT + (gdp IS NULL)::INT
     + (population IS NULL)::INT + (schooling IS NULL)::INT AS INTEGER) AS k
  FROM country_health)
SELECT pattern, count(*) AS n_rows, any_value(k) AS n_missing_cols, count(*) / (SELECT count(*) FROM country_health) AS share
FROM p GROUP BY pattern
"""

_INTERP = ",\n".join(
    f"""CASE WHEN {c} IS NOT NULL THEN {c}
        WHEN last_value({c} IGNORE NULLS) OVER wb IS NULL THEN NULL
        WHEN first_value({c} IGNORE NULLS) OVER wa IS NULL THEN last_value({c} IGNORE NULLS) OVER wb
        ELSE last_value({c} IGNORE NULLS) OVER wb + (first_value({c} IGNORE NULLS) OVER wa - last_value({c} IGNORE NULLS) OVER wb)
             * (pos - last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wb)
             / (first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wa
                - last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wb) END AS {c}"""
    for c in INDICATORS)

PANEL_CLEAN_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY year) AS pos FROM country_health)
SELECT country, year, status,
{_INTERP}
FROM r
WINDOW wb AS (PARTITION BY country ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wa AS (PARTITION BY country ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

TREND_BY_STATUS_SQL = TREND_BY_STATUS_SQL.replace("country_panel_clean_view", f"({PANEL_CLEAN_SQL})")
