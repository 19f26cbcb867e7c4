"""Liver cirrhosis follow-up jobs: survival curves, tests, Cox models, concordance, imputation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions import distributions as D
from halyard.operators import survival as S
from halyard.operators.association import chi_square_pairs, missing_correlations, mixed_associations, numeric_columns
from halyard.operators.moments import linear_predictor
from halyard.operators.ordering import average_ranks, equal_count_groups, ordered_prefix, stable_uniform
from halyard.operators.passes import summed
from halyard.operators.results import small_frame
from halyard.session import work_dir
from halyard.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "liver_cases")


def followup(df: DataFrame) -> DataFrame:
    """Rows with a recognised status and a follow-up time, with ``time`` and ``event``."""
    return df.withColumn("event", S.status_event("Status")).where(
        F.col("event").isNotNull() & F.col("N_Days").isNotNull()).withColumn("time", F.col("N_Days"))


def _fu(spark, folder):
    return followup(_raw(spark, folder))


def km(spark: SparkSession, folder: str) -> DataFrame:
    out = S.kaplan_meier(_fu(spark, folder).withColumnRenamed("Drug", "drug"), "time", "event", ["drug"])
    return out.select("drug", F.col("time").cast("long"), "n_risk", "n_event", "n_censor", "survival", "se",
                      F.col("median_time").cast("long"))


def logrank_test(spark: SparkSession, folder: str) -> DataFrame:
    df = _fu(spark, folder).where(F.col("Drug").isNotNull()).withColumnRenamed("Drug", "drug")
    return S.logrank(df, "time", "event", "drug")


def cox_terms() -> dict:
    """Model terms of the Cox model as expressions over the raw columns."""
    return {
        "age_years": F.col("Age") / 365.25,
        "log_bilirubin": F.when(F.col("Bilirubin") > 0, F.log("Bilirubin")),
        "Albumin": F.col("Albumin"),
        "edema_S": F.when(F.col("Edema").isNull(), None).otherwise((F.col("Edema") == "S").cast("double")),
        "edema_Y": F.when(F.col("Edema").isNull(), None).otherwise((F.col("Edema") == "Y").cast("double")),
        "Stage": F.col("Stage").cast("double"),
    }

COX_SCHEMA = ("term string, coef double, se double, hazard_ratio double, ci_low double, ci_high double, z double, "
              "p_value double, lr_statistic double, neg2_loglik double, aic double, n bigint")


def cox(spark: SparkSession, folder: str) -> DataFrame:
    res = S.cox_fit(_fu(spark, folder), "time", "event", cox_terms(), ties="efron")
    return small_frame(spark, S.cox_table(res), COX_SCHEMA)


def step_terms() -> dict:
    """Candidate whole terms for stepwise selection (Edema is one term of two indicators)."""
    t = cox_terms()
    return {
        "age_years": {"age_years": t["age_years"]},
        "log_bilirubin": {"log_bilirubin": t["log_bilirubin"]},
        "Albumin": {"Albumin": t["Albumin"]},
        "Edema": {"edema_S": t["edema_S"], "edema_Y": t["edema_Y"]},
        "Stage": {"Stage": t["Stage"]},
        "treated": {"treated": F.when(F.col("Drug").isNull(), None).otherwise((F.col("Drug") == "Active").cast("double"))},
        "Copper": {"Copper": F.col("Copper")},
    }


def cox_stepwise(spark: SparkSession, folder: str) -> DataFrame:
    """Backward elimination from all terms and forward selection from none, by AIC (whole terms)."""
    df = _fu(spark, folder)
    steps = step_terms()
    cols = {}
    for t in steps.values():
        cols.update(t)
    df = df.select("time", "event", *[e.alias(n) for n, e in cols.items()]).dropna().cache()
    aic_cache: dict[frozenset, float] = {}
    coef_cache: dict[frozenset, dict] = {}

    def aic(terms: frozenset, parent: frozenset | None = None) -> float:
        if terms not in aic_cache:
            if not terms:
                res = S.cox_fit(df.withColumn("_z", F.lit(0.0)), "time", "event", {"_z": F.col("_z")}, max_iter=0)
                aic_cache[terms] = -2 * res.loglik0
                coef_cache[terms] = {}
            else:
                exprs = {n: F.col(n) for t in sorted(terms) for n in steps[t]}
                res = S.cox_fit(df, "time", "event", exprs, init=coef_cache.get(parent), tol=1e-7)
                aic_cache[terms] = -2 * res.loglik + 2 * len(exprs)
                coef_cache[terms] = dict(zip(res.terms, res.coef.tolist()))
        return aic_cache[terms]

    rows = []
    for direction in ("backward", "forward"):
        current = frozenset(steps) if direction == "backward" else frozenset()
        step = 0
        rows.append(dict(direction=direction, step=step, action="start", term=None, aic=aic(current),
                         terms=",".join(sorted(current))))
        while True:
            moves = ([(t, current - {t}) for t in sorted(current)] if direction == "backward"
                     else [(t, current | {t}) for t in sorted(set(steps) - current)])
            if not moves:
                break
            best_t, best_set = min(moves, key=lambda m: (aic(m[1], current), m[0]))
            if aic(best_set) >= aic(current):
                break
            step += 1
            current = best_set
            rows.append(dict(direction=direction, step=step, action="drop" if direction == "backward" else "add",
                             term=best_t, aic=aic(current), terms=",".join(sorted(current))))
    df.unpersist()
    return small_frame(spark, rows, "direction string, step int, action string, term string, aic double, terms string")


def ph_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the hazard ratios of the Cox model stay the same over time, per term and for all together."""
    return small_frame(spark, S.proportional_hazards(_fu(spark, folder), "time", "event", cox_terms()),
                       "term string, rho double, chi2 double, df int, p_value double")


def hazard_by_risk_tertile(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment hazard ratio (one-term Breslow Cox fit) within each bilirubin tertile."""
    df = _fu(spark, folder).where(F.col("Drug").isNotNull()).select(
        "ID", "time", "event", "Bilirubin", (F.col("Drug") == "Active").cast("double").alias("treated"))
    binned = equal_count_groups(df, [F.col("Bilirubin").asc_nulls_last(), F.col("ID")], 3).cache()
    stats = {r["bin"]: r for r in binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("event").alias("d"),
        F.sum(F.col("event") * F.col("treated")).alias("d1"),
        F.sum(F.col("event") * (1 - F.col("treated"))).alias("d0")).collect()}
    rows = []
    for b in sorted(stats):
        s = stats[b]
        row = dict(tertile=b, n=s["n"], n_events=int(s["d"] or 0))
        if (s["d1"] or 0) > 0 and (s["d0"] or 0) > 0:
            res = S.cox_fit(binned.where(F.col("bin") == b), "time", "event", {"treated": F.col("treated")},
                            ties="breslow")
            coef, se = float(res.coef[0]), float(math.sqrt(res.cov[0, 0]))
            row.update(hazard_ratio=math.exp(coef), ci_low=math.exp(coef - 1.959964 * se),
                       ci_high=math.exp(coef + 1.959964 * se), p_value=D.norm_two_sided(coef / se))
        rows.append(row)
    binned.unpersist()
    return small_frame(spark, rows, "tertile int, n bigint, n_events bigint, hazard_ratio double, ci_low double, "
                                    "ci_high double, p_value double")


def rank_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney U of bilirubin by sex and Kruskal-Wallis H across stages (average ranks, tie-corrected)."""
    raw = _raw(spark, folder).where(F.col("Bilirubin").isNotNull())
    rows = []
    for test, group, df in (("sex", "Sex", raw.where(F.col("Sex").isNotNull())),
                            ("stage", "Stage", raw.where(F.col("Stage").isNotNull()))):
        ranks = average_ranks(df, "Bilirubin")
        per = df.groupBy(group, "Bilirubin").agg(F.count(F.lit(1)).alias("c")).join(
            ranks.select("Bilirubin", "avg_rank"), "Bilirubin")
        sums = {r[group]: (r["n"], r["rs"]) for r in per.groupBy(group).agg(
            F.sum("c").alias("n"), F.sum(F.col("c") * F.col("avg_rank")).alias("rs")).collect()}
        ties = ranks.agg(F.sum(F.pow(F.col("n"), 3) - F.col("n")).alias("t"), F.sum("n").alias("N")).collect()[0]
        n_all, tsum = float(ties["N"]), float(ties["t"] or 0.0)
        if test == "sex":
            nf, rf = sums.get("F", (0, 0.0))
            nm = n_all - nf
            u = rf - nf * (nf + 1) / 2
            mu = nf * nm / 2
            var = nf * nm / 12 * ((n_all + 1) - tsum / (n_all * (n_all - 1)))
            z = (abs(u - mu) - 0.5) / math.sqrt(var) if var > 0 else None
            rows.append(dict(test="sex", n=int(n_all), statistic=u, df=None, p_value=D.norm_two_sided(z)))
        else:
            h = 12 / (n_all * (n_all + 1)) * sum(rs * rs / n for n, rs in sums.values()) - 3 * (n_all + 1)
            h /= 1 - tsum / (n_all ** 3 - n_all)
            dof = len(sums) - 1
            rows.append(dict(test="stage", n=int(n_all), statistic=h, df=dof, p_value=D.chi2_sf(h, dof)))
    return small_frame(spark, rows, "test string, n bigint, statistic double, df int, p_value double")


CATEGORICAL = ["Status", "Drug", "Sex", "Ascites", "Hepatomegaly", "Spiders", "Edema", "Stage"]


def cramers_v(spark: SparkSession, folder: str) -> DataFrame:
    """Cramér's V for every ordered pair of categorical columns, listwise complete."""
    df = _raw(spark, folder).select(F.upper(F.trim("Status")).alias("Status"), *CATEGORICAL[1:]).dropna()
    chi = chi_square_pairs(df, [(a, b) for i, a in enumerate(CATEGORICAL) for b in CATEGORICAL[i + 1:]])
    k = F.least("r", "c") - 1
    v = F.when(k > 0, F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / (F.col("n") * k)))
    one = chi.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "n", v.alias("v"))
    both = one.unionByName(one.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "v"))
    return both.withColumn("v_rounded", F.bround("v", 2))


def mixed_association(spark: SparkSession, folder: str) -> DataFrame:
    """Association of every pair of clinical columns, each measured as its types require."""
    df = _raw(spark, folder).drop("ID").withColumn("Status", F.upper(F.trim("Status")))
    numeric = [c for c in numeric_columns(df) if c != "Stage"]
    rows = mixed_associations(df, [c for c in df.columns if c not in numeric])
    return small_frame(spark, rows, "col_a string, col_b string, n bigint, measure string, value double")


def missing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Which clinical columns are missing together, and which values go with a missing one."""
    return missing_correlations(_raw(spark, folder).drop("ID"))


def concordance(df: DataFrame, time: str, event: str, risk: str, partitions: int | None = None) -> DataFrame:
    """Harrell's C without forming pairs.

    Rows collapse to (time, risk) cells.  Cells are range-partitioned by time:
    pairs across partitions are counted from per-partition risk histograms
    (suffix sums over later partitions, prefix sums over risk ranks on a
    partition-by-risk grid); pairs inside a partition are counted by a sweep
    with a Fenwick tree over risk ranks.  Equal times never straddle partitions.
    """
    spark = df.sparkSession
    work_dir(spark)
    k = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cells = df.where(F.col(risk).isNotNull()).groupBy(F.col(time).alias("t"), F.col(risk).alias("r")).agg(
        F.sum(event).cast("long").alias("ne"), F.sum(1 - F.col(event)).cast("long").alias("nc"))
    ranks = ordered_prefix(cells.select("r").distinct(), [F.col("r")]).select("r", F.col("_pos").alias("rho"))
    ranged = cells.join(ranks, "r").repartitionByRange(k, "t").withColumn("_pid", F.spark_partition_id()).checkpoint()

    # Pairs across partitions.
    m = ranged.groupBy("_pid", "rho").agg(F.sum(F.col("ne") + F.col("nc")).alias("m"))
    pids = ranged.select("_pid").distinct()
    grid = pids.crossJoin(ranks.select("rho")).join(m, ["_pid", "rho"], "left").fillna(0, ["m"])
    later = Window.partitionBy("rho").orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("s", F.coalesce(F.sum("m").over(later), F.lit(0)))
    below = Window.partitionBy("_pid").orderBy("rho").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("_pid").orderBy("rho").rowsBetween(1, Window.unboundedFollowing)
    grid = grid.select("_pid", "rho", F.coalesce(F.sum("s").over(below), F.lit(0)).alias("lt"),
                       F.coalesce(F.sum("s").over(above), F.lit(0)).alias("gt"), F.col("s").alias("eq"))
    cross = ranged.where(F.col("ne") > 0).join(grid, ["_pid", "rho"]).agg(
        F.sum(F.col("ne") * F.col("lt")).alias("conc"), F.sum(F.col("ne") * F.col("gt")).alias("disc"),
        F.sum(F.col("ne") * F.col("eq")).alias("tied"),
        F.sum(F.col("ne") * (F.col("lt") + F.col("gt") + F.col("eq"))).alias("comp"))

    # Pairs inside a partition.
    def sweep(batches):
        frames = [b for b in batches]
        if not frames:
            return
        pdf = pd.concat(frames)
        if len(pdf) == 0:
            return
        pdf = pdf.sort_values("t", ascending=False)
        rho = pdf["rho"].to_numpy()
        uniq = np.unique(rho)
        loc = np.searchsorted(uniq, rho) + 1
        tree = np.zeros(len(uniq) + 1, dtype=np.int64)

        def add(i, v):
            while i < len(tree):
                tree[i] += v
                i += i & -i

        def pref(i):
            s = 0
            while i > 0:
                s += tree[i]
                i -= i & -i
            return s

        t = pdf["t"].to_numpy()
        ne = pdf["ne"].to_numpy()
        nc = pdf["nc"].to_numpy()
        total = 0
        conc = disc = tied = comp = 0
        i = 0
        n = len(pdf)
        while i < n:
            j = i
            while j < n and t[j] == t[i]:
                j += 1
            # censored cells at this very time, by rank
            cen = {}
            for a in range(i, j):
                if nc[a]:
                    cen[loc[a]] = cen.get(loc[a], 0) + int(nc[a])
            cen_keys = np.array(sorted(cen), dtype=np.int64)
            cen_cum = np.cumsum([cen[c] for c in cen_keys]) if len(cen_keys) else np.zeros(0, dtype=np.int64)
            cen_tot = int(cen_cum[-1]) if len(cen_cum) else 0
            for a in range(i, j):
                if ne[a] == 0:
                    continue
                lo = pref(loc[a] - 1)
                eq = pref(loc[a]) - lo
                hi = total - lo - eq
                pos = np.searchsorted(cen_keys, loc[a])
                c_lo = int(cen_cum[pos - 1]) if pos > 0 else 0
                c_eq = cen.get(loc[a], 0)
                c_hi = cen_tot - c_lo - c_eq
                conc += int(ne[a]) * (lo + c_lo)
                disc += int(ne[a]) * (hi + c_hi)
                tied += int(ne[a]) * (eq + c_eq)
                comp += int(ne[a]) * (total + cen_tot)
            for a in range(i, j):
                add(loc[a], int(ne[a] + nc[a]))
                total += int(ne[a] + nc[a])
            i = j
        yield pd.DataFrame(dict(conc=[conc], disc=[disc], tied=[tied], comp=[comp]))

    schema = "conc long, disc long, tied long, comp long"
    inner = ranged.select("t", "rho", "ne", "nc").mapInPandas(sweep, schema).agg(
        *[F.sum(c).alias(c) for c in ("conc", "disc", "tied", "comp")])
    both = cross.unionByName(inner).agg(*[F.sum(c).alias(c) for c in ("conc", "disc", "tied", "comp")])
    return both.select(F.col("comp").cast("long").alias("n_comparable"), F.col("conc").cast("long").alias("n_concordant"),
                       F.col("disc").cast("long").alias("n_discordant"), F.col("tied").cast("long").alias("n_tied_risk"),
                       F.try_divide(F.col("conc") + F.col("tied") / 2.0, F.col("comp")).alias("c_index"))


def concordance_bilirubin(spark: SparkSession, folder: str) -> DataFrame:
    return concordance(_fu(spark, folder), "time", "event", "Bilirubin")


HORIZONS = [365, 1095, 1825]


def time_auc(spark: SparkSession, folder: str, risk: str = "Bilirubin") -> DataFrame:
    """Censoring-weighted AUC at each horizon: cases die by the horizon (weight 1/G(t-)), controls outlive it.

    G is the Kaplan-Meier curve of censoring over distinct times; case-control
    comparisons come from cumulative control counts per distinct risk value.
    """
    d = _fu(spark, folder).where(F.col(risk).isNotNull()).select("time", "event", F.col(risk).alias("r")).cache()
    cells = d.groupBy("time").agg(F.sum(1 - F.col("event")).alias("c"), F.count(F.lit(1)).alias("m"))
    w = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    wf = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    g = cells.withColumn("n", F.sum("m").over(w)).withColumn("G", F.product(1 - F.col("c") / F.col("n")).over(wf))
    g = g.withColumn("G_before", F.coalesce(F.lag("G").over(Window.orderBy("time")), F.lit(1.0)))
    gt = g.select("time", "G", "G_before").cache()
    rows = []
    for h in HORIZONS:
        g_h = gt.where(F.col("time") <= h).agg(F.min("G").alias("g")).collect()[0]["g"] or 1.0
        cases = d.where((F.col("time") <= h) & (F.col("event") == 1)).join(gt, "time").select(
            "r", (1.0 / F.col("G_before")).alias("w"))
        controls = d.where(F.col("time") > h).groupBy("r").agg(F.count(F.lit(1)).alias("k"))
        n_ctrl = controls.agg(F.sum("k")).collect()[0][0] or 0
        values = controls.unionByName(cases.select("r", F.lit(0).cast("long").alias("k"))).groupBy("r").agg(
            F.sum("k").alias("k"))
        ranked = ordered_prefix(values, [F.col("r")], {"k": F.col("k")}).select("r", "k", "_before_k")
        agg = cases.join(ranked, "r").agg(
            F.sum("w").alias("sw"), F.count(F.lit(1)).alias("n_cases"),
            F.sum(F.col("w") * (F.col("_before_k") + F.col("k") / 2.0)).alias("known")).collect()[0]
        extra = 0.0
        num = (agg["known"] or 0.0) + extra
        den = (agg["sw"] or 0.0) * n_ctrl
        auc = num / den if den > 0 else None
        rows.append(dict(horizon_days=h, n_cases=int(agg["n_cases"] or 0), n_controls=int(n_ctrl),
                         censoring_survival=float(g_h), auc=auc))
    d.unpersist()
    return small_frame(spark, rows, "horizon_days int, n_cases bigint, n_controls bigint, censoring_survival double, "
                                    "auc double")


LABS = ["Bilirubin", "Cholesterol", "Albumin", "Copper", "Alk_Phos", "SGOT", "Tryglicerides", "Platelets", "Prothrombin"]


def iterative_impute(spark: SparkSession, folder: str, rounds: int = 10, tolerance: float = 1e-3) -> DataFrame:
    """Fill missing labs by regressing each incomplete column on the others, in rounds.

    Cells start at the column mean.  A round adds up the cross products of all columns in one pass, fits every column
    on the rows where it was observed, and refills all missing cells at once.  Rounds end once no coefficient
    (in standard units) moves by more than ``tolerance``.  A column without any value stays empty.
    """
    raw = _raw(spark, folder).select("ID", *[F.col(c).cast("double").alias(c) for c in LABS])
    work_dir(spark)
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in LABS], *[F.stddev_pop(c).alias(f"s_{c}") for c in LABS]).first()
    labs = [c for c in LABS if stats[f"m_{c}"] is not None]
    mean = {c: stats[f"m_{c}"] for c in labs}
    scale = {c: stats[f"s_{c}"] or 1.0 for c in labs}
    k = len(labs)
    # z-scores, 0 where missing, beside the original values
    cur = raw.select("*", *[F.coalesce((F.col(c) - mean[c]) / scale[c], F.lit(0.0)).alias(f"_{c}") for c in labs])
    cur = cur.checkpoint()
    before = np.zeros((k, k + 1))
    for _ in range(rounds if k else 0):
        def products(rows):
            x = np.column_stack([np.ones(len(rows)), rows[:, :k]])
            return np.concatenate([(x[known > 0].T @ x[known > 0]).ravel() for known in rows[:, k:].T])

        design = cur.select(*[f"_{c}" for c in labs], *[F.col(c).isNotNull().cast("double").alias(f"k_{c}") for c in labs])
        cross = summed(design, products, k * (k + 1) ** 2).reshape(k, k + 1, k + 1)
        coef = np.zeros((k, k + 1))
        for i in range(k):
            others = [j for j in range(k + 1) if j != i + 1]
            coef[i, others] = np.linalg.lstsq(cross[i][np.ix_(others, others)], cross[i][others, i + 1], rcond=None)[0]
        ones = [F.lit(1.0)] + [F.col(f"_{c}") for c in labs]
        cur = cur.withColumns({f"_{c}": F.when(F.col(c).isNull(), linear_predictor(coef[i], ones)).otherwise(F.col(f"_{c}"))
                               for i, c in enumerate(labs)}).checkpoint()
        if np.max(np.abs(coef - before)) < tolerance:
            break
        before = coef
    filled = [F.coalesce(F.col(c), F.col(f"_{c}") * scale[c] + mean[c]).alias(c) if c in mean else F.col(c) for c in LABS]
    return cur.select("ID", *filled, *[F.col(c).isNull().alias(f"{c}_imputed") for c in LABS])


FOREST_CATEGORICAL = ["Drug", "Sex", "Ascites", "Hepatomegaly", "Spiders", "Edema", "Stage"]


def forest_impute(spark: SparkSession, folder: str, rounds: int = 10, holdout_percent: int = 10,
                  seed: int = 42) -> DataFrame:
    """Every case with its missing labs (regression forests) and clinical categories (classification forests) filled.

    Cells start at the column median or mode.  Each round fits a forest for every column with gaps, on the rows where
    it is known and with the fill of the other columns as features, and then refills all unknown cells at once.
    Rounds end once the fill no longer moves less than in the round before; that earlier fill counts.
    A hash-chosen ``holdout_percent`` of the known cells of each column is hidden and imputed like the rest, and put
    back in the result.  Its errors stand in two maps by column: ``nrmse`` (root mean squared error over the standard
    deviation of the true values) for labs, ``misclassified_share`` for categories.  A column without any value stays
    empty.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    work_dir(spark)
    raw = _raw(spark, folder).select("ID", *[F.col(c).cast("double").alias(c) for c in LABS],
                                     *[F.col(c).cast("string").alias(c) for c in FOREST_CATEGORICAL])
    some = raw.agg(*[F.count(c).alias(c) for c in LABS + FOREST_CATEGORICAL]).first()
    labs, cats = [c for c in LABS if some[c]], [c for c in FOREST_CATEGORICAL if some[c]]
    cols, levels = labs + cats, {}
    if cats:
        indexer = StringIndexer(inputCols=cats, outputCols=[f"_{c}" for c in cats], handleInvalid="keep",
                                stringOrderType="alphabetAsc").fit(raw)
        levels = dict(zip(cats, indexer.labelsArray))
        raw = indexer.transform(raw).withColumns({c: F.when(F.col(c).isNotNull(), F.col(f"_{c}")) for c in cats})
    hidden = {c: stable_uniform(seed, "ID", F.lit(c)) * 100 < holdout_percent for c in cols}
    cur = raw.select("ID", *[F.col(c).alias(f"_true_{c}") for c in cols],
                     *[F.when(~hidden[c], F.col(c)).alias(c) for c in cols])
    start = cur.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"n_{c}") for c in cols],
                    *[F.median(c).alias(c) for c in labs], *[F.mode(c, True).alias(c) for c in cats],
                    *[F.var_pop(c).alias(f"v_{c}") for c in labs]).first()
    cur = cur.select("*", *[F.col(c).isNotNull().alias(f"_known_{c}") for c in cols]).withColumns(
        {c: F.coalesce(F.col(c), F.lit(float(start[c] or 0.0))) for c in cols}).checkpoint()
    gaps = [c for c in cols if 0 < start[f"n_{c}"] < start["n"]]
    moved_before = math.inf
    for _ in range(rounds if gaps and len(cols) > 1 else 0):
        before = cur.withColumns({f"_was_{c}": F.col(c) for c in cols})
        nxt = before
        for c in gaps:
            features = VectorAssembler(inputCols=[f"_was_{o}" for o in cols if o != c], outputCol="features")
            forest = RandomForestRegressor if c in labs else RandomForestClassifier
            model = forest(labelCol=c, numTrees=20, maxDepth=8, seed=seed).fit(features.transform(before.where(f"_known_{c}")))
            nxt = model.transform(features.transform(nxt)).withColumn(
                c, F.when(F.col(f"_known_{c}"), F.col(c)).otherwise(F.col("prediction"))) \
                .drop("features", "prediction", "rawPrediction", "probability")
        nxt = nxt.checkpoint()
        steps = [F.pow(F.col(c) - F.col(f"_was_{c}"), 2) / (start[f"v_{c}"] or 1.0) if c in labs
                 else (F.col(c) != F.col(f"_was_{c}")).cast("double") for c in gaps]
        moved = nxt.agg(F.avg(sum(steps, F.lit(0.0)))).first()[0]
        if moved >= moved_before:
            break
        cur, moved_before = nxt.drop(*[f"_was_{c}" for c in cols]), moved

    held = {c: F.col(f"_true_{c}").isNotNull() & ~F.col(f"_known_{c}") for c in cols}
    wrong = {c: F.avg(F.when(held[c], F.pow(F.col(c) - F.col(f"_true_{c}"), 2))) if c in labs
             else F.avg(F.when(held[c], (F.col(c) != F.col(f"_true_{c}")).cast("double"))) for c in cols}
    errors = cur.agg(F.count(F.lit(1)), *[e.alias(c) for c, e in wrong.items()],
                     *[F.var_pop(F.when(held[c], F.col(f"_true_{c}"))).alias(f"v_{c}") for c in labs]).first()
    nrmse = {c: math.sqrt(errors[c] / errors[f"v_{c}"]) for c in labs if errors[c] is not None and errors[f"v_{c}"]}
    shares = {c: errors[c] for c in cats if errors[c] is not None}

    def filled(c: str) -> Column:
        if c not in cols:
            return F.lit(None).cast("double" if c in LABS else "string").alias(c)
        value = F.coalesce(F.col(f"_true_{c}"), F.col(c))
        return (value if c in labs else F.array(*[F.lit(v) for v in levels[c]])[value.cast("int")]).alias(c)

    def by_column(values: dict) -> Column:
        pairs = [F.lit(v) for pair in values.items() for v in pair]
        return F.create_map(*pairs).cast("map<string,double>")

    return cur.select("ID", *[filled(c) for c in LABS + FOREST_CATEGORICAL],
                      F.array_compact(F.array(*[F.when(F.col(f"_true_{c}").isNull(), F.lit(c)) for c in cols])).alias("imputed"),
                      by_column(nrmse).alias("nrmse"), by_column(shares).alias("misclassified_share"))
