"""Models of how stroke patients recover: regressions of the follow-up score, posterior effects and checks of effect estimates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions import distributions as D
from halyard.operators.evaluation import regression_metrics
from halyard.operators.moments import centered_moments, linear_predictor
from halyard.operators.passes import matrix, summed
from halyard.plans.bayes import draws_summary
from halyard.plans.rehab import nullify_sentinels
from halyard.session import output_path, work_dir
from halyard.sources.tables import read_table, write_table


def patients(spark: SparkSession, folder: str) -> DataFrame:
    return nullify_sentinels(read_table(spark, folder, "rehab_cohort"))


# --- posterior effects of each patient ---

BASELINE = {"b_intercept": None, "b_age": "a", "b_los": "l", "b_hypertension": "h", "b_diabetes": "d", "b_heart": "c"}
EFFECT = {"b_trt": None, "b_trt_age": "a", "b_trt_hypertension": "h", "b_trt_diabetes": "d"}
PROFILE = {"a": "AGE_CAT", "l": "LOS", "h": "COMORB_HYPERTENSION", "d": "COMORB_DIABETES", "c": "COMORB_HEART"}
SUMMARY = ["effect_mean", "effect_sd", "effect_low", "effect_high", "prob_benefit", "baseline_prob"]
#: Complete draws that are sent to every task at most, 80 bytes each.
MOST_DRAWS = 500_000


def complete_draws(draws: DataFrame) -> np.ndarray:
    """The draws that have a value for every coefficient, as rows in the order of ``BASELINE`` and ``EFFECT``."""
    names = [*BASELINE, *EFFECT]
    values = [F.max(F.when(F.col("parameter") == n, F.col("value"))).alias(n) for n in names]
    wide = draws.where(F.col("parameter").isin(names)).groupBy("chain", "draw").agg(*values).dropna()
    found = wide.select(*names).limit(MOST_DRAWS + 1).toPandas().to_numpy(float)
    if len(found) > MOST_DRAWS:
        raise ValueError(f"more than {MOST_DRAWS} draws: thin the chains")
    return found


def posterior_effects(cases: DataFrame, draws: DataFrame) -> DataFrame:
    """Effect of treatment, in log-odds, and chance of a good outcome without it, for each patient over all draws.

    Patients share few profiles of age, stay and illnesses. Each profile is scored once, as a row times the matrix of draws,
    so neither rows nor time grow with patients times draws. Patients with an unknown value keep a row of nulls.
    """
    known = cases.dropna(subset=list(PROFILE.values()))
    spread = known.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).alias(c) for c in ("AGE_CAT", "LOS")]).first()
    sent = cases.sparkSession.sparkContext.broadcast(complete_draws(draws))
    scale = {n: (spread[c]["mean"] or 0.0, spread[c]["sd"] or np.inf) if c in ("AGE_CAT", "LOS") else (0.0, 1.0) for n, c in PROFILE.items()}

    def logit(values: dict[str, float], terms: dict[str, str | None], drawn: np.ndarray) -> np.ndarray:
        return drawn @ np.array([1.0 if name is None else values[name] for name in terms.values()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = sent.value
        for batch in batches:
            rows = []
            for row in matrix(batch):
                values = {n: (x - scale[n][0]) / scale[n][1] for n, x in zip(PROFILE, row)}
                effect, base = logit(values, EFFECT, drawn[:, len(BASELINE) :]), logit(values, BASELINE, drawn[:, : len(BASELINE)])
                low, high = np.quantile(effect, [0.025, 0.975])
                sd = effect.std(ddof=1) if len(effect) > 1 else None
                rows.append([effect.mean(), sd, low, high, (effect > 0).mean(), (1 / (1 + np.exp(-base))).mean()])
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c, pa.float64()) for c in zip(*rows)]], [*PROFILE.values(), *SUMMARY])

    keys = list(PROFILE.values())
    profiles = known.select(*[F.col(c).cast("double") for c in keys]).distinct()
    if not len(sent.value):
        profiles = profiles.limit(0)
    scored = profiles.mapInArrow(score, ", ".join(f"{c} double" for c in [*keys, *SUMMARY]))
    return cases.select("CASEID", *[F.col(c).cast("double") for c in keys]).join(scored, keys, "left").select("CASEID", *SUMMARY)


def patient_posterior_effects(spark: SparkSession, folder: str) -> DataFrame:
    return posterior_effects(patients(spark, folder), read_table(spark, folder, "effect_draws"))


# --- Bayesian linear regression ---

REGRESSORS = ["REHAB", "FIMTOTAL_A", "AGE_CAT", "LOS", "COMORBIDSUM"]


def gibbs_draws(spark: SparkSession, gram: np.ndarray, cross: np.ndarray, squares: float, n: float, names: list[str],
                variance: float = 1000.0, shape: float = 0.001, rate: float = 0.001, chains: int = 4, draws: int = 5000, seed: int = 7) -> DataFrame:
    """(chain, draw, parameter, value) of a linear model with normal errors, from its cross products alone.

    Each chain is one task. It alternates between the coefficients given the precision and the precision given the
    coefficients, and leaves out its first 200 draws.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chain in batch["id"].tolist():
                rng = np.random.default_rng([seed, chain])
                tau, kept = 1.0 / max(squares / max(n, 1), 1e-12), []
                for _ in range(draws + 200):
                    root = np.linalg.cholesky(tau * gram + np.eye(len(gram)) / variance)
                    mean = np.linalg.solve(root.T, np.linalg.solve(root, tau * cross))
                    beta = mean + np.linalg.solve(root.T, rng.standard_normal(len(gram)))
                    left = max(squares - 2 * beta @ cross + beta @ gram @ beta, 0.0)
                    tau = rng.gamma(shape + n / 2) / (rate + left / 2)
                    kept.append([*beta, tau**-0.5])
                table = pd.DataFrame(kept[200:], columns=[*names, "sigma"]).rename_axis("draw").reset_index()
                table = table.melt("draw", var_name="parameter")
                yield table.assign(chain=chain + 1, draw=table["draw"] + 1)[["chain", "draw", "parameter", "value"]]

    return spark.range(0, chains, 1, chains).mapInPandas(sample, "chain bigint, draw bigint, parameter string, value double")


def bayes_regression(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Posterior of the follow-up score's regression; the draws are written as the table ``rehab_regression_draws``."""
    cases = patients(spark, folder).select("FIMTOTAL_F", *REGRESSORS).dropna()
    scaled = REGRESSORS[1:]
    spread = cases.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).alias(c) for c in scaled]).first()
    centred = [((F.col(c) - (spread[c]["mean"] or 0.0)) / (spread[c]["sd"] or float("inf"))).alias(c) for c in scaled]
    design = cases.select(F.lit(1.0).alias("intercept"), "REHAB", *centred, F.col("FIMTOTAL_F").alias("y"))
    k = len(design.columns)
    total = summed(design, lambda rows: rows.T @ rows, k * k).reshape(k, k)
    path = output_path(spark, "rehab_regression_draws", out_dir)
    drawn = gibbs_draws(spark, total[:-1, :-1], total[:-1, -1], total[-1, -1], total[0, 0], ["intercept", *REGRESSORS])
    write_table(drawn, path)
    return draws_summary(spark.read.parquet(path)).select("parameter", "mean", "sd", "q025", "q975", "prob_positive")


# --- prediction of unknown scores ---

SCORE_TERMS = ["FIMTOTAL_A", "AGE_CAT", "FEMALE", "LOS", "REHAB", "COMORBIDSUM"]


def followup_prediction(spark: SparkSession, folder: str, level: float = 0.95) -> DataFrame:
    """Follow-up score of the patients who have none, with an interval for the single patient's score."""
    cases = patients(spark, folder)
    open_ = cases.where(F.col("FIMTOTAL_F").isNull())
    m = centered_moments(cases, {c: F.col(c) for c in ["FIMTOTAL_F", *SCORE_TERMS]})
    free = m.n - len(SCORE_TERMS) - 1
    spread = np.sqrt(np.diag(m.cross)) if m.n else np.zeros(1)
    if free < 1 or not (spread[1:] > 0).all() or np.linalg.matrix_rank((m.cross / np.outer(spread, spread))[1:, 1:], 1e-9) < len(SCORE_TERMS):
        return open_.select("CASEID", *[F.lit(None).cast("double").alias(c) for c in ("predicted", "low", "high")])
    inverse = np.linalg.inv(m.cross[1:, 1:])
    coef = inverse @ m.cross[1:, 0]
    error = (m.cross[0, 0] - coef @ m.cross[1:, 0]) / free
    x = [F.col(c) - float(mean) for c, mean in zip(SCORE_TERMS, m.means[1:])]
    predicted = F.lit(float(m.means[0])) + linear_predictor(coef, x)
    distance = linear_predictor(np.ones(len(x)), [x[i] * linear_predictor(inverse[i], x) for i in range(len(x))])
    half = D.t_ppf((1 + level) / 2, free) * F.sqrt(error * (1 + 1 / m.n + distance))
    return open_.select("CASEID", predicted.alias("predicted"), (predicted - half).alias("low"), (predicted + half).alias("high"))


# --- leaderboard of regression models ---

CODES = ["RACE", "MARITAL", "SCHOOL"]


def recovery_leaderboard(spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Held-out error of five regression models of the follow-up score.

    Fills, encodings and models are learned on the training cases only. The held-out predictions of all models are
    written as ``rehab_recovery_predictions``, the best model with its preprocessing as ``rehab_recovery_model``.
    """
    cases = patients(spark, folder).where(F.col("FIMTOTAL_F").isNotNull()).withColumn("label", F.col("FIMTOTAL_F").cast("double"))
    numbers = [c for c in cases.columns if c not in ("CASEID", "label", *CODES) and not c.endswith(("_F", "_Y"))]
    table = cases.select("CASEID", "label", *[F.col(c).cast("double") for c in numbers], *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in CODES])
    held = F.pmod(F.xxhash64(F.lit(seed), "CASEID"), F.lit(5)) == 0
    train, test = table.where(~held).persist(), table.where(held).persist()
    known = train.agg(*[F.count(c).alias(c) for c in numbers]).first()
    used = [c for c in numbers if known[c]]  # a column without any value has no median
    prepare = [
        Imputer(strategy="median", inputCols=used, outputCols=[f"{c}_filled" for c in used]),
        StringIndexer(inputCols=CODES, outputCols=[f"{c}_index" for c in CODES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in CODES], outputCols=[f"{c}_levels" for c in CODES]),
        VectorAssembler(inputCols=[*[f"{c}_filled" for c in used], *[f"{c}_levels" for c in CODES]], outputCol="features"),
    ]
    models = {
        "mean": LinearRegression(maxIter=1, regParam=1e12),
        "linear": LinearRegression(regParam=0.01, elasticNetParam=0.0),
        "tree": DecisionTreeRegressor(maxDepth=6, minInstancesPerNode=10, seed=seed),
        "forest": RandomForestRegressor(numTrees=60, maxDepth=9, featureSubsetStrategy="0.5", seed=seed),
        "boosted": GBTRegressor(maxIter=30, maxDepth=3, stepSize=0.2, seed=seed),
    }
    ready = Pipeline(stages=prepare).fit(train)
    rows = ready.transform(train).select("features", "label").persist()
    fitted = {name: model.fit(rows) for name, model in models.items()}
    scored = ready.transform(test)
    each = [m.transform(scored).select(F.lit(n).alias("model"), "CASEID", "label", "prediction") for n, m in fitted.items()]
    path = output_path(spark, "rehab_recovery_predictions", out_dir)
    write_table(reduce(DataFrame.union, each), path)
    for used_table in (train, test, rows):
        used_table.unpersist()
    result = ranked(spark.read.parquet(path), "label", "prediction")
    best = result.where("rank = 1").first()
    if best:
        whole = Pipeline(stages=[*ready.stages, fitted[best["model"]]]).fit(train)
        whole.write().overwrite().save(output_path(spark, "rehab_recovery_model", out_dir))
    return result.select("model", "n_test", "mse", "rmse", "mae", "rmsle", "r2", "rank")


def ranked(predictions: DataFrame, y: str, predicted: str) -> DataFrame:
    """Errors of each model over its predictions, ranked by root mean squared error."""
    errors = regression_metrics(predictions, y, predicted, ["model"]).withColumnRenamed("n", "n_test")
    return errors.withColumn("rank", F.row_number().over(Window.orderBy("rmse", "model")))  # one row for each model


# --- recovery of known effects ---

HALVES = 6


def effect_intervals(cases: DataFrame, features: list[str], seed: int = 42) -> DataFrame:
    """``predicted``, ``low`` and ``high``: each case's treatment effect and its 95% interval, without its own outcome.

    Cases (id, treated, outcome and features) are split in two, and each part is predicted from the other. There,
    least-squares fits of the treated and of the others, and the share of treated, turn outcomes into unbiased scores of
    the effect. Forests then regress the scores on the features, each on another half of the part. Their mean is the
    prediction. Half samples vary as much around the whole part's fit as that fit does around the truth, so their spread
    gives the interval. Unknown features count as a value below all others.
    """
    work_dir(cases.sparkSession)
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in features]
    fold = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(2)).alias("fold")
    half = F.xxhash64(F.lit(seed + 1), "id").alias("half")
    known = VectorAssembler(inputCols=features, outputCol="features").transform(
        cases.select("id", F.col("treated").cast("double").alias("t"), F.col("outcome").cast("double").alias("y"), "true_effect", *filled, fold, half)
    ).checkpoint()
    done = []
    for part in (0, 1):
        train, rest = known.where(F.col("fold") != part), known.where(F.col("fold") == part)
        line = LinearRegression(labelCol="y", regParam=1e-3, elasticNetParam=0.0)
        fits = [line.fit(train.where(F.col("t") == arm)) for arm in (0, 1)]
        share = train.agg(F.avg("t")).first()[0]
        x = [F.col(c) for c in features]
        m0, m1 = [F.lit(float(f.intercept)) + linear_predictor(f.coefficients.toArray(), x) for f in fits]
        score = m1 - m0 + F.col("t") * (F.col("y") - m1) / share - (1 - F.col("t")) * (F.col("y") - m0) / (1 - share)
        scored = train.withColumn("score", score).persist()
        for i in range(HALVES):
            # each pair of forests takes the two complementary halves of one split
            chosen = scored.where(F.getbit("half", F.lit(i // 2)) == i % 2)
            forest = RandomForestRegressor(labelCol="score", numTrees=15, maxDepth=4, minInstancesPerNode=40, featureSubsetStrategy="all", seed=seed + i)
            rest = forest.fit(chosen).transform(rest).withColumnRenamed("prediction", f"half_{i}")
        scored.unpersist()
        done.append(rest)
    each = F.array(*[f"half_{i}" for i in range(HALVES)])
    mean = F.aggregate(each, F.lit(0.0), lambda a, v: a + v) / HALVES
    spread = F.sqrt(F.aggregate(each, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean)) / (HALVES - 1))
    wide = D.t_ppf(0.975, HALVES - 1) * spread
    return done[0].union(done[1]).select("id", "true_effect", mean.alias("predicted"), (mean - wide).alias("low"), (mean + wide).alias("high"))


def effect_recovery(scenarios: dict[str, DataFrame], features: list[str]) -> DataFrame:
    """How well estimated effects agree with the true ones, one row for each scenario.

    Each scenario holds cases (id, treated, outcome, true_effect and features) whose true effects are known, because they
    were planted or come from a simulation.
    """
    rows = []
    for name, cases in scenarios.items():
        gap = F.col("predicted") - F.col("true_effect")
        spread = [F.when(F.stddev_pop(c) > 1e-9, F.stddev_pop(c)) for c in ("true_effect", "predicted")]  # null for constants
        rows.append(effect_intervals(cases, features).agg(
            F.count("*").alias("n"), F.avg("true_effect").alias("mean_true"), F.avg("predicted").alias("mean_predicted"),
            (F.covar_pop("true_effect", "predicted") / spread[0] / spread[1]).alias("correlation"), F.sqrt(F.avg(gap * gap)).alias("rmse"),
            F.avg(F.abs(gap)).alias("mae"), F.avg(F.col("true_effect").between(F.col("low"), F.col("high")).cast("double")).alias("coverage"),
            (F.avg(gap) - 1.96 * F.stddev_samp(gap)).alias("limit_low"), (F.avg(gap) + 1.96 * F.stddev_samp(gap)).alias("limit_high"),
        ).select(F.lit(name).alias("scenario"), "*"))
    return reduce(DataFrame.union, rows)
