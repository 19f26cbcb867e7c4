"""Does the drug's effect on survival differ between risk groups? Tests of the Cox model with interactions."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions import distributions as D
from halyard.operators import survival as S
from halyard.operators.ordering import equal_count_groups
from halyard.operators.results import small_frame
from halyard.plans.liver import followup
from halyard.sources.tables import read_table

TERMS = {"treated": "treated", "tertile_2": "cast(bin = 2 as double)", "tertile_3": "cast(bin = 3 as double)",
         "treated_2": "treated * cast(bin = 2 as double)", "treated_3": "treated * cast(bin = 3 as double)"}
#: Coefficients that each type-3 test holds to be zero.
TYPE_3 = {"type3_drug": [0], "type3_tertile": [1, 2], "type3_interaction": [3, 4]}
#: An estimate whose information falls below this is on its way to infinity.
LEAST_INFORMATION = 1e-5


def finite_fit(cases: DataFrame) -> S.CoxResult | None:
    """The model's fit, or None if its likelihood has no finite maximum."""
    try:
        fit = S.cox_fit(cases, "time", "event", {n: F.expr(e) for n, e in TERMS.items()}, ties="breslow")
    except np.linalg.LinAlgError:
        return None
    information = np.linalg.eigvalsh(np.linalg.pinv(fit.cov, hermitian=True))
    return fit if fit.converged and np.isfinite(fit.cov).all() and information[0] > LEAST_INFORMATION else None


def cox_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Global and type-3 tests of treatment, bilirubin tertile and their interaction, with fit criteria."""
    rows = followup(read_table(spark, folder, "liver_cases")).where(F.col("Drug").isNotNull())
    rows = rows.select("ID", "time", "event", "Bilirubin", (F.col("Drug") == "Active").cast("double").alias("treated"))
    cases = equal_count_groups(rows, [F.col("Bilirubin").asc_nulls_last(), F.col("ID")], 3).persist(StorageLevel.MEMORY_AND_DISK)
    n, events = cases.agg(F.count("*"), F.coalesce(F.sum("event"), F.lit(0))).first()
    null = -2 * S.cox_fit(cases, "time", "event", {"none": F.lit(0.0)}, ties="breslow", max_iter=0).loglik0 if events else 0.0
    fit = finite_fit(cases) if events else None
    cases.unpersist()
    shared = dict(n=n, n_events=int(events), neg2_loglik_null=null, aic_null=null, sbc_null=null)
    tests = {"likelihood_ratio": (None, 5), "score": (None, 5), "wald": (None, 5)} | {t: (None, len(at)) for t, at in TYPE_3.items()}
    if fit is not None:
        def wald(at: list[int]) -> float:
            return float(fit.coef[at] @ np.linalg.solve(fit.cov[np.ix_(at, at)], fit.coef[at]))

        full = -2 * fit.loglik
        shared |= dict(neg2_loglik=full, aic=full + 2 * len(TERMS), sbc=full + len(TERMS) * math.log(events))
        tests = {"likelihood_ratio": (null - full, 5), "score": (fit.score, 5), "wald": (wald([0, 1, 2, 3, 4]), 5)}
        tests |= {t: (wald(at), len(at)) for t, at in TYPE_3.items()}
    found = [shared | dict(test=t, chi_square=x, df=df if x is not None else None, p_value=D.chi2_sf(x, df)) for t, (x, df) in tests.items()]
    return small_frame(spark, found, "test string, chi_square double, df int, p_value double, n bigint, n_events bigint, neg2_loglik double, "
                                     "aic double, sbc double, neg2_loglik_null double, aic_null double, sbc_null double")
