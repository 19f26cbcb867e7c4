"""Stepwise selection of the campaign columns that matter for subscription."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators import glm
from halyard.operators.passes import summed
from halyard.operators.results import small_frame
from halyard.plans.bank import CATEGORICAL, NUMERIC
from halyard.sources.tables import read_table

#: AICs closer than this count as equal.
TIE = 0.001


def design(calls: DataFrame) -> tuple[DataFrame, dict[str, list[int]]]:
    """Outcome, constant and standardised terms, and the design columns of each term.

    A text column gives one indicator for each of its levels but the first.
    """
    spread = calls.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c) for c in NUMERIC],
                       *[F.sort_array(F.collect_set(c)).alias(c) for c in CATEGORICAL]).first()
    columns, places = [F.lit(1.0)], {}
    for name in sorted(NUMERIC + CATEGORICAL):
        if name in NUMERIC:
            own = [(F.col(name) - (spread[name]["mean"] or 0.0)) / (spread[name]["sd"] or 1.0)]
        else:
            own = [(F.col(name) == level).cast("double") for level in spread[name][1:]]
        places[name] = list(range(len(columns), len(columns) + len(own)))
        columns += own
    named = [c.cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    return calls.select((F.col("y") == "yes").cast("double").alias("y"), *named), places


def stepwise(table: DataFrame, places: dict[str, list[int]]) -> list[dict]:
    """Steps of the selection by AIC, from all terms. The fits of all changes that a step considers share their passes."""
    width = len(table.columns) - 1
    gram = summed(table, lambda rows: rows[:, 1:].T @ rows[:, 1:], width * width).reshape(width, width)
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    gram = gram / np.outer(scale, scale)
    fits: dict[frozenset, glm.Fit] = {}

    def columns(terms: frozenset) -> tuple[int, ...]:
        return (0, *[i for t in sorted(terms) for i in places[t]])

    def aic(terms: frozenset) -> float:
        own = list(columns(terms))
        return 2 * fits[terms].loss + 2 * int(np.linalg.matrix_rank(gram[np.ix_(own, own)], tol=1e-9, hermitian=True))

    def fit(sets: list[frozenset], near: frozenset | None) -> None:
        new = [s for s in sets if s not in fits]
        before = dict(zip(columns(near), fits[near].coef)) if near is not None else {}
        starts = [np.array([before.get(i, 0.0) for i in columns(s)]) for s in new]
        fits.update(zip(new, glm.fit_all(table, glm.logistic, [columns(s) for s in new], starts=starts)))

    now = frozenset(places)
    fit([now], None)
    steps = [dict(step=0, action="start", term=None, aic=aic(now), n_terms=len(now))]
    while True:
        changes = {t: now ^ {t} for t in places}
        fit(list(changes.values()), now)
        lowest = min(aic(s) for s in changes.values())
        term = min(t for t, s in changes.items() if aic(s) <= lowest + TIE)
        if aic(changes[term]) >= aic(now) - TIE:
            return steps
        action = "drop" if term in now else "add"
        now = changes[term]
        steps.append(dict(step=len(steps), action=action, term=term, aic=aic(now), n_terms=len(now)))


def logit_stepwise(spark: SparkSession, folder: str) -> DataFrame:
    """Each step of a stepwise logistic regression of subscription on all campaign columns."""
    table, places = design(read_table(spark, folder, "bank_calls"))
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    steps = stepwise(table, places)
    table.unpersist()
    rows = [s | {"is_final": i == len(steps) - 1} for i, s in enumerate(steps)]
    return small_frame(spark, rows, "step int, action string, term string, aic double, n_terms int, is_final boolean")
