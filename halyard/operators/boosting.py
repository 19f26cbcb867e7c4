"""AdaBoost.R2: regression trees on reweighted rows, joined by a weighted median."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from halyard.session import work_dir


@F.pandas_udf(DoubleType())
def weighted_median(values: pd.Series, weights: pd.Series) -> pd.Series:
    """Of each row's values, the first in order at which half of the weight is reached."""
    if values.empty:
        return pd.Series([], dtype="float64")
    x, w = np.vstack(values), np.vstack(weights)
    order = x.argsort(axis=1)
    reached = np.take_along_axis(w, order, 1).cumsum(axis=1)
    place = (reached >= reached[:, -1:] / 2).argmax(axis=1)
    return pd.Series(np.take_along_axis(x, order, 1)[np.arange(len(x)), place])


@dataclass
class Boosted:
    """Trees and the weight of each one's vote."""

    trees: list[DecisionTreeRegressionModel]
    votes: list[float]

    def transform(self, table: DataFrame) -> DataFrame:
        """The table with ``prediction``."""
        for i, tree in enumerate(self.trees):
            table = tree.setPredictionCol(f"tree_{i}").transform(table)
        names = [f"tree_{i}" for i in range(len(self.trees))]
        return table.withColumn("prediction", weighted_median(F.array(*names), F.array(*[F.lit(v) for v in self.votes]))).drop(*names)


def adaboost(rows: DataFrame, rounds: int = 15, depth: int = 5, seed: int = 42) -> Boosted:
    """Boost trees on ``features`` and ``label``.

    After each round, a row's weight falls the more, the smaller its error is against the largest one. Boosting ends early
    when a tree is exact, or when its weighted mean error is half the largest or more.
    """
    work_dir(rows.sparkSession)
    now = rows.select("features", "label", F.lit(1.0).alias("weight"))
    trees, votes = [], []
    for i in range(rounds):
        tree = DecisionTreeRegressor(maxDepth=depth, weightCol="weight", minInstancesPerNode=3, seed=seed + i).fit(now)
        error = F.abs(F.col("prediction") - F.col("label"))
        scored = tree.transform(now).select("features", "label", "weight", error.alias("error"))
        worst, weight, mean = scored.agg(F.max("error"), F.avg("weight"), F.sum(F.col("weight") * F.col("error")) / F.sum("weight")).first()
        share = mean / worst if worst else 0.0
        if share >= 0.5 and trees:
            break
        trees.append(tree)
        beta = max(share, 1e-9) / max(1 - share, 1e-9)
        votes.append(max(-math.log(beta), 1e-9))
        if not share or share >= 0.5:
            break
        kept = F.col("weight") / weight * F.pow(F.lit(beta), 1 - F.col("error") / worst)  # near 1 on average, so it never vanishes
        now = scored.select("features", "label", kept.alias("weight"))
        if i % 5 == 4:
            now = now.checkpoint()
    return Boosted(trees, votes)
