"""Revenue models, machines, boosting, neighbours and densities against plain computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from halyard.operators.boosting import adaboost
from halyard.plans import film_models, vector_classes
from tests.helpers import folder


def test_revenue_prediction(spark, tmp_path):
    rows = film_models.revenue_prediction(spark, folder("sf0.1"), str(tmp_path)).toPandas().set_index("model")
    films = pd.read_parquet(f"{folder('sf0.1')}/films.parquet")
    cases = (films.release_date.notna() & (films.budget > 0) & (films.revenue > 0)).sum()
    assert 0.15 < rows.n_test.iloc[0] / cases < 0.25 and rows.n_test.nunique() == 1
    assert rows.loc["mean", "r2"] <= 0 and (rows.drop("mean").r2 >= 0.3).all() and (rows.mae <= rows.rmse).all()


def test_density_equals_the_direct_sum(spark):
    got = film_models.popularity_density(spark, folder("sf0.01")).toPandas()
    films = pd.read_parquet(f"{folder('sf0.01')}/films.parquet")
    cpi = pd.read_parquet(f"{folder('sf0.01')}/price_index.parquet").set_index("year").cpi
    films["m"] = films.revenue * cpi[2022] / pd.to_datetime(films.release_date).dt.year.map(cpi) / 1e6
    films = films[(films.revenue > 0) & (films.m <= 300) & films.popularity.between(0, 125)]
    widths = [1.06 * min(films[c].std(), (films[c].quantile(0.75) - films[c].quantile(0.25)) / 1.34) * len(films) ** -0.2 for c in ("m", "popularity")]
    for r in got.sample(60, random_state=1).itertuples():
        far = ((films.m - r.revenue_m) / widths[0]) ** 2 + ((films.popularity - r.popularity) / widths[1]) ** 2
        assert r.density == pytest.approx((np.exp(-far / 2) / (2 * np.pi * widths[0] * widths[1])).mean(), rel=1e-9, abs=1e-30)


def test_machines_separate_a_ring(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2500, 2))
    points = pd.DataFrame({"id": np.arange(2500), "a": x[:, 0], "b": x[:, 1], "inside": (x**2).sum(1) < 1.4})
    rows = vector_classes.compare_machines(spark.createDataFrame(points), "id", ["a", "b"], "inside").toPandas().set_index("model")
    assert rows.accuracy["linear"] < 0.7 and rows.accuracy["gaussian"] > 0.95 and rows.accuracy["polynomial"] > 0.95
    assert rows.n_test.nunique() == 1 and 400 < rows.n_test.iloc[0] < 600


def test_boosting_beats_its_single_tree(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(-2, 2, size=(3000, 3))
    y = np.sin(2 * x[:, 0]) + np.cos(2 * x[:, 1]) + x[:, 2] + 0.1 * rng.normal(size=3000)
    table = spark.createDataFrame(pd.DataFrame({"x": x.tolist(), "label": y})).select(array_to_vector("x").alias("features"), "label", (F.rand(1) < 0.3).alias("held")).persist()
    train, test = table.where("not held"), table.where("held")
    single = DecisionTreeRegressor(maxDepth=5).fit(train).transform(test)
    errors = [t.agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0] for t in (single, adaboost(train).transform(test))]
    assert errors[1] < 0.75 * errors[0]
