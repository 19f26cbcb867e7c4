"""What a film earns: models of revenue before release, and where films lie between revenue and popularity."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.boosting import adaboost
from halyard.operators.kernels import Gaussian, fit_machine, insensitive
from halyard.operators.neighbours import nearest_neighbours
from halyard.operators.passes import summed
from halyard.plans.film import names_of
from halyard.plans.recovery import ranked
from halyard.session import output_path
from halyard.sources.tables import read_table, write_table

#: Most frequent names of each list column that become features.
LISTS = {"genres": 25, "production_companies": 60, "production_countries": 20, "spoken_languages": 20}
NUMBERS = ["money", "length", "year", "season_sin", "season_cos", "n_companies"]


def known_films(films: DataFrame) -> DataFrame:
    """Dated films with known budget and revenue, the logarithm of revenue, and what is known before release."""
    day = F.dayofyear("release_date") * F.lit(2 * np.pi / 365.25)
    lists = [F.coalesce(F.array_distinct(F.filter(names_of(c), F.isnotnull)), F.array().cast("array<string>")).alias(c) for c in LISTS]
    rows = films.where("release_date is not null and budget > 0 and revenue > 0").select(
        "id", F.ln("revenue").alias("label"), F.ln("budget").alias("money"), F.when(F.col("runtime") > 0, F.col("runtime")).cast("double").alias("length"),
        F.year("release_date").cast("double").alias("year"), F.sin(day).alias("season_sin"), F.cos(day).alias("season_cos"), *lists)
    return rows.withColumn("n_companies", F.size("production_companies").cast("double"))


def revenue_prediction(spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Held-out error of five models of a film's log revenue.

    Distances and kernels weigh each standardised feature by its coefficient in the linear model, so features that say
    little about revenue move films little apart. Held-out predictions are written as ``film_revenue_predictions``, the
    fitted preprocessing and the linear weights, on which all models build, as ``film_revenue_preparation``. The best
    model's parameters go to ``film_revenue_model``.
    """
    films = known_films(read_table(spark, folder, "films"))
    held = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(5)) == 0
    train, test = films.where(~held).persist(), films.where(held)
    stages = [Imputer(strategy="median", inputCols=["length"], outputCols=["length_filled"])] if train.agg(F.count("length")).first()[0] else []
    numbers = [c if c != "length" else "length_filled" for c in NUMBERS if c != "length" or stages]
    stages += [CountVectorizer(inputCol=c, outputCol=f"{c}_counts", vocabSize=size, binary=True) for c, size in LISTS.items()]
    stages += [VectorAssembler(inputCols=[*numbers, *[f"{c}_counts" for c in LISTS]], outputCol="raw"),
               StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True), LinearRegression(regParam=0.05, predictionCol="linear")]
    ready = Pipeline(stages=stages).fit(train)
    weights = ready.stages[-1].coefficients.toArray()
    share = weights / max(float(np.sqrt((weights**2).sum())), 1e-12)
    moved = F.transform(vector_to_array("features"), lambda x, i: x * F.get(F.array(*[F.lit(float(w)) for w in share]), i)).alias("near")
    rows, asked = [ready.transform(t).select("id", "label", "features", "linear", moved).persist() for t in (train, test)]

    mean = train.agg(F.avg("label")).first()[0]
    found = nearest_neighbours(*[t.select("id", F.col("near").alias("vec"), F.lit(0).alias("label")) for t in (asked, rows)], 15)
    near = found.join(rows.select(F.col("id").alias("ref_id"), "label"), "ref_id").groupBy(F.col("query_id").alias("id")).agg(F.avg("label").alias("prediction"))
    size = len(weights)
    flat = [F.get("near", F.lit(i)).alias(f"x{i}") for i in range(size)]
    machine = fit_machine(rows.select((F.col("label") - mean).alias("y"), *flat), insensitive(0.1), Gaussian(size, 0.15), 0.5)
    boosted = adaboost(rows, seed=seed)
    each = {
        "mean": asked.withColumn("prediction", F.lit(mean)), "linear": asked.withColumn("prediction", F.col("linear")),
        "knn": asked.join(near, "id"), "adaboost": boosted.transform(asked),
        "svr": asked.select("id", "label", *flat).withColumn("prediction", mean + machine.value(*[f"x{i}" for i in range(size)])),
    }
    path = output_path(spark, "film_revenue_predictions", out_dir)
    write_table(reduce(DataFrame.union, [t.select(F.lit(n).alias("model"), "id", "label", "prediction") for n, t in each.items()]), path)
    for table in (train, rows, asked):
        table.unpersist()
    result = ranked(spark.read.parquet(path), "label", "prediction")
    best = result.where("rank = 1").first()["model"]
    ready.write().overwrite().save(output_path(spark, "film_revenue_preparation", out_dir))
    model = output_path(spark, "film_revenue_model", out_dir)
    if best == "adaboost":
        for i, tree in enumerate(boosted.trees):
            tree.write().overwrite().save(f"{model}/tree_{i}")
    values = {"adaboost": boosted.votes, "svr": machine.weights.tolist()}.get(best, [float(mean)])
    write_table(spark.createDataFrame([(best, values, share.tolist())], "model string, parameters array<double>, shares array<double>"), f"{model}/parameters")
    return result.select("model", "n_test", "rmse", "mae", "r2", "rank")


# --- density ---

STEPS = 100


def bandwidth(films: DataFrame, column: str, n: int) -> float | None:
    """Rule-of-thumb standard deviation of the kernel, from sample sd and interquartile range."""
    sd, low, high = films.agg(F.stddev_samp(column), F.percentile(column, 0.25), F.percentile(column, 0.75)).first()
    width = 1.06 * min(sd or 0.0, (high - low) / 1.34) * n ** -0.2 if n else 0.0
    return width or None


def density(points: DataFrame, axes: dict[str, tuple[float, float]], steps: int = STEPS) -> np.ndarray | None:
    """Mean of the products of one normal density an axis around each point, on a grid between the given ends.

    Each block of points adds the product of two matrices, points by steps, so tasks hold and send only the grid.
    """
    n = points.count()
    widths = [bandwidth(points, c, n) for c in axes]
    if None in widths:
        return None
    grids = [np.linspace(*ends, steps) for ends in axes.values()]

    def parts(rows: np.ndarray) -> np.ndarray:
        a, b = [np.exp(-0.5 * ((rows[:, i, None] - g) / w) ** 2) / (w * np.sqrt(2 * np.pi)) for i, (g, w) in enumerate(zip(grids, widths))]
        return a.T @ b

    return summed(points.select(*axes), parts, steps * steps).reshape(steps, steps) / n


def popularity_density(spark: SparkSession, folder: str, base_year: int = 2022) -> DataFrame:
    """Density of films over revenue in millions of ``base_year`` money and popularity, one row for each grid point."""
    index = read_table(spark, folder, "price_index").select("year", "cpi")
    base = index.where(F.col("year") == base_year).first()
    worth = F.col("revenue") * F.lit(base["cpi"] if base else None).cast("double") / F.col("cpi") / 1e6
    films = read_table(spark, folder, "films").where("revenue > 0").withColumn("year", F.year("release_date"))
    films = films.join(index, "year").select(worth.alias("revenue_m"), F.col("popularity").cast("double").alias("popularity"))
    films = films.where("revenue_m <= 300 and popularity between 0 and 125").persist()
    axes = {"revenue_m": (0.0, 300.0), "popularity": (0.0, 125.0)}
    found = density(films, axes)
    films.unpersist()
    a, b = [np.linspace(*ends, STEPS) for ends in axes.values()]
    rows = [(i, j, float(a[i]), float(b[j]), None if found is None else float(found[i, j])) for i in range(STEPS) for j in range(STEPS)]
    return spark.createDataFrame(rows, "revenue_step int, popularity_step int, revenue_m double, popularity double, density double")
