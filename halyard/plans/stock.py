"""Daily stock-bar jobs: movements, monthly summaries and clustering of tickers by movement shape.

A ticker's movement vector has one slot per trading day of the calendar seen in
the data (days the ticker lacks are 0); k-means runs on those vectors with
MLlib, optionally after PCA.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.sources.tables import read_table


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_bars")


def movements(bars: DataFrame) -> DataFrame:
    """Close minus open, and that divided by the ticker's Euclidean norm over its days."""
    mv = bars.select("ticker", "Date", (F.col("Close") - F.col("Open")).alias("movement"))
    norm = F.sqrt(F.sum(F.col("movement") * F.col("movement")).over(Window.partitionBy("ticker")))
    return mv.withColumn("_norm", norm).select(
        "ticker", "Date", "movement", F.when(F.col("_norm") > 0, F.col("movement") / F.col("_norm")).alias("norm_movement"))


def daily_movement(spark: SparkSession, folder: str) -> DataFrame:
    return movements(_bars(spark, folder))


def monthly_close(spark: SparkSession, folder: str) -> DataFrame:
    df = _bars(spark, folder).withColumn("month", F.trunc("Date", "month"))
    return df.groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("Adj_Close").alias("mean_adj_close"),
        F.sum("Volume").alias("total_volume"), F.min_by("Close", "Date").alias("first_close"),
        F.max_by("Close", "Date").alias("last_close"))


def movement_vectors(bars: DataFrame) -> DataFrame:
    """(ticker, features): normalised movement per trading day, 0 where the ticker has no bar.

    Trading days are numbered by a window over the distinct dates (a calendar of a
    few thousand rows); each ticker's values are gathered by day number.
    """
    mv = movements(bars)
    days = mv.select("Date").distinct()
    days = days.select("Date", (F.row_number().over(Window.orderBy("Date")) - 1).alias("day"))
    n_days = days.agg(F.count(F.lit(1))).collect()[0][0]
    slots = mv.join(F.broadcast(days), "Date").groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.coalesce("norm_movement", F.lit(0.0))))).alias("_m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(n_days - 1)),
                      lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return slots.select("ticker", array_to_vector(vec).alias("features"))


def _different(vecs: DataFrame) -> int:
    """Number of different movement vectors; MLlib's k-means can't form more clusters than that."""
    return vecs.select(vector_to_array("features")).distinct().count()


def elbow(spark: SparkSession, folder: str, k_min: int = 2, k_max: int = 20, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares of k-means on the movement vectors for each k.

    Where k exceeds the number of different tickers, each forms its own cluster and nothing is left within.
    """
    vecs = movement_vectors(_bars(spark, folder)).persist()
    points = max(_different(vecs), 2)
    rows = []
    for k in range(k_min, k_max + 1):
        if k <= max(points, k_min):
            model = KMeans(k=min(k, points), seed=seed, maxIter=50, featuresCol="features").fit(vecs)
        rows.append((k, float(model.summary.trainingCost), len(model.clusterCenters())))
    vecs.unpersist()
    return spark.createDataFrame(rows, "k int, inertia double, n_clusters int")


def cluster_series(spark: SparkSession, folder: str, k: int = 5, pca_components: int | None = 10,
                   seed: int = 42) -> DataFrame:
    """Cluster tickers by movement shape; one row per cluster with size, centre and mean movements.

    ``pca_components`` (None to skip) projects the vectors before k-means; the
    centre is given in the space k-means ran in.
    """
    bars = _bars(spark, folder)
    vecs = movement_vectors(bars).persist()
    days = bars.select("Date").distinct().count()
    feats = "features"
    if pca_components:
        pca = PCA(k=min(pca_components, days), inputCol="features", outputCol="pcs").fit(vecs)
        vecs = pca.transform(vecs)
        feats = "pcs"
    clusters = max(min(k, _different(vecs)), 2)
    model = KMeans(k=clusters, seed=seed, maxIter=50, featuresCol=feats, predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs).select("ticker", "cluster")
    centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    mv = movements(bars).join(assigned, "ticker")
    means = mv.groupBy("cluster").agg(F.count_distinct("ticker").alias("n_tickers"),
                                      F.avg("movement").alias("mean_movement"),
                                      F.avg(F.abs("movement")).alias("mean_abs_movement"),
                                      F.avg("norm_movement").alias("mean_norm_movement"))
    out = means.join(centres, "cluster").select("cluster", "n_tickers", "mean_movement", "mean_abs_movement",
                                               "mean_norm_movement", "centre")
    vecs.unpersist()
    return out


DAILY_MOVEMENT_SQL = """
WITH m AS (SELECT ticker, "Date", "Close" - "Open" AS movement FROM stock_bars),
n AS (SELECT *, sqrt(sum(movement * movement) OVER (PARTITION BY ticker)) AS norm FROM m)
SELECT ticker, "Date", movement, CASE WHEN norm > 0 THEN movement / norm END AS norm_movement FROM n
"""

MONTHLY_CLOSE_SQL = """
SELECT ticker, CAST(date_trunc('month', "Date") AS DATE) AS month, count(*) AS n_days,
       avg(Adj_Close) AS mean_adj_close, sum(Volume) AS total_volume,
       arg_min("Close", "Date") AS first_close, arg_max("Close", "Date") AS last_close
FROM stock_bars GROUP BY 1, 2
"""
