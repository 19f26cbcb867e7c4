"""Linear against kernel support-vector classifiers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.operators.kernels import Gaussian, Polynomial, fit_machine, squared_hinge


def compare_machines(points: DataFrame, key: str, inputs: list[str], label: str, seed: int = 42) -> DataFrame:
    """Accuracy, precision and recall of three classifiers on the fifth of the points that a hash of ``key`` holds out."""
    points = points.select(key, *[F.col(c).cast("double") for c in inputs], F.col(label).alias("truth")).persist(StorageLevel.MEMORY_AND_DISK)
    held = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(5)) == 0
    train = points.where(~held).select(F.when(F.col("truth"), 1.0).otherwise(-1.0).alias("y"), *inputs)
    kinds = {"linear": Polynomial(len(inputs), 1), "polynomial": Polynomial(len(inputs), 3), "gaussian": Gaussian(len(inputs), 0.5)}
    values = [fit_machine(train, squared_hinge, kind).value(*inputs).alias(name) for name, kind in kinds.items()]
    said = points.where(held).select("truth", *values).select("truth", F.explode(F.create_map(
        *[x for name in kinds for x in (F.lit(name), F.col(name) > 0)])).alias("model", "said"))
    found = said.groupBy("model").agg(
        F.count("*").alias("n_test"), F.avg((F.col("said") == F.col("truth")).cast("double")).alias("accuracy"),
        F.try_divide(F.count_if(F.col("said") & F.col("truth")), F.count_if("said")).alias("precision"),
        F.try_divide(F.count_if(F.col("said") & F.col("truth")), F.count_if("truth")).alias("recall"))
    return found
