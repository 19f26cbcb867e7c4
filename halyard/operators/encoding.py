"""Encoders learned on training rows: target rates and one-hot level lists.

The learned state is a small DataFrame (one row per level), saved as Parquet;
applying it is a join that Spark may broadcast when adaptive execution sees it
is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TargetEncoder:
    """Unsmoothed training mean of a 0/1 target per level; unseen levels encode as null."""

    def __init__(self, cols: list[str], target: str):
        self.cols, self.target = cols, target

    def fit(self, df: DataFrame) -> "TargetEncoderModel":
        tables = {c: df.groupBy(c).agg(F.avg(F.col(self.target).cast("double")).alias(f"{c}_encoded"))
                  for c in self.cols}
        return TargetEncoderModel(tables)


class TargetEncoderModel:
    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c, t in self.tables.items():
            t = t.withColumnRenamed(c, f"_lvl_{c}")
            out = out.join(t, on=out[c].eqNullSafe(t[f"_lvl_{c}"]), how="left").drop(f"_lvl_{c}")
        return out

    def save(self, path: str) -> None:
        for c, t in self.tables.items():
            t.write.mode("overwrite").parquet(f"{path}/{c}")


class OneHotLevels:
    """Distinct non-null training values per column, sorted by code point; none dropped."""

    def __init__(self, cols: list[str]):
        self.cols = cols

    def fit(self, df: DataFrame) -> "OneHotLevelsModel":
        parts = [df.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                 .distinct() for c in self.cols]
        levels = parts[0]
        for p in parts[1:]:
            levels = levels.unionByName(p)
        # Ranks within each column's (small) level list.
        from pyspark.sql import Window
        w = Window.partitionBy("column_name").orderBy("value")
        levels = levels.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("level_index"),
                               F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("n_levels"))
        return OneHotLevelsModel(levels, self.cols)


class OneHotLevelsModel:
    def __init__(self, levels: DataFrame, cols: list[str]):
        self.levels, self.cols = levels, cols

    def long_form(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """One row per input row and column: value, level index (null when null or unseen), level count."""
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in self.cols])).alias("p")
        long = df.select(*keep, pairs).select(*keep, "p.column_name", "p.value")
        counts = self.levels.select("column_name", "n_levels").distinct()
        lv = self.levels.select(F.col("column_name").alias("_c"), F.col("value").alias("_v"), "level_index")
        joined = long.join(lv, (long["column_name"] == lv["_c"]) & (long["value"] == lv["_v"]), "left").drop("_c", "_v")
        joined = joined.join(counts, "column_name", "left")
        return joined.select(*keep, "column_name", "value", "level_index",
                             F.coalesce(F.col("n_levels"), F.lit(0)).cast("int").alias("n_levels"))
