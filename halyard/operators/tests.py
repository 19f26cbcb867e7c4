"""Contingency-table and group-comparison tests computed from Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.functions.distributions import chi2_sf_col


def long_cells(df: DataFrame, row_cols: list[str], col: str) -> DataFrame:
    """Counts per (variable, level, col value) for several row variables in one pass."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level"))
                                for c in row_cols])).alias("p")
    return df.select(pairs, F.col(col).cast("string").alias("other")).groupBy("p.variable", "p.level", "other") \
        .agg(F.count(F.lit(1)).alias("o"))


def chi_square(cells: DataFrame, yates_2x2: bool = True) -> DataFrame:
    """Pearson chi-square per variable from long cells (variable, level, other, o).

    The full grid of observed levels is rebuilt (zero cells included) so that
    the continuity correction of 2x2 tables sees every cell.  Cramér's V uses
    the uncorrected statistic.
    """
    levels = cells.select("variable", "level").distinct()
    others = cells.select("variable", "other").distinct()
    grid = levels.join(others, "variable").join(cells, ["variable", "level", "other"], "left").fillna(0, ["o"])
    ra = grid.groupBy("variable", "level").agg(F.sum("o").alias("ra"))
    cb = grid.groupBy("variable", "other").agg(F.sum("o").alias("cb"))
    tot = grid.groupBy("variable").agg(F.sum("o").alias("n"), F.countDistinct("level").alias("r"),
                                       F.countDistinct("other").alias("c"))
    g = grid.join(ra, ["variable", "level"]).join(cb, ["variable", "other"]).join(tot, "variable")
    e = F.col("ra") * F.col("cb") / F.col("n")
    corr = F.when((F.col("r") == 2) & (F.col("c") == 2), F.lit(0.5 if yates_2x2 else 0.0)).otherwise(0.0)
    dev = F.greatest(F.abs(F.col("o") - e) - corr, F.lit(0.0))
    stat = g.groupBy("variable", "n", "r", "c").agg(F.sum(dev * dev / e).alias("chi2"),
                                                    F.sum(F.pow(F.col("o") - e, 2) / e).alias("_raw"))
    df_ = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    k = F.least("r", "c") - 1
    return stat.select("variable", "chi2", df_.alias("df"),
                       F.when(df_ > 0, chi2_sf_col(F.col("chi2"), df_.cast("double"))).alias("p_value"),
                       F.when(k > 0, F.sqrt(F.col("_raw") / (F.col("n") * k))).alias("cramers_v"),
                       F.col("n").cast("long").alias("n"))


def smd(df: DataFrame, treat: str, cols: list[str], weight: str | None = None) -> DataFrame:
    """Standardised mean differences, unweighted and weighted, over an unweighted pooled sd."""
    t = F.col(treat).cast("boolean")
    w = F.col(weight) if weight else F.lit(1.0)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(F.when(t, x)).alias(f"mt|{c}"), F.avg(F.when(~t, x)).alias(f"mc|{c}"),
                 F.var_samp(F.when(t, x)).alias(f"vt|{c}"), F.var_samp(F.when(~t, x)).alias(f"vc|{c}"),
                 (F.sum(F.when(t, w * x)) / F.sum(F.when(t, w))).alias(f"wt|{c}"),
                 (F.sum(F.when(~t, w * x)) / F.sum(F.when(~t, w))).alias(f"wc|{c}")]
    wide = df.agg(*aggs)
    rows = []
    for c in cols:
        sd = F.sqrt((F.col(f"`vt|{c}`") + F.col(f"`vc|{c}`")) / 2)
        rows.append(F.struct(F.lit(c).alias("term"),
                             F.try_divide(F.col(f"`mt|{c}`") - F.col(f"`mc|{c}`"), sd).alias("smd_raw"),
                             F.try_divide(F.col(f"`wt|{c}`") - F.col(f"`wc|{c}`"), sd).alias("smd_weighted")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
