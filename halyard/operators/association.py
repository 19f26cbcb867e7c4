"""How strongly columns go together: correlations, shared variance and contingency measures for many pairs at once.

Every row is unfolded into one small struct for each pair of columns and reduced by partial aggregates, so a pass
over the table serves all pairs and the shuffle holds a few numbers for each pair and partition.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def unfolded(df: DataFrame, pairs: list[tuple[str, str]], left: dict[str, Column], right: dict[str, Column]) -> DataFrame:
    """(a, b, x, y) for each row and pair of names; x and y are the expressions that the names stand for."""
    each = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), left[a].alias("x"), right[b].alias("y")) for a, b in pairs]
    return df.select(F.inline(F.array(*each)))


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]], left: dict[str, Column], right: dict[str, Column]) -> DataFrame:
    """(a, b, n, r): Pearson's r over the rows where both sides have a value; null if either is constant there."""
    spread = F.sqrt(F.regr_sxx("y", "x")) * F.sqrt(F.regr_syy("y", "x"))
    r = F.try_divide(F.regr_sxy("y", "x"), spread)
    return unfolded(df, pairs, left, right).groupBy("a", "b").agg(F.regr_count("y", "x").alias("n"), r.alias("r"))


def chi_square_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(a, b, n, r, c, chi2) for pairs of columns without nulls; r and c are their numbers of levels.

    Uses chi2 = sum(O^2 / E) - n over observed cells only, so empty cells need no materialisation.
    """
    text = {c: F.col(c).cast("string") for pair in pairs for c in pair}
    cells = unfolded(df, pairs, text, text).groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("a", "b", "x").agg(F.sum("o").alias("row_total"))
    columns = cells.groupBy("a", "b", "y").agg(F.sum("o").alias("column_total"))
    sizes = cells.groupBy("a", "b").agg(F.sum("o").alias("n"), F.countDistinct("x").alias("r"), F.countDistinct("y").alias("c"))
    joined = cells.join(rows, ["a", "b", "x"]).join(columns, ["a", "b", "y"]).join(sizes, ["a", "b"])
    ratio = F.col("o") * F.col("o") * F.col("n") / (F.col("row_total") * F.col("column_total"))
    return joined.groupBy("a", "b", "n", "r", "c").agg((F.sum(ratio) - F.first("n")).alias("chi2"))


def unexplained(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(a, b, within): squares of the numeric column b around its mean at each level of a."""
    levels = {a: F.col(a).cast("string") for a, _ in pairs}
    values = {b: F.col(b).cast("double") for _, b in pairs}
    groups = unfolded(df, pairs, levels, values).groupBy("a", "b", "x").agg((F.var_pop("y") * F.count("y")).alias("within"))
    return groups.groupBy("a", "b").agg(F.sum("within").alias("within"))


def mixed_associations(df: DataFrame, categorical: list[str]) -> list[dict]:
    """One dict (col_a, col_b, n, measure, value) for each ordered pair of columns, over rows without nulls.

    Two numeric columns give Pearson's r; a numeric and a two-valued one the same with the values in ascending order
    as 0 and 1; two columns without numbers phi or Cramér's V; a numeric column and one with other than two levels the
    share of its variance that the levels explain. The value is null if either column is constant.
    """
    df = df.dropna()
    numeric = [c for c in df.columns if c not in categorical]
    sizes = df.agg(
        F.count(F.lit(1)).alias("n"), *[F.count_distinct(c).alias(f"levels_{c}") for c in categorical], *[F.min(c).alias(f"least_{c}") for c in categorical],
        *[(F.var_pop(c) * F.count(c)).alias(f"squares_{c}") for c in numeric],
    ).first()
    binary = {c for c in categorical if sizes[f"levels_{c}"] == 2}
    coded = {c: F.col(c).cast("double") for c in numeric} | {c: (F.col(c) != sizes[f"least_{c}"]).cast("double") for c in binary}
    value: dict[tuple[str, str], float | None] = {}
    linear = [(a, b) for a, b in combinations(numeric + sorted(binary), 2) if a in numeric]
    if linear:
        value |= {(r.a, r.b): r.r for r in pair_correlations(df, linear, coded, coded).collect()}
    grouped = [(a, b) for a in categorical if a not in binary for b in numeric]
    if grouped:
        for r in unexplained(df, grouped).collect():
            total = sizes[f"squares_{r.b}"]
            value[r.a, r.b] = 1 - r.within / total if total and sizes[f"levels_{r.a}"] > 1 else None
    levels = list(combinations(categorical, 2))
    if levels:
        for r in chi_square_pairs(df, levels).collect():
            least = min(r.r, r.c) - 1
            value[r.a, r.b] = math.sqrt(max(r.chi2, 0.0) / (r.n * least)) if least else None

    def measure(a: str, b: str) -> str:
        others = [c for c in (a, b) if c in categorical]
        if not others:
            return "pearson"
        if len(others) == 1:
            return "point_biserial" if others[0] in binary else "eta_squared"
        return "phi" if binary.issuperset(others) else "cramers_v"

    pairs = [(a, b) for a in df.columns for b in df.columns if a != b]
    return [dict(col_a=a, col_b=b, n=sizes["n"], measure=measure(a, b), value=value.get((a, b), value.get((b, a)))) for a, b in pairs]


def missing_correlations(df: DataFrame) -> DataFrame:
    """(null_col, other_col, kind, n, correlation) for each column that is null in some rows but not all.

    Kind 'flag' relates its null flag to the null flags of the other such columns over all rows; kind 'value' to the
    values of the other numeric columns, over the rows that have one.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"filled_{c}") for c in df.columns]).first()
    gaps = [c for c in df.columns if 0 < counts[f"filled_{c}"] < counts["rows"]]
    flags = {c: F.col(c).isNull().cast("double") for c in gaps}
    values = {c: F.col(c).cast("double") for c in numeric_columns(df)}
    result = df.sparkSession.createDataFrame([], "null_col string, other_col string, kind string, n bigint, correlation double")
    for kind, others in (("flag", flags), ("value", values)):
        pairs = [(a, b) for a in gaps for b in others if a != b]
        if pairs:
            found = pair_correlations(df, pairs, flags, others)
            result = result.union(found.select("a", "b", F.lit(kind), "n", "r"))
    return result
