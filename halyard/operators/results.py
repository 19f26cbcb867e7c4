"""Small result tables built from parameter-sized rows on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def small_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A DataFrame from a few dict rows and a DDL schema; missing keys become null."""
    names = [part.strip().split(" ")[0] for part in _split_fields(schema)]
    return spark.createDataFrame([tuple(_clean(r.get(n)) for n in names) for r in rows], schema=schema)


def _clean(v):
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict, str)):
        v = v.item()
        if isinstance(v, float) and v != v:
            return None
    return v


def _split_fields(schema: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    return out
