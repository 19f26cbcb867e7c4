"""Shared helpers: DuckDB views over a table folder and order-insensitive result comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(table_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(table_folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat().replace("T", " ")
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def assert_matches_sql(sdf, con, sql: str) -> None:
    """The Spark result equals the SQL result: same column names, same rows in any order."""
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert sdf.columns == want_cols
    got = rows_of(sdf.collect())
    assert len(got) == len(want)
    if got != want:
        sg, sw = set(got), set(want)
        raise AssertionError(f"spark only {list(sg - sw)[:3]}; sql only {list(sw - sg)[:3]}")
