"""Repeated rows are found without grouping all rows by all columns."""

from __future__ import annotations

from halyard.operators.cleaning import duplicate_members


def test_only_rows_with_a_repeated_hash_are_grouped(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "A", 0.0), (2, None, 1.0), (2, None, 1.0), (2, None, 1.0), (3, "b", None)]
    found = duplicate_members(spark.createDataFrame(rows, "k int, name string, x double"), ["k", "name", "x"])
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["k"], r["name"] or "", r["group_size"]) for r in found.collect()) == [(1, "a", 2)] * 2 + [(2, "", 3)] * 3
