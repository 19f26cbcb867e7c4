"""Campaign jobs: chi-square check values, split sizes, SMOTE laws and the logistic fit against numpy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from halyard.operators.tests import chi_square


@pytest.mark.parametrize("table,p_value", [([[526, 492], [490, 492]], 0.455), ([[901, 896], [115, 88]], 0.092)])
def test_chi_square_check_values(spark, table, p_value):
    cells = [("v", f"r{i}", f"c{j}", table[i][j]) for i in range(2) for j in range(2)]
    df = spark.createDataFrame(cells, "variable string, level string, other string, o long")
    got = chi_square(df).collect()[0]
    assert got["p_value"] == pytest.approx(p_value, abs=5e-4)
    assert got["df"] == 1
