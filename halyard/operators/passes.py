"""Sums over all rows of functions that are easier to state on a matrix than as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a matrix handed to the function at once.
ROWS = 4096


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The columns of a batch as a matrix of floats; nulls become NaN."""
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])


def summed(table: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``of_rows(rows)``, ``size`` numbers, over all blocks of rows.

    Each task adds up its own blocks, so ``size`` numbers a task are shuffled and ``size`` reach the driver, whatever the
    number of rows. The plan never changes with the function's parameters, so repeated passes compile no new code.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                total += np.ravel(of_rows(matrix(batch.slice(start, ROWS))))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["slot", "value"])

    result = np.zeros(size)
    for slot, value in table.mapInArrow(totals, "slot bigint, value double").groupBy("slot").agg(F.sum("value")).collect():
        result[slot] = value
    return result
