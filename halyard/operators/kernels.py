"""Support-vector machines with kernels, by explicit features that are made inside each task.

Random Fourier features stand for a Gaussian kernel, monomials for a polynomial one. On them, squared hinge and squared
epsilon-insensitive losses are minimised by Newton steps over all rows, so no pair of rows is ever compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from halyard.operators import glm


@dataclass(frozen=True)
class Gaussian:
    """A constant and random waves; their inner products approach exp(-width * squared distance)."""

    inputs: int
    width: float
    count: int = 200
    seed: int = 42

    def __call__(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        waves = rng.normal(scale=np.sqrt(2 * self.width), size=(self.inputs, self.count))
        values = np.sqrt(2 / self.count) * np.cos(x @ waves + rng.uniform(0, 2 * np.pi, self.count))
        return np.column_stack([np.ones(len(x)), values])


@dataclass(frozen=True)
class Polynomial:
    """All products of up to ``degree`` inputs, the constant first."""

    inputs: int
    degree: int

    def __call__(self, x: np.ndarray) -> np.ndarray:
        chosen = [c for d in range(self.degree + 1) for c in combinations_with_replacement(range(self.inputs), d)]
        return np.column_stack([x[:, list(c)].prod(axis=1) for c in chosen])


def squared_hinge(y: np.ndarray, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss of a classifier for y, -1 or 1, and its derivatives."""
    short = np.maximum(0.0, 1 - y * eta)
    return short**2, -2 * y * short, 2.0 * (short > 0)


def insensitive(width: float) -> glm.Loss:
    """Squared loss of a regression beyond a distance of ``width``, and its derivatives."""

    def loss(y: np.ndarray, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        beyond = np.maximum(0.0, np.abs(eta - y) - width)
        return beyond**2, 2 * np.sign(eta - y) * beyond, 2.0 * (beyond > 0)

    return loss


@dataclass
class Machine:
    """A fitted machine: its features and their weights."""

    features: Callable[[np.ndarray], np.ndarray]
    weights: np.ndarray

    def value(self, *columns: Column | str) -> Column:
        """Predicted value; a classifier says yes where it is positive."""

        @F.pandas_udf(DoubleType())
        def predicted(x: pd.DataFrame) -> pd.Series:
            rows = x.to_numpy(float)
            parts = [self.features(rows[i : i + 4096]) @ self.weights for i in range(0, len(rows), 4096)]
            return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

        return predicted(F.struct(*columns))


def fit_machine(table: DataFrame, loss: glm.Loss, features: Callable[[np.ndarray], np.ndarray], penalty: float = 1.0) -> Machine:
    """Fit the machine to a table of the outcome and the inputs. ``penalty`` weighs squared weights against the summed loss."""
    count = features(np.zeros((1, len(table.columns) - 1))).shape[1]
    shrink = np.array([0.0] + [penalty] * (count - 1))
    return Machine(features, glm.fit_all(table, loss, [tuple(range(count))], shrink, tolerance=1e-6, features=features)[0].coef)
