"""Generalised linear models with a log or logit link, fitted by Newton steps over all rows.

Several models over the same rows are fitted together: each pass over the data adds up the loss, gradient and curvature of
every model that hasn't settled yet. A model is a set of columns of one design matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from halyard.operators.passes import summed

#: Linear predictors are kept within this bound, where all losses are finite.
FARTHEST = 500.0
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def poisson(y: np.ndarray, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half the Poisson deviance with mean exp(eta), and its first and second derivative."""
    m = np.exp(eta)
    return y * (np.log(np.where(y > 0, y, 1.0)) - eta) - y + m, m - y, m


def gamma(y: np.ndarray, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half the Gamma deviance with mean exp(eta), for positive y, and its first and second derivative."""
    ratio = y * np.exp(-eta)
    return eta - np.log(y) + ratio - 1, 1 - ratio, ratio


def logistic(y: np.ndarray, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Negative log-likelihood of y, 0 or 1, with log-odds eta, and its first and second derivative."""
    p = 1 / (1 + np.exp(-eta))
    return np.logaddexp(0, eta) - y * eta, p - y, p * (1 - p)


@dataclass
class Fit:
    """Coefficients of the model's columns, the loss summed over all rows, its curvature, and whether it settled.

    ``rank`` counts the linearly independent columns. A model without a finite optimum has large coefficients and its
    loss close to the limit.
    """

    columns: tuple[int, ...]
    coef: np.ndarray
    loss: float
    curvature: np.ndarray
    rank: int
    settled: bool


def newton_step(gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, int]:
    """Step to the optimum of the quadratic model, and the rank of its curvature.

    Columns are scaled to equal curvature first, so their units don't matter; directions without curvature aren't taken.
    """
    scale = np.sqrt(np.diag(curvature))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(curvature / np.outer(scale, scale))
    held = values > 1e-10 * max(values[-1], 1e-300)
    return vectors[:, held] @ ((vectors[:, held].T @ (-gradient / scale)) / values[held]) / scale, int(held.sum())


def fit_all(
    table: DataFrame, loss: Loss, models: list[tuple[int, ...]], penalty: np.ndarray | None = None,
    starts: list[np.ndarray] | None = None, tolerance: float = 1e-9, steps: int = 60,
    features: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[Fit]:
    """Fit ``loss`` for every model. The table's first column is the outcome, the others the design matrix.

    With ``features``, which maps blocks of rows, the design matrix is made from the other columns inside each task.

    ``penalty`` holds a weight for the squared coefficient of each design column, added to the summed loss. A model has
    settled once a step is expected to lower the loss by less than ``tolerance``. A step that would raise the loss is halved.
    """
    weights = np.zeros(1 + max(max(m) for m in models)) if penalty is None else penalty
    at = [np.zeros(len(m)) if starts is None else starts[i].astype(float) for i, m in enumerate(models)]
    best: list[Fit | None] = [None] * len(models)
    moves = [np.zeros(len(m)) for m in models]
    open_ = list(range(len(models)))
    for _ in range(steps):
        if not open_:
            break
        sizes = [1 + len(models[i]) + len(models[i]) ** 2 for i in open_]
        tried = [(list(models[i]), at[i] + moves[i]) for i in open_]

        def parts(rows: np.ndarray) -> np.ndarray:
            y, x, result = rows[:, 0], rows[:, 1:] if features is None else features(rows[:, 1:]), []
            for columns, coef in tried:
                own = x[:, columns]
                value, first, second = loss(y, np.clip(own @ coef, -FARTHEST, FARTHEST))
                result += [[value.sum()], own.T @ first, ((own * second[:, None]).T @ own).ravel()]
            return np.concatenate(result)

        totals = np.split(summed(table, parts, sum(sizes)), np.cumsum(sizes)[:-1])
        left = []
        for i, total, (columns, coef) in zip(open_, totals, tried):
            k, pull = len(columns), weights[columns]
            value = total[0] + float(pull @ coef**2)
            before = best[i]
            if before is not None and not value <= before.loss + 1e-9 * abs(before.loss):
                moves[i] = moves[i] / 2
                if np.abs(moves[i]).max(initial=0) > 1e-12:
                    left.append(i)
                continue
            gradient = total[1 : 1 + k] + 2 * pull * coef
            curvature = total[1 + k :].reshape(k, k) + 2 * np.diag(pull)
            move, rank = newton_step(gradient, curvature)
            settled = -float(gradient @ move) < tolerance
            best[i] = Fit(models[i], coef, value, curvature, rank if before is None else max(rank, before.rank), settled)
            at[i], moves[i] = coef, move
            if not settled:
                left.append(i)
        open_ = left
    return best
