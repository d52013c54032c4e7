"""Logistic regression on a bounded sample with many sparse features and a few dense ones."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Magnitude of the bias when the training labels do not contain both classes.
_SATURATION_LOG_ODDS = 20.0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix of ``height`` rows and ``width`` columns in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ weights``."""
        return np.bincount(self.columns, self.values * weights[self.rows], self.width)

    def only(self, columns: np.ndarray) -> SparseMatrix:
        """Select the given columns and reindex them from 0."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        new_columns = index_map[self.columns]
        mask = new_columns >= 0
        entries = self.rows[mask], new_columns[mask], self.values[mask]
        return SparseMatrix(*entries, self.height, len(columns))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with weights for the selected sparse ``columns`` and all dense features."""

    columns: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def probabilities(self, sparse: SparseMatrix, dense: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        sparse_log_odds = sparse.only(self.columns).times(self.weights)
        return sigmoid(
            sparse_log_odds + (dense * self.dense_weights).sum(axis=1) + self.bias
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    sparse: SparseMatrix,
    dense: np.ndarray,
    labels: np.ndarray,
    scale: np.ndarray,
    ridge: float,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression to 0/1 labels, ignoring rows labelled NaN.

    Each sparse column is multiplied by its ``scale`` before the ``ridge`` penalty applies. Columns
    with a scale of 0 are dropped.
    """
    is_positive = labels == 1
    is_negative = labels == 0
    if not (is_positive.any() and is_negative.any()):
        bias = _SATURATION_LOG_ODDS if is_positive.any() else -_SATURATION_LOG_ODDS
        return LogisticModel(
            np.zeros(0, int), np.zeros(0), np.zeros(dense.shape[1]), bias
        )
    columns = np.flatnonzero(scale)
    sparse, scale, is_labelled = (
        sparse.only(columns),
        scale[columns],
        is_positive | is_negative,
    )
    dense = np.column_stack((dense, np.ones(len(labels))))
    penalty = np.append(np.full(len(columns) + dense.shape[1] - 1, ridge), 0)

    def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sparse_coef, dense_coef = np.split(weights, [len(columns)])
        log_odds = sparse.times(sparse_coef * scale) + dense @ dense_coef
        residuals = is_labelled * (sigmoid(log_odds) - is_positive)
        loss = is_labelled @ (np.logaddexp(0, log_odds) - is_positive * log_odds)
        grad = np.concatenate(
            (sparse.transposed_times(residuals) * scale, residuals @ dense)
        )
        return loss + penalty @ weights**2 / 2, grad + penalty * weights

    sparse_coef, dense_coef = np.split(
        _minimise_lbfgs(compute_loss_and_grad, np.zeros(len(penalty))), [len(columns)]
    )
    return LogisticModel(
        columns, sparse_coef * scale, dense_coef[:-1], float(dense_coef[-1])
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a convex, positive function with L-BFGS until the improvement is negligible."""
    loss, grad = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_newton_step(grad, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        if loss - trial[0] <= 1e-6 * max(loss, 1):
            return x + step
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial


def _newton_step(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    step, alphas = grad.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
