"""Cumulative-link regression (McCullagh, 1980): P(grade >= k) = sigmoid(features . weights - threshold k)."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_PSEUDO_ROWS, _CHANCE_DEVIATIONS = 3, 2


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format with ``n_rows`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


class OrdinalModel(NamedTuple):
    """Ordinal model with a shared weight vector and increasing thresholds, one per grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tail_probabilities(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= k) for each row and each k in ``grades``."""
        return _sigmoid(
            features.dot(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )


def _compute_feature_relevance(
    features: SparseRows, level: np.ndarray, n_columns: int
) -> np.ndarray:
    """Score each feature by its largest above-chance correlation with the label over pairs of adjacent grades."""
    relevance = np.zeros(n_columns)
    for upper in range(1, level.max() + 1):
        pair_mask = (level == upper) | (level == upper - 1)
        target = (level - level[pair_mask].mean()) / level[pair_mask].std()
        values, n = features.values * pair_mask[features.rows], pair_mask.sum()
        factors = 1, values, target[features.rows].astype(np.float32)
        mean, mean_sq, cov = (
            np.bincount(features.columns, values * factor, n_columns) / n
            for factor in factors
        )
        # Smooth the variance with pseudo-counts so that rare features do not appear perfectly correlated.
        correlation = np.abs(cov) / np.sqrt(
            np.maximum(mean_sq - mean**2, 0) + _PSEUDO_ROWS / n
        )
        relevance = np.maximum(relevance, correlation - _CHANCE_DEVIATIONS / np.sqrt(n))
    return relevance


def fit_ordinal_model(
    features: SparseRows, ratings: np.ndarray, n_columns: int, penalty: float
) -> OrdinalModel:
    """Fit a model to ``ratings`` by maximum likelihood with L2 regularisation (``penalty * ||weights||^2 / 2``).

    Features are first scaled by relevance to suppress the accumulated noise from thousands of uninformative ones.
    Thresholds are parameterised as the first threshold plus exponentiated increments, which keeps them ordered.
    """
    grades, level = np.unique(ratings, return_inverse=True)
    scales = _compute_feature_relevance(features, level, n_columns)
    n_cuts = len(grades) - 1
    rows, columns, values = (
        array[scales[features.columns] > 0] for array in features[:3]
    )
    active_cols, remapped_cols = np.unique(columns, return_inverse=True)
    features = SparseRows(
        rows, remapped_cols, values * scales[columns], features.n_rows
    )

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.concatenate([params[: min(1, n_cuts)], np.exp(params[1:n_cuts])])
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_cuts:]
        bounds = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        score = features.dot(weights)
        lo_margin = score - bounds[level]
        hi_margin = bounds[level + 1] - score
        width = np.diff(bounds)[level]
        # P(level) = sigmoid(lo_margin) * sigmoid(hi_margin) * (1 - exp(-width)) is numerically stable in the tails.
        width_term = -np.expm1(-width)
        loss = np.sum(
            np.logaddexp(0, -lo_margin)
            + np.logaddexp(0, -hi_margin)
            - np.log(width_term)
        )
        grad_lo = _sigmoid(-lo_margin) + (1 / width_term - 1)
        grad_hi = -_sigmoid(-hi_margin) - (1 / width_term - 1)
        grad_thresholds = (
            np.bincount(level, grad_lo, n_cuts + 1)[1:]
            + np.bincount(level, grad_hi, n_cuts + 1)[:-1]
        )
        grad_increments = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.append(1, np.exp(params[1:n_cuts]))[:n_cuts]
        )
        grad_w = np.bincount(
            features.columns,
            features.values * -(grad_lo + grad_hi)[features.rows],
            len(active_cols),
        )
        return loss + penalty * weights @ weights / 2, np.concatenate(
            [grad_increments, grad_w + penalty * weights]
        )

    params = _minimise(loss_and_gradient, np.zeros(n_cuts + len(active_cols)))
    weights = np.zeros(n_columns, np.float32)
    weights[active_cols] = params[n_cuts:] * scales[active_cols]
    return OrdinalModel(weights, compute_thresholds(params), grades)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a non-negative objective by backtracking L-BFGS until the relative decrease is within ``tolerance``."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    while True:
        step = _quasi_newton_step(gradient, history)
        while not (trial := objective(point + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if value - trial[0] <= tolerance * max(value, 1):
            return point + step
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        point, (value, gradient) = point + step, trial


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
