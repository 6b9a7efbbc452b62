"""Sparse logistic regression with feature selection, fitted on a bounded sample."""

import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from beatbook.llm.features import SparseRows

_MAX_STEPS = 100
_TOLERANCE = 1e-3
# Critical value of the G-test at p = 0.0005.
_SIGNIFICANCE_THRESHOLD = 12.1
# Below this ratio, a word tends to indicate the positive rows' language or topic, not their class.
_MIN_RATIO = 4


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))


@dataclass(frozen=True)
class LinearModel:
    """A model with `weights` for selected sparse `columns` and `dense_weights` for dense inputs."""

    columns: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    def predict(self, features: SparseRows, dense_features: np.ndarray) -> np.ndarray:
        full_weights = np.zeros(
            max(features.column.max(initial=0), self.columns.max(initial=0)) + 1, "f4"
        )
        full_weights[self.columns] = self.weights
        return sigmoid(features.dot(full_weights) + dense_features @ self.dense_weights)


def _select_features(
    features: SparseRows, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns strongly overrepresented in positive rows, and their log-count ratios.

    Scaling a column by that ratio lets rare but discriminative words overcome regularization (Wang
    and Manning, 2012).
    """
    num_features = features.column.max(initial=0) + 1
    class_masks = (is_positive, is_negative)
    doc_freqs = np.array(
        [
            np.bincount(features.column[mask[features.row]], minlength=num_features)
            for mask in class_masks
        ]
    )
    columns = np.flatnonzero(doc_freqs[0] > 1)
    doc_freqs = doc_freqs[:, columns]
    class_sizes = np.array([[mask.sum()] for mask in class_masks])
    observed = np.array([doc_freqs, class_sizes - doc_freqs])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    log_ratios = np.subtract(*np.log((doc_freqs + 0.5) / (class_sizes + 1)))
    is_selected = (g_statistic > _SIGNIFICANCE_THRESHOLD) & (
        log_ratios > np.log(_MIN_RATIO)
    )
    return columns[is_selected], log_ratios[is_selected]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradients, to the accuracy needed for a Newton step."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in rhs:
        product = matvec(direction)
        step_size = residual @ residual / (direction @ product)
        solution = solution + step_size * direction
        prev_residual = residual
        residual = residual - step_size * product
        if residual @ residual < 1e-4 * (rhs @ rhs):
            break
        direction = (
            residual
            + (residual @ residual) / (prev_residual @ prev_residual) * direction
        )
    return solution


def _fit_newton(
    features: SparseRows,
    num_features: int,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the weights that minimize the L2-regularized log loss on the rows in `train_mask`."""

    def transpose_dot(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.column,
            features.value * (row_values * train_mask)[features.row],
            num_features,
        )

    def loss(weights: np.ndarray) -> float:
        margin = np.where(labels, -1, 1) * features.dot(weights)
        return np.logaddexp(0, margin) @ train_mask + penalty / 2 * weights @ weights

    weights = np.zeros(num_features)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features.dot(weights))
        gradient = transpose_dot(probs - labels) + penalty * weights
        if np.abs(gradient).max() < _TOLERANCE:
            return weights
        curvature = probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: transpose_dot(curvature * features.dot(v)) + penalty * v, gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    warnings.warn(
        f"a logistic regression has not converged in {_MAX_STEPS} steps", stacklevel=2
    )
    return weights


def fit_logistic(
    features: SparseRows,
    dense_features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression to boolean `labels`, training only on the rows in `train_mask`."""
    columns, log_ratios = _select_features(
        features, train_mask & labels, train_mask & ~labels
    )
    entries = np.flatnonzero(np.isin(features.column, columns, kind="table"))
    feature_indices = np.searchsorted(columns, features.column[entries])
    dense_row, dense_column = np.indices(dense_features.shape).reshape(2, -1)
    design_matrix = SparseRows(
        features.size,
        np.concatenate([features.row[entries], dense_row]),
        np.concatenate([feature_indices, len(columns) + dense_column]),
        np.concatenate(
            [
                features.value[entries] * log_ratios[feature_indices],
                dense_features.ravel(),
            ]
        ),
    )
    weights = _fit_newton(
        design_matrix,
        len(columns) + dense_features.shape[1],
        labels,
        train_mask,
        penalty,
    )
    return LinearModel(
        columns, weights[: len(columns)] * log_ratios, weights[len(columns) :]
    )
