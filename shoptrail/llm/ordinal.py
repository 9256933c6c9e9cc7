"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one weight vector: ``P(grade > k) = sigmoid(weights @ x - thresholds[k])``.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 600


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model for grades 0 to ``len(thresholds)``, with ``thresholds`` in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseMatrix) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and each k. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, lasso: float
) -> OrdinalModel:
    """Fit by maximum likelihood with an L1 penalty of ``lasso`` on the weights. Features must be non-negative.

    Uses accelerated proximal gradient descent (FISTA), with per-parameter step sizes bounded by curvature for
    stability. Softplus gaps keep the thresholds ordered. With no training rows, the model predicts grade 0.
    """
    num_features = features.shape[1]
    num_thresholds = int(grades.max(initial=1))
    curvature = (
        features.transposed_times(
            features.times(np.ones(num_features)) + num_thresholds
        )
        / 2
    )
    step_sizes = 1 / (
        1
        + np.concatenate(
            [
                curvature,
                np.full(
                    num_thresholds,
                    (features.values.sum() + num_thresholds * len(grades)) / 2,
                ),
            ]
        )
    )
    shrinkage = (
        np.concatenate([np.full(num_features, lasso), np.zeros(num_thresholds)])
        * step_sizes
    )
    grade_zero_odds = (np.sum(grades == 0) + 1) / (np.sum(grades > 0) + 1e-6)
    params = lookahead = np.concatenate(
        [
            np.zeros(num_features),
            [np.log(grade_zero_odds)],
            np.zeros(num_thresholds - 1),
        ]
    )
    for iteration in range(_NUM_ITERATIONS):
        updated = lookahead - step_sizes * _gradient(lookahead, features, grades)
        params, prev_params = (
            np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0),
            params,
        )
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
    return OrdinalModel(
        params[:num_features], _decode_thresholds(params[num_features:])
    )


def _gradient(
    params: np.ndarray, features: SparseMatrix, grades: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights, first threshold and raw gaps."""
    weights, raw_thresholds = np.split(params, [features.shape[1]])
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]]
    )
    scores = features.times(weights)
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
    grad_upper = -_sigmoid(scores - cutpoints[grades + 1]) - gap_term
    grad_lower = _sigmoid(cutpoints[grades] - scores) + gap_term
    grad_cutpoints = np.bincount(grades + 1, grad_upper, len(cutpoints)) + np.bincount(
        grades, grad_lower, len(cutpoints)
    )
    grad_raw = grad_cutpoints[-2:0:-1].cumsum()[::-1] * np.concatenate(
        [[1.0], _sigmoid(raw_thresholds[1:])]
    )
    return np.concatenate(
        [features.transposed_times(-grad_upper - grad_lower), grad_raw]
    )


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
