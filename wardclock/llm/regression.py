"""Logistic regression on a sparse training sample that fits on a single machine."""

from dataclasses import dataclass, replace

import numpy as np

from wardclock.models.solver import conjugate_gradients

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def with_ones(self) -> "SparseRows":
        """Return the matrix with an intercept column of ones appended."""
        n_rows, n_cols = self.shape
        return SparseRows(
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_cols)),
            np.append(self.values, np.ones(n_rows)),
            (n_rows, n_cols + 1),
        )


def logistic(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit and return (weights, bias) using Newton's method, with balanced class weights and an L2 `penalty`."""
    design_matrix = features.with_ones()
    squared_entries = replace(design_matrix, values=design_matrix.values**2)
    sample_weights = len(labels) / np.where(
        labels, np.count_nonzero(labels), np.count_nonzero(~labels)
    )
    l2_penalties = np.append(
        np.full(features.shape[1], penalty), _CONVERGENCE_TOLERANCE
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix.times(weights)
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + l2_penalties @ weights**2 / 2
        )

    def newton_step(weights: np.ndarray) -> tuple[np.ndarray, float]:
        probabilities = logistic(design_matrix.times(weights))
        gradient = (
            design_matrix.transposed_times(sample_weights * (probabilities - labels))
            + l2_penalties * weights
        )
        curvature = sample_weights * probabilities * (1 - probabilities)

        def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
            return (
                design_matrix.transposed_times(
                    curvature * design_matrix.times(direction)
                )
                + l2_penalties * direction
            )

        step = conjugate_gradients(
            hessian_vector_product,
            gradient,
            squared_entries.transposed_times(curvature) + l2_penalties,
            tolerance=0.05,
        )
        return step, step @ gradient

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        (step, expected_decrease), current_loss = newton_step(weights), loss(weights)
        if expected_decrease <= _CONVERGENCE_TOLERANCE * current_loss:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
