"""Matrix-free solver for large sparse linear systems."""

from collections.abc import Callable

import numpy as np


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float = 1e-12,
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for x, where `matvec` multiplies by a symmetric, positive semi-definite matrix.

    `diagonal` is the matrix's exact or approximate diagonal, used only as a Jacobi preconditioner. Iteration stops
    when the relative residual falls to `tolerance`. Raises ArithmeticError if the system has no solution.
    """
    preconditioner = np.divide(1.0, diagonal, out=np.ones(len(rhs)), where=diagonal > 0)
    solution = np.zeros(len(rhs))
    residual = rhs.astype(float)
    direction = preconditioner * residual
    error = residual @ direction
    error_threshold = error * tolerance**2
    for _ in range(10 * len(rhs) + 100):
        if error <= error_threshold:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / previous_error * direction
    raise ArithmeticError("The equations have no solution.")
