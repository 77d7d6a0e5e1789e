"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

If V - sI = LDL^T, then V has as many eigenvalues above s as D has positive entries (Sylvester's law
of inertia). Bisection on these counts isolates the k-th eigenvalue, Rayleigh quotient iteration
then converges to it cubically, and two more counts certify that it is the k-th (Parlett, "The
Symmetric Eigenvalue Problem", chapters 3 and 4). All of this runs on the tridiagonal form, so the
only O(n^3) step runs once, regardless of how many eigenpairs are requested.
"""

from __future__ import annotations

import numpy as np

from loadlens.llm.tridiagonal import EPSILON, Tridiagonal

# Each iteration also bisects the bracket, so the shift is exact well before this limit.
_MAX_ITERATIONS = 200


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Eigenvalues within rounding error of 0 are omitted. Repeated eigenvalues get orthogonal vectors.
    The largest-magnitude entry of each vector is positive, and the result is deterministic.
    """
    dim, trace = len(covariance), np.trace(covariance)
    if not trace > 0:
        return np.zeros(0), np.zeros((0, dim))
    matrix = Tridiagonal(covariance / trace)
    tol = 8 * dim * EPSILON
    count = max(0, min(count, matrix.count_above(tol)))
    rng = np.random.default_rng(0)
    values = np.zeros(count)
    vectors = np.zeros((count, dim))
    for k in range(count):
        values[k], vectors[k] = _compute_next_eigenpair(
            matrix, vectors[:k], (k + 1) * tol, rng
        )
    vectors = matrix.reflected_back(vectors)
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return trace * np.minimum.accumulate(values), vectors * np.sign(largest)


def _compute_next_eigenpair(
    matrix: Tridiagonal, prev_vectors: np.ndarray, tol: float, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Compute the next eigenpair of a unit-trace matrix, given the preceding eigenvectors."""
    k = len(prev_vectors) + 1

    def bisect(low: float, high: float) -> tuple[float, float]:
        middle = (low + high) / 2
        return (middle, high) if matrix.count_above(middle) >= k else (low, middle)

    def orthonormalize(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - prev_vectors.T @ (prev_vectors @ vector)
        return vector / np.linalg.norm(vector)

    def is_kth_eigenvalue(value: float) -> bool:
        return matrix.count_above(value + tol) < k <= matrix.count_above(value - tol)

    low, high = 0.0, 2.0
    while (
        matrix.count_above(low) - matrix.count_above(high) > 1 and high - low > EPSILON
    ):
        low, high = bisect(low, high)

    needs_restart = True
    for _ in range(_MAX_ITERATIONS):
        if needs_restart:
            value, prev_converged = (low + high) / 2, False
            vector = orthonormalize(rng.normal(size=len(matrix)))
        # Perturb the shift so that all eigenvectors of a repeated eigenvalue are amplified equally.
        vector = orthonormalize(matrix.solve_shifted(value + EPSILON, vector, EPSILON))
        product = matrix.times(vector)
        value = float(vector @ product)
        converged = np.linalg.norm(product - value * vector) <= tol
        needs_restart = not (
            is_kth_eigenvalue(value) if converged else low - tol <= value <= high + tol
        )
        # A second iteration within tolerance refines the vector to full precision.
        if converged and prev_converged and not needs_restart:
            return value, vector
        (low, high), prev_converged = bisect(low, high), converged
    raise ArithmeticError(f"eigenvalue {k} could not be certified")
