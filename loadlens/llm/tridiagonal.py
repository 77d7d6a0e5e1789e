"""Tridiagonal reduction of a symmetric matrix, for O(n) eigenvalue counts and linear solves.

The reduction uses Householder reflections, which preserve the eigenvalues. They are applied in
panels, so that most of the work is matrix-matrix multiplication (Dongarra, Sorensen and Hammarling,
"Block reduction of matrices to condensed forms for eigenvalue computations", 1989).
"""

from __future__ import annotations

import math

import numpy as np

EPSILON = float(np.finfo(float).eps)

_PANEL_WIDTH = 64


class Tridiagonal:
    """The tridiagonal form of a symmetric ``matrix``, with reflectors for back-transformation."""

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = np.asarray(matrix, float)
        # Columns with a smaller norm could underflow when squared, so treat them as reduced.
        self._negligible = EPSILON**2 * np.abs(submatrix).max(initial=0)
        # ``_beside[k]`` is the off-diagonal entry for rows k - 1 and k, so both ends are 0.
        self._diagonal = []
        self._beside = [0.0]
        self._panels = []
        while len(submatrix):
            submatrix = self._reduce_panel(submatrix)

    def __len__(self) -> int:
        return len(self._diagonal)

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift``: the positive LDL^T pivots of the shifted matrix.

        For a tridiagonal matrix, the count is numerically stable without pivoting.
        """
        count, pivot, shift = 0, 1.0, float(shift)
        for diagonal, off_diag in zip(self._diagonal, self._beside):
            # Treat a zero pivot as if the shift were slightly higher.
            pivot = diagonal - shift - off_diag * (off_diag / pivot) or -1e-300
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        off_diag = np.array(self._beside)
        padded = np.pad(vector, 1)
        return (
            off_diag[:-1] * padded[:-2]
            + self._diagonal * vector
            + off_diag[1:] * padded[2:]
        )

    def solve_shifted(
        self, shift: float, vector: np.ndarray, min_pivot: float
    ) -> np.ndarray:
        """Solve (T - shift I) x = vector by Gaussian elimination with partial pivoting.

        Pivot magnitudes are clamped to at least ``min_pivot``, so the shift may be an eigenvalue.
        """
        shifted = (np.array(self._diagonal) - shift).tolist()
        (_, pivot, super1, rhs), *rows = zip(
            self._beside, shifted, self._beside[1:], vector.tolist()
        )
        # Each row holds its pivot-column entry, the next two entries, and its right-hand side.
        row, upper = (pivot, super1, 0.0, rhs), []
        for next_row in rows:
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper.append(row)
            pivot, super1, super2, rhs = row
            factor = next_row[0] / pivot if pivot else 0.0
            row = (
                next_row[1] - factor * super1,
                next_row[2] - factor * super2,
                0.0,
                next_row[3] - factor * rhs,
            )

        x_reversed = [0.0, 0.0]
        for pivot, super1, super2, rhs in reversed([*upper, row]):
            pivot = math.copysign(max(abs(pivot), min_pivot), pivot)
            x_reversed.append(
                (rhs - super1 * x_reversed[-1] - super2 * x_reversed[-2]) / pivot
            )
        return np.array(x_reversed[:1:-1])

    def reflected_back(self, vectors: np.ndarray) -> np.ndarray:
        """Back-transform row vectors from the tridiagonal basis to the original basis."""
        columns = vectors.T.copy()
        for reflectors in reversed(self._panels):
            trailing_rows = columns[-reflectors.shape[1] :]
            triangular_factor = (
                np.triu(reflectors @ reflectors.T, 1) + np.eye(len(reflectors)) / 2
            )
            trailing_rows -= reflectors.T @ np.linalg.solve(
                triangular_factor, reflectors @ trailing_rows
            )
        return columns.T

    def _reduce_panel(self, submatrix: np.ndarray) -> np.ndarray:
        """Reduce the leading columns of ``submatrix``, and return the trailing block.

        Each reflection is a symmetric rank-2 update that subtracts v w^T + w v^T, where v is the
        Householder vector and w is its update vector.
        """
        width = min(_PANEL_WIDTH, len(submatrix))
        reflectors = np.zeros((width, len(submatrix)))
        updates = np.zeros((width, len(submatrix)))
        for k, v in enumerate(reflectors):
            column = (
                submatrix[k]
                - reflectors[:k, k] @ updates[:k]
                - updates[:k, k] @ reflectors[:k]
            )
            norm = float(np.linalg.norm(column[k + 1 :]))
            off_diag = 0.0
            if norm > self._negligible:
                off_diag = -math.copysign(norm, column[k + 1])
                v[k + 1 :] = column[k + 1 :]
                v[k + 1] -= off_diag
                v /= np.linalg.norm(v)
                correction = (updates[:k] @ v) @ reflectors[:k] + (
                    reflectors[:k] @ v
                ) @ updates[:k]
                product = submatrix @ v - correction
                updates[k] = 2 * (product - (v @ product) * v)
            self._diagonal.append(float(column[k]))
            self._beside.append(off_diag)
        self._panels.append(reflectors)
        left = np.vstack([reflectors, updates])
        right = np.vstack([updates, reflectors])
        return submatrix[width:, width:] - left[:, width:].T @ right[:, width:]
