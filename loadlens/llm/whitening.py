"""PCA whitening: centre embeddings, project onto the principal axes and scale to unit variance.

Spark computes the vectors' ``moments``. Only the eigendecomposition of the covariance matrix runs
locally (see ``spectrum``); the transform itself is applied on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from loadlens.llm.moments import Moments, as_matrix, centre_rows, compute_covariance
from loadlens.llm.spectrum import leading_eigenpairs


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``count`` vectors with element-wise totals ``sums``.

    The rows of ``axes`` are the leading unit eigenvectors of the covariance matrix, ``variances``
    holds the eigenvalues in descending order, and ``total_variance`` is the trace.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: Moments, components: int = 16) -> WhiteningModel:
        """Fit up to ``components`` principal axes from precomputed moments, without a data scan.

        Zero-variance axes are dropped, so empty or constant input yields no axes. Axes with equal
        variances are orthogonal, but otherwise arbitrary.
        """
        variances, axes = leading_eigenpairs(moments.covariance, components)
        return cls(
            moments.count,
            moments.sums,
            axes,
            variances,
            float(moments.covariance.trace()),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def whiten(self, vector_col: Column | str = "embedding") -> Column:
        """Project vectors onto the principal axes, in standard deviations. Requires no shuffle.

        The result is null if the vector is null, has a null or non-finite element, or does not
        match the fitted dimension.
        """
        return _map_vectors(vector_col, len(self.sums), self._project)

    def restore(self, whitened_col: Column | str) -> Column:
        """Invert the whitening transform. Components along discarded axes are not recovered.

        The result is null unless there is one finite coordinate for each axis.
        """
        return _map_vectors(whitened_col, len(self.axes), self._unproject)

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On the training data this measures rounding error; on new data it measures drift.
        """
        num_axes = len(self.axes)
        covariance = compute_covariance(
            df.select(vector_col), len(self.sums), self._project, num_axes
        )
        return float(np.abs(covariance - np.eye(num_axes)).max(initial=0))

    def _project(self, matrix: np.ndarray) -> np.ndarray:
        return (
            centre_rows(matrix, self.sums, self.count)
            @ self.axes.T
            / np.sqrt(self.variances)
        )

    def _unproject(self, coordinates: np.ndarray) -> np.ndarray:
        return coordinates * np.sqrt(self.variances) @ self.axes + self.sums / max(
            self.count, 1
        )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", components: int = 16
) -> WhiteningModel:
    """Fit up to ``components`` principal axes to all vectors in ``df``, including duplicates.

    Vectors are skipped if they are null, have a null or non-finite element, or differ from the
    most common length. Empty or constant input yields no axes. Other columns are ignored.

    To fit incrementally, store the table's ``Moments``, add those of new rows, and fit to the sum.
    """
    return WhiteningModel.of(Moments.of(df, vector_col), components)


def _map_vectors(
    vector_col: Column | str, dim: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    @arrow_udf("array<double>")
    def transformed(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = as_matrix(vectors, dim)
        results = transform(matrix)
        offsets = np.append(0, np.cumsum(is_valid)) * results.shape[1]
        return pa.ListArray.from_arrays(
            offsets, results.ravel(), mask=pa.array(~is_valid)
        )

    return transformed(vector_col)
