"""Count, sums and covariance of a vector column, which can be persisted and merged incrementally.

Spark sums the vectors, and then the products of their deviations from the mean. Each task emits
only the upper triangle of one small matrix, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, posexplode, size, struct

from loadlens.functions.metrics import is_finite


@dataclass(frozen=True)
class Moments:
    """Per-dimension ``sums`` and population ``covariance`` of ``count`` vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector_col: str = "embedding") -> Moments:
        """Compute the moments of the vectors in ``df``, which is scanned three times.

        Duplicate rows are counted, and sums of integer vectors are exact. Vectors that are null or
        have a null or non-finite element are skipped, as are those whose length is not the most
        common one (ties go to the longer length). Other columns are ignored.
        """
        vectors = df.select(col(vector_col).alias("vector"))
        valid_vectors = vectors.filter(is_valid_vector("vector"))
        length_counts = valid_vectors.groupBy(size("vector").alias("width")).count()
        count, width = length_counts.agg(F.max(struct("count", "width"))).first()[
            0
        ] or (0, 0)
        elements = valid_vectors.filter(size("vector") == width).select(
            posexplode("vector")
        )
        sums = np.array(
            [total for _, total in sorted(elements.groupBy("pos").sum("col").collect())]
        )
        covariance = compute_covariance(
            vectors, width, lambda matrix: centre_rows(matrix, sums, count), width
        )
        return cls(count, sums, covariance)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Moments:
        """Restore moments from the output of ``to_frame``. The round trip is bit-exact."""
        table = df.toArrow().sort_by("dimension")
        covariance = (
            pc.list_flatten(table["covariance"])
            .to_numpy()
            .reshape(len(table), len(table))
        )
        return cls(
            pc.max(table["count"]).as_py() or 0, table["sum"].to_numpy(), covariance
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``dimension``, with ``count``, ``sum`` and its ``covariance`` row."""
        columns = {
            "dimension": np.arange(len(self.sums)),
            "count": np.full(len(self.sums), self.count),
            "sum": self.sums,
            "covariance": pa.array(list(self.covariance), pa.list_(pa.float64())),
        }
        return spark.createDataFrame(pa.table(columns))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors without rescanning either."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"vectors of {len(self.sums)} and {len(other.sums)} entries differ"
            )
        count = self.count + other.count
        sums = self.sums + other.sums
        self_weight = self.count / count
        other_weight = other.count / count
        # Shift to a point near both means so that their difference stays precise at large offsets.
        shift = np.rint(sums / count)
        mean_diff = centre_rows(shift, self.sums, self.count) - centre_rows(
            shift, other.sums, other.count
        )
        within_cov = self_weight * self.covariance + other_weight * other.covariance
        return Moments(
            count,
            sums,
            within_cov + self_weight * other_weight * np.outer(mean_diff, mean_diff),
        )


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-empty and all its elements are finite. Never null."""
    return ((size(vector) > 0) & forall(vector, is_finite)).eqNullSafe(True)


def centre_rows(matrix: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Subtract the mean from each row, integer part first to keep precision at large offsets."""
    count = max(count, 1)
    rounded_mean = np.rint(sums / count).astype(sums.dtype)
    return (matrix - rounded_mean) - (sums - rounded_mean * count) / count


def compute_covariance(
    vectors: DataFrame,
    width: int,
    centre_fn: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> np.ndarray:
    """Compute the covariance of valid vectors, mapped by ``centre_fn`` to ``output_dim`` values."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a column of ones so that the Gram matrix also yields the count and residual mean.
        gram = np.zeros((output_dim + 1, output_dim + 1))
        for batch in batches:
            deviations = centre_fn(as_matrix(batch.column(0), width)[1])
            augmented = np.column_stack([deviations, np.ones(len(deviations))])
            gram += augmented.T @ augmented
        if gram.any():
            upper_values = gram[np.triu_indices_from(gram)]
            yield pa.record_batch(
                {"cell": np.arange(len(upper_values)), "product": upper_values}
            )

    partial_sums = vectors.mapInArrow(sum_outer_products, "cell long, product double")
    cell_sums = (
        partial_sums.groupBy("cell")
        .sum("product")
        .toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
    )
    means = np.zeros((output_dim + 1, output_dim + 1))
    if len(cell_sums):
        upper_indices = np.triu_indices_from(means)
        means[upper_indices] = means.T[upper_indices] = cell_sums / cell_sums[-1]
    return means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])


def as_matrix(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of vectors with ``width`` finite elements, and those vectors as matrix rows."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    valid_mask = (lengths == width) & (width > 0)
    values = vectors.filter(valid_mask).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(float).reshape(valid_mask.sum(), width)
    finite_mask = np.isfinite(matrix).all(axis=1)
    valid_mask[valid_mask] = finite_mask
    return valid_mask, matrix[finite_mask]
