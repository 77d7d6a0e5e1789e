"""Non-negative least squares (NNLS) with a few coefficients, fitted for many groups at once.

Each group is partially aggregated to sums of products before any shuffle. The optimal fit sets some
coefficients to 0 and is the ordinary least squares fit of the rest. With three or four terms, every
such subset can be solved by Cramer's rule in one expression, so nothing is iterated or collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    forall,
    lit,
    nanvl,
    struct,
    transform,
    try_divide,
)


def fit_nonnegative_least_squares(
    df: DataFrame,
    by: Sequence[str],
    terms: Sequence[Column],
    target: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's ``coefficients`` of ``terms`` that best fit ``target``, plus ``extra_aggs``.

    If the solution is not unique, as with fewer distinct rows than terms, any best fit is returned.
    """
    indices = range(len(terms))
    xtx = [[col(f"_product_{i}_{j}") for j in indices] for i in indices]
    xty = [col(f"_pull_{i}") for i in indices]
    products = {
        f"_product_{i}_{j}": terms[i] * terms[j] for i, j in product(indices, indices)
    }
    products |= {f"_pull_{i}": terms[i] * target for i in indices}

    def solve_subset(subset: Sequence[int]) -> Column:
        def determinant(replaced_col: int | None) -> Column:
            matrix = [
                [xty[i] if j == replaced_col else xtx[i][j] for j in subset]
                for i in subset
            ]
            return _determinant(matrix)

        coefficients = {
            i: try_divide(determinant(i), determinant(None)) for i in subset
        }
        return array(*(coefficients.get(i, lit(0.0)) for i in indices))

    def with_gain(fit: Column) -> Column:
        """Score a fit by its reduction in squared error, which also exposes rounding errors."""
        gain = sum(
            fit[i] * (2 * xty[i] - sum(xtx[i][j] * fit[j] for j in indices))
            for i in indices
        )
        return struct(nanvl(gain, lit(-1.0)).alias("gain"), fit.alias("fit"))

    subsets = (
        subset
        for size in range(len(terms) + 1)
        for subset in combinations(indices, size)
    )
    fits = array(*map(solve_subset, subsets))
    feasible_fits = F.filter(
        fits, lambda fit: forall(fit, lambda coefficient: coefficient >= 0)
    )
    sums_df = df.groupBy(*by).agg(
        *(F.sum(expr).alias(name) for name, expr in products.items()), *extra_aggs
    )
    best_fit = array_max(transform(feasible_fits, with_gain))["fit"]
    return sums_df.withColumn("coefficients", best_fit).drop(*products)


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = (
        [[*row[:j], *row[j + 1 :]] for row in other_rows] for j in range(len(first_row))
    )
    return sum(
        (-1) ** j * first_row[j] * _determinant(minor) for j, minor in enumerate(minors)
    )
