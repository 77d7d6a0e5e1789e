"""Percentiles of groups of any size.

Spark's exact ``percentile`` collects a group's values in one task. The exact operators here count
each distinct value, range-partition the counts into slices, and sort only the slices that contain
a requested rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    lit,
    percentile_approx,
    when,
)

from loadlens.functions.metrics import coalesce_zero
from loadlens.operators.ordered import SLICE_COLUMN, OrderedSlices

# The rank error of an estimate is at most the group size divided by this value.
_SKETCH_ACCURACY = 1000


def approx_percentiles(value_col: str, **fractions: float) -> list[Column]:
    """Return named aggregates that estimate percentiles from one shared, mergeable sketch."""
    estimates = percentile_approx(value_col, list(fractions.values()), _SKETCH_ACCURACY)
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(fractions)
    ]


def compute_interpolated_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Return each group's size ``n`` and percentiles interpolated at position ``p * (n - 1)``."""
    positions = {
        name: fraction * (col("n") - 1) for name, fraction in fractions.items()
    }
    ranks, percentiles = {}, []
    for name, position in positions.items():
        ranks[f"{name}_low"] = floor(position) + 1
        ranks[f"{name}_high"] = ceil(position) + 1
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        percentiles.append(
            (low + (high - low) * (position - floor(position))).alias(name)
        )
    return _get_values_at_ranks(df, by, value_col, ranks).select(*by, "n", *percentiles)


def compute_nearest_rank_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Return each group's size ``n`` and the ``ceil(p * n)``-th smallest value for each ``p``."""
    ranks = {
        name: greatest(ceil(col("n") * lit(Decimal(str(fraction)))), lit(1))
        for name, fraction in fractions.items()
    }
    return _get_values_at_ranks(df, by, value_col, ranks)


def _get_values_at_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's size ``n`` and the values at ``ranks``, which may reference ``n``."""
    value_counts = df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    slices = OrderedSlices.by_range(value_counts, by, [value_col])
    slice_key = [*by, SLICE_COLUMN]

    def contains_rank(rank: Column) -> Column:
        return (rank > col("below")) & (rank <= col("below") + col("count"))

    target_slices = (
        slices.rows.groupBy(*slice_key)
        .agg(F.sum("count").alias("count"))
        .withColumn("below", coalesce_zero(F.sum("count").over(slices.earlier_slices)))
        .withColumn("n", F.sum("count").over(Window.partitionBy(*by)))
        .filter(reduce(or_, map(contains_rank, ranks.values())))
        .drop("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*slice_key).orderBy(value_col)
    )
    return (
        slices.rows.join(target_slices, slice_key)
        .withColumn("below", col("below") + cumulative_count - col("count"))
        .groupBy(*by, "n")
        .agg(
            *(
                F.max(when(contains_rank(rank), col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
