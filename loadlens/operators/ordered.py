"""Order-dependent operators for groups that may be too large for one task.

A plain window sorts a whole group in one task. Here each group is range-partitioned into
consecutive slices. A running aggregate is computed within each slice and then merged with the
aggregate of the preceding slices, which needs only one row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadlens.functions.metrics import coalesce_zero
from loadlens.operators.joins import lookup_join
from loadlens.storage import checkpoint

SLICE_COLUMN = "_slice"

# For each supported aggregate, how to merge two partial results, either of which may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True)
class OrderedSlices:
    """Rows whose ``_slice`` number is non-decreasing within each group when sorted by ``order``.

    The ``by`` columns must not be null.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str | Column]

    @classmethod
    def by_range(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
    ) -> OrderedSlices:
        """Range-partition ``df`` into slices of about equal size, regardless of group skew."""
        return cls.of_partitions(df.repartitionByRange(*by, *order), by, order)

    @classmethod
    def of_partitions(
        cls, partitioned_df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
    ) -> OrderedSlices:
        """Use the partitions of a range-partitioned DataFrame as the slices.

        Every action resamples the range bounds, so the rows are checkpointed to keep them stable.
        """
        return cls(
            checkpoint(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())),
            by,
            order,
        )

    def running(
        self, inclusive: bool = True, **measures: tuple[Callable, Column]
    ) -> OrderedSlices:
        """Add running aggregates, each given as ``name=(F.sum | F.max | F.min, value)``.

        They cover the group's preceding rows, plus the current row if ``inclusive``.
        """
        slice_key = [*self.by, SLICE_COLUMN]
        slice_window = (
            Window.partitionBy(*slice_key)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        local_aggs = {}
        slice_totals = []
        prefix_aggs = []
        merged_aggs = {}
        for name, (agg_fn, value) in measures.items():
            local_aggs[name] = agg_fn(value).over(slice_window)
            slice_totals.append(agg_fn(value).alias(name))
            prefix_aggs.append(
                agg_fn(name).over(self.earlier_slices).alias(f"_carried_{name}")
            )
            merged_aggs[name] = _MERGE_FUNCTIONS[agg_fn](
                col(f"_carried_{name}"), col(name)
            )
        prefix_df = (
            self.rows.groupBy(*slice_key)
            .agg(*slice_totals)
            .select(*slice_key, *prefix_aggs)
        )
        result_df = (
            self.rows.withColumns(local_aggs)
            .join(prefix_df, slice_key)
            .withColumns(merged_aggs)
        )
        return replace(
            self, rows=result_df.drop(*(f"_carried_{name}" for name in measures))
        )

    def renumbered(self, position_col: str) -> DataFrame:
        """Convert ``position_col``, consecutive within each slice, to a 0-based index per group.

        For rows that are already sorted, this avoids the sort and shuffle of ``running``.
        """
        slice_key = [*self.by, SLICE_COLUMN]
        preceding_count = coalesce_zero(F.sum("_rows").over(self.earlier_slices))
        offsets_df = (
            self.rows.groupBy(*slice_key)
            .agg(F.count("*").alias("_rows"), F.min(position_col).alias("_first"))
            .select(*slice_key, (preceding_count - col("_first")).alias("_shift"))
        )
        joined_df = lookup_join(self.rows, offsets_df, slice_key, position_col)
        return joined_df.withColumn(
            position_col, col(position_col) + col("_shift")
        ).drop("_shift")

    @property
    def earlier_slices(self) -> WindowSpec:
        """Window over the group's preceding slices, for a DataFrame with one row per slice."""
        group_window = Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)
        return group_window.rowsBetween(Window.unboundedPreceding, -1)


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    **latest: Column,
) -> DataFrame:
    """Join each left row to the latest right values for its key with ``ts <= time_col``.

    Each value in ``latest`` is a struct over ``right_df`` whose first field is ``ts``. The other
    fields break ties, with the greatest taking precedence, and null structs are ignored. Both
    sides are unioned into one timeline and forward-filled, so no row pairs are generated.
    """
    # Right rows sort first because _probe is null. The hashes let equal timestamps span slices.
    right_events = right_df.select(
        *on, col("ts").alias("_at"), *(v.alias(n) for n, v in latest.items())
    )
    left_events = left_df.withColumns(
        {"_at": col(time_col), "_probe": xxhash64(*left_df.columns)}
    )
    union_df = right_events.withColumn("_fact", xxhash64(*latest)).unionByName(
        left_events, True
    )
    timeline = OrderedSlices.by_range(union_df, on, ["_at", "_probe", "_fact"])
    filled_df = timeline.running(**{name: (F.max, col(name)) for name in latest}).rows
    return filled_df.filter(col("_probe").isNotNull()).select(*left_df.columns, *latest)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``place``.

    Spark also applies the limit before the shuffle, so no task receives a whole large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def with_predecessors(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, count: int
) -> DataFrame:
    """Add ``predecessors``, an unordered array of ``value`` from up to ``count`` preceding rows."""
    numbered_df = (
        OrderedSlices.by_range(df, by, order).running(_position=(F.sum, lit(1))).rows
    )
    offset = col("_distance")
    return (
        numbered_df.withColumn("_distance", explode(sequence(lit(0), lit(count))))
        .groupBy(*by, col("_position") + offset)
        .agg(
            first(when(offset == 0, struct(*df.columns)), ignorenulls=True).alias(
                "row"
            ),
            collect_list(when(offset > 0, value)).alias("predecessors"),
        )
        .filter(col("row").isNotNull())
        .select("row.*", "predecessors")
    )


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Partition and sort by a unique key so that seeded sampling is reproducible on any cluster.

    Partition count and size grow together: 4 partitions for a thousand rows, 125 for a million.
    """
    num_partitions = max(4, math.isqrt(row_count) // 8)
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
