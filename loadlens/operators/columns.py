"""Helpers for adding columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Predicate pushdown inlines a plain column's expression into every later filter on it. Spark does
    not push those filters through a generator, so ``expr`` is wrapped in a one-element ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def expand_grouping_sets(
    df: DataFrame, columns: Sequence[str], **levels: Sequence[Column]
) -> DataFrame:
    """Replicate each row once per grouping level, for reports with subtotals.

    ``grouped_by`` holds the level name, and ``columns`` are set to that level's expressions.
    """
    level_structs = [
        struct(
            lit(level).alias("grouped_by"),
            *(v.alias(c) for v, c in zip(values, columns)),
        )
        for level, values in levels.items()
    ]
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(inline(array(*level_structs)), *other_cols)
