"""Join runs to their export windows, cache nodes and metric samples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode, greatest, lit, when

from loadlens import conventions as names
from loadlens.functions.dimensions import get_first_dimension, has_only_dimensions
from loadlens.functions.times import add_minutes
from loadlens.operators.columns import compute_once
from loadlens.operators.joins import WINDOW_COLUMNS, join_windows
from loadlens.operators.series import filter_node_samples, filter_valid_samples

# The exact dimensions of a run's series at each level. Each dimension's value is the owner's name.
SERIES_LEVELS = {
    "node": (names.NODE_DIMENSION,),
    "group": (names.GROUP_DIMENSION,),
    "cluster": (names.CLUSTER_DIMENSION,),
    "service": (names.CLUSTER_DIMENSION, names.SERVICE_DIMENSION),
}


def with_export_window(
    runs: DataFrame, buffer_minutes: int = names.EXPORT_BUFFER_MINUTES
) -> DataFrame:
    """Add each run's half-open export window: its duration plus a buffer, ending at ``export_time``."""
    duration = coalesce("duration_minutes", lit(names.DEFAULT_DURATION_MINUTES))
    window_minutes = greatest(duration.cast("long"), lit(1)) + buffer_minutes
    return runs.withColumns(
        {
            "window_start": add_minutes("export_time", -window_minutes),
            "window_end": col("export_time"),
        }
    )


def run_id_filter(run_ids: Sequence[int] | None) -> Column:
    """Return a predicate that matches the given run IDs, or all runs if ``run_ids`` is None."""
    return lit(True) if run_ids is None else col("run_id").isin(list(run_ids))


def loadgen_name() -> Column:
    """Return the name shared by a run's load cluster and load service."""
    return concat("cluster_id", lit(names.LOADGEN_SUFFIX))


def get_cluster_members(members: DataFrame) -> DataFrame:
    """Return the distinct ``cluster_id, node`` pairs across all member lookups."""
    nodes_df = members.select("cluster_id", explode("member_clusters").alias("node"))
    return nodes_df.filter(col("node").isNotNull()).distinct()


def join_run_members(runs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per run and member ``node``, with the run's columns and export window."""
    return with_export_window(runs).join(get_cluster_members(members), "cluster_id")


def get_run_node_samples(
    samples: DataFrame,
    runs: DataFrame,
    members: DataFrame,
    metrics: Sequence[str] = (),
    carry: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Return the samples of each run's member nodes within its window, with its ``carry`` columns.

    A sample in the windows of two runs is returned for both.
    """
    windows = join_run_members(runs, members).select(*carry, "node", *WINDOW_COLUMNS)
    return join_windows(filter_node_samples(samples, metrics), windows, ["node"])


def get_run_level_samples(
    samples: DataFrame,
    runs: DataFrame,
    members: DataFrame,
    levels: Sequence[str],
    carry: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Return each run's valid samples at the given ``SERIES_LEVELS``, using a single scan.

    Adds the run's ``carry`` columns, ``series_level``, and the ``owner`` from the series' dimensions.
    """
    runs = with_export_window(runs)
    owners_by_level = {
        "node": join_run_members(runs, members).withColumnRenamed("node", "owner"),
        "group": runs.withColumn("owner", col("cluster_id")),
        "cluster": runs.withColumn("owner", loadgen_name()),
        "service": runs.withColumn("owner", loadgen_name()),
    }
    windows = (
        owners_by_level[level].select(
            *carry, lit(level).alias("series_level"), "owner", *WINDOW_COLUMNS
        )
        for level in levels
    )
    level_samples = with_series_level(filter_valid_samples(samples), levels)
    return join_windows(
        level_samples, reduce(DataFrame.union, windows), ["series_level", "owner"]
    )


def with_series_level(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Filter to rows at the given ``SERIES_LEVELS``, and add ``series_level`` and ``owner``."""
    level = coalesce(
        *(when(has_only_dimensions(*SERIES_LEVELS[name]), name) for name in levels)
    )
    matched_df = compute_once(df, "series_level", level).dropna(subset=["series_level"])
    return matched_df.withColumn("owner", get_first_dimension())
