"""Validate the run registry before an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when

from loadlens.functions.metrics import coalesce_zero
from loadlens.operators.joins import WINDOW_COLUMNS
from loadlens.operators.ordered import OrderedSlices
from loadlens.operators.runs import get_cluster_members, with_export_window
from loadlens.operators.series import SERIES_KEY
from loadlens.sources.telemetry import Telemetry

# Valid deployment settings for a load test. Ranges are inclusive.
ENGINES = ("redis", "valkey")
SETTING_RANGES = {
    "bad_duration": ("duration_minutes", 1, 1440),
    "bad_shards": ("shards", 1, 500),
    "bad_replicas": ("replicas", 0, 5),
    "bad_task_count": ("task_count", 1, 100),
}


def run_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and problem: invalid setting, no members, or overlapping window."""
    data = Telemetry(spark, data_dir)
    checks = [when(~col("engine").isin(*ENGINES), "bad_engine")] + [
        when(~col(setting).between(low, high), problem)
        for problem, (setting, low, high) in SETTING_RANGES.items()
    ]
    invalid_settings = data.runs.withColumn(
        "problem", explode(array_compact(array(*checks)))
    )
    no_members = data.runs.join(
        get_cluster_members(data.members), "cluster_id", "left_anti"
    )
    overlapping = _find_overlapping_runs(data.runs)
    return (
        invalid_settings.select("run_id", "problem", "cluster_id")
        .union(no_members.select("run_id", lit("no_members"), "cluster_id"))
        .union(overlapping.select("run_id", lit("overlapping_window"), "cluster_id"))
    )


def _find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs whose export windows overlap within a cluster.

    Orders runs by start and tracks the preceding run with the latest end. A run that starts before
    that end overlaps it. This finds both sides of every overlap without a self-join.
    """
    windows = with_export_window(runs).select("run_id", "cluster_id", *WINDOW_COLUMNS)
    with_latest_end = OrderedSlices.by_range(
        windows, ["cluster_id"], ["window_start", "run_id"]
    ).running(inclusive=False, latest=(F.max, struct("window_end", "run_id")))
    return (
        with_latest_end.rows.filter(col("window_start") < col("latest.window_end"))
        .select(explode(array("run_id", "latest.run_id")).alias("run_id"), "cluster_id")
        .distinct()
    )
