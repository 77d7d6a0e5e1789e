"""Liveness and state history derived from resource snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from loadlens.operators.ordered import OrderedSlices
from loadlens.operators.resources import (
    RESOURCE_KEY,
    classify_resources,
    deduplicate_snapshots,
)
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder


def resource_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each service or cache snapshot as running or not, with detail text for warnings."""
    classified = classify_resources(Telemetry(spark, data_dir).states)
    return classified.select("state_id", *RESOURCE_KEY, "ts", "is_running", "detail")


def state_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each resource's states and their validity intervals to ``OUTPUT/state_history``.

    Failed lookups carry no state information, so they neither start nor end an interval.
    """
    successful_lookups = Telemetry(spark, data_dir).states.filter(
        col("lookup").isin("found", "not_found")
    )
    state = struct("lookup", "status", "running_count").alias("state")
    snapshots = deduplicate_snapshots(successful_lookups).select(
        *RESOURCE_KEY, "ts", state
    )

    # In descending time order, a running minimum gives each snapshot its next state change.
    change_ts = when(col("next.state") != col("state"), col("next.ts"))
    with_valid_to = (
        OrderedSlices.by_range(snapshots, RESOURCE_KEY, [desc("ts")])
        .running(inclusive=False, next=(F.min, struct("ts", "state")))
        .running(valid_to=(F.min, change_ts))
    )
    history = (
        with_valid_to.rows.groupBy(*RESOURCE_KEY, "valid_to", "state")
        .agg(F.min("ts").alias("valid_from"), count("*").alias("snapshots"))
        .select(*RESOURCE_KEY, "valid_from", "valid_to", "state.*", "snapshots")
    )
    return write_report(
        history,
        f"{resolve_output_folder(spark, output_dir, 'state_intervals')}/state_history",
    )
