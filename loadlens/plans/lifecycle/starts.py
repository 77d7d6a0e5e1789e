"""Jobs that derive admitted test starts and runs from deployment events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from loadlens.functions.times import bucket_start, add_minutes
from loadlens.operators.admission import (
    EventPattern,
    admit_starts,
    get_latest_deadlines,
    match_events,
    build_run_windows,
)
from loadlens.operators.joins import join_windows
from loadlens.operators.ordered import OrderedSlices
from loadlens.operators.resources import verify_teardown
from loadlens.operators.runs import get_run_node_samples
from loadlens.session import run_concurrently
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint, resolve_output_folder


def start_event_routing(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str] = EventPattern.sources,
    detail_types: Sequence[str] = EventPattern.detail_types,
    event_names: Sequence[str] = EventPattern.event_names,
) -> DataFrame:
    """Route events matching the allowed sources, detail types and names to their clusters."""
    telemetry = Telemetry(spark, data_dir)
    pattern = EventPattern(sources, detail_types, event_names)
    starts = match_events(telemetry.events, telemetry.start_rules, pattern)
    return starts.groupBy("event_id", "cluster_id", "ts").agg(
        count("*").alias("deliveries")
    )


def start_admission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide whether each completed deployment starts a test, and compute the test's deadline.

    Writes the returned decisions to ``OUTPUT/decisions`` and each cluster's latest deadlines to
    ``OUTPUT/deadlines``. A malformed event could have been a start, so it triggers a warning and is
    quarantined in ``OUTPUT/unreadable_records``.
    """
    output_path = resolve_output_folder(spark, output_dir, "start_admission")
    telemetry = Telemetry(spark, data_dir, output_path)
    starts = match_events(telemetry.events, telemetry.start_rules)
    decisions = write_report(
        admit_starts(starts, telemetry.states), f"{output_path}/decisions"
    )
    write_report(get_latest_deadlines(decisions), f"{output_path}/deadlines")
    return decisions


def run_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct runs from raw events and write them to ``OUTPUT/derived_runs``.

    Each row holds the run's deadlines, the number of node samples in its export window, and whether
    its service and cache were still live at the verify time.
    """
    output_path = resolve_output_folder(spark, output_dir, "run_lifecycle")
    telemetry = Telemetry(spark, data_dir, output_path)
    runs = _derive_runs(telemetry)
    window_keys = ["cluster_id", "export_time", "duration_minutes"]
    windows = runs.select(window_keys).distinct()
    verified, samples = run_concurrently(
        spark,
        lambda: verify_teardown(runs, telemetry.states),
        lambda: get_run_node_samples(
            telemetry.samples, windows, telemetry.members, carry=window_keys
        ),
    )
    sample_counts = samples.groupBy(window_keys).agg(count("*").alias("node_samples"))
    result = (
        verified.join(sample_counts, window_keys, "left")
        .fillna({"node_samples": 0})
        .select(
            "cluster_id",
            "first_event_id",
            "started_at",
            "starts",
            "export_time",
            "verify_time",
            "node_samples",
            "service_live",
            "cache_live",
        )
    )
    return write_report(result, f"{output_path}/derived_runs")


def run_reconciliation(
    spark: SparkSession, data_dir: str, tolerance_minutes: int = 5
) -> DataFrame:
    """Find starts without an export (``never_exported``) and exports without a start (``no_start``).

    A start matches an export if they have the same cluster and the export time is within
    ``tolerance_minutes`` of the start's deadline, both truncated to the minute. A start without an
    export means that the shutdown never ran, so its resources may still exist.
    """
    telemetry = Telemetry(spark, data_dir)
    started = _derive_runs(telemetry).select(
        "cluster_id", "export_time", "first_event_id"
    )
    exported = telemetry.runs.select("cluster_id", "export_time", "run_id")
    export_minute = bucket_start("export_time")

    def find_unmatched(
        runs: DataFrame, candidates: DataFrame, finding: str
    ) -> DataFrame:
        tolerance_windows = candidates.select(
            "cluster_id",
            add_minutes(export_minute, -tolerance_minutes).alias("window_start"),
            add_minutes(export_minute, tolerance_minutes + 1).alias("window_end"),
        ).distinct()
        unmatched = join_windows(
            runs.withColumn("ts", export_minute),
            tolerance_windows,
            ["cluster_id"],
            "left_anti",
        )
        return unmatched.select(lit(finding).alias("finding"), *runs.columns)

    return find_unmatched(started, exported, "never_exported").unionByName(
        find_unmatched(exported, started, "no_start"), allowMissingColumns=True
    )


def verification_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each run's teardown check was due, and whether it fired or was superseded.

    A cluster has only one verify deadline. If its next run starts before that is due, the deadline
    is overwritten and the earlier run's teardown is never reported.
    """
    runs = _derive_runs(Telemetry(spark, data_dir))
    order_cols = ["started_at", "first_event_id"]
    descending = OrderedSlices.by_range(
        runs, ["cluster_id"], [desc(name) for name in order_cols]
    )
    with_next_run = descending.running(
        inclusive=False, next=(F.min, struct(*order_cols))
    ).rows
    superseded_by = when(
        col("next.started_at") < col("verify_time"), col("next.first_event_id")
    )
    return with_next_run.select(
        "cluster_id",
        "first_event_id",
        "export_time",
        "verify_time",
        superseded_by.isNull().alias("fires"),
        superseded_by.alias("superseded_by"),
    )


def _derive_runs(telemetry: Telemetry) -> DataFrame:
    decisions = admit_starts(
        match_events(telemetry.events, telemetry.start_rules), telemetry.states
    )
    return checkpoint(build_run_windows(decisions))
