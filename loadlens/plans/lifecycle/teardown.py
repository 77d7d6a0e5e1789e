"""Teardown verification and teardown lag for each run's load service and cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from loadlens.functions.liveness import is_live, state_snapshot
from loadlens.functions.metrics import coalesce_zero
from loadlens.functions.times import seconds_between
from loadlens.operators.resources import (
    deduplicate_snapshots,
    expand_run_resources,
    teardown_messages,
    verify_teardown,
    join_states_to_runs,
)
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder


def teardown_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report a warning per resource still live at a run's verify time, or one success message.

    The verdicts are written to ``OUTPUT/teardown_report``. A malformed snapshot could have changed
    a verdict, so it triggers a warning and is quarantined in ``OUTPUT/unreadable_records``.
    """
    output_path = resolve_output_folder(spark, output_dir, "teardown_audit")
    telemetry = Telemetry(spark, data_dir, output_path)
    runs_to_verify = telemetry.runs.select(
        "run_id", "cluster_id", "verify_time"
    ).dropna(subset=["verify_time"])
    report = verify_teardown(runs_to_verify, telemetry.states).select(
        "run_id",
        explode(teardown_messages()).alias("verdict"),
        "service_detail",
        "cache_detail",
    )
    return write_report(report, f"{output_path}/teardown_report")


def teardown_lag(
    spark: SparkSession, data_dir: str, watch_hours: int = 24, overdue_s: int = 900
) -> DataFrame:
    """Compute the lag from each run's export to its service's and cache's first non-live snapshot."""
    telemetry = Telemetry(spark, data_dir)
    is_torn_down = ~is_live(col("kind"), state_snapshot())
    snapshot_stats = (
        join_states_to_runs(
            deduplicate_snapshots(telemetry.states),
            telemetry.runs,
            "export_time",
            watch_hours,
        )
        .groupBy("run_id", "kind")
        .agg(
            count("*").alias("snapshots"),
            F.min(when(is_torn_down, col("ts"))).alias("gone_at"),
        )
    )
    lag_s = seconds_between("export_time", "gone_at")
    return (
        expand_run_resources(telemetry.runs)
        .join(snapshot_stats, ["run_id", "kind"], "left")
        .select(
            "run_id",
            "kind",
            coalesce_zero("snapshots").alias("snapshots"),
            "gone_at",
            lag_s.alias("lag_s"),
            coalesce(lag_s > overdue_s, lit(True)).alias("overdue"),
        )
    )
