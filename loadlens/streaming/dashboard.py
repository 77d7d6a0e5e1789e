"""Streaming computation of the full dashboard while tests are running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadlens.conventions import ALLOWED_LATENESS_MINUTES
from loadlens.functions.times import is_late, bucket_inclusive_end
from loadlens.operators.dashboard import (
    CHART_KEY_COLUMNS,
    get_chart_stats,
    apply_line_formulas,
    merge_line_partials,
    compute_line_partials,
)
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder
from loadlens.streaming.runner import (
    MOMENT_COLUMN,
    LiveTable,
    derive_by_day,
    latest_arrival,
)


def stream_run_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Append the data points for every run, panel and line to ``OUTPUT/live_dashboard``.

    Each point is written once its own period is finalized, so panels with shorter periods update
    sooner. Late samples are excluded; the ``run_dashboard`` batch job includes them afterwards.
    New runs and lines are picked up from the next micro-batch.
    """
    samples = Telemetry(spark, data_dir, streaming=True, **source_options).samples

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        static_data = Telemetry(spark, data_dir)
        on_time = batch_df.filter(~is_late(lateness_minutes))
        stats = get_chart_stats(
            on_time, static_data.runs, static_data.members, static_data.node_limits
        )
        partials = compute_line_partials(
            stats, static_data.dashboard_lines, CHART_KEY_COLUMNS, latest_arrival()
        )
        return partials.withColumn(
            MOMENT_COLUMN, bucket_inclusive_end("bucket", col("period_s").cast("long"))
        )

    def compute_points(partials: DataFrame) -> DataFrame:
        group_cols = ["day", MOMENT_COLUMN, *CHART_KEY_COLUMNS]
        return apply_line_formulas(
            merge_line_partials(partials, group_cols), group_cols
        )

    path = f"{resolve_output_folder(spark, output_dir, 'stream_run_dashboard')}/live_dashboard"
    points = LiveTable(
        path, compute_partials, derive_by_day(compute_points), lateness_minutes
    ).follow(samples, trigger)
    return points.select("run_id", "panel", "line_name", "bucket", "value")
