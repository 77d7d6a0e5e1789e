"""Streaming jobs over log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date, try_divide

from loadlens.conventions import CPU_UTILIZATION, ALLOWED_LATENESS_MINUTES
from loadlens.functions.times import bucket_start, is_late, bucket_inclusive_end
from loadlens.operators.artefacts import join_logs_to_runs
from loadlens.operators.logs import format_log_lines, slow_entries
from loadlens.operators.series import filter_node_samples
from loadlens.sources.tables import append_new_rows, read_table
from loadlens.sources.telemetry import Telemetry
from loadlens.sources.unreadable import UNREADABLE
from loadlens.storage import resolve_output_folder
from loadlens.streaming.runner import (
    MOMENT_COLUMN,
    LiveTable,
    derive_by_day,
    latest_arrival,
    run_stream,
)


def stream_log_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Append each event to ``OUTPUT/log_lines`` exactly once per matching run and artefact.

    Unlike a one-off batch export, this also captures events that arrive after their run ends. Files
    can arrive in any order and a watermark cannot distinguish an old event from a redelivery, so
    events are deduplicated against the output table. It is partitioned by ingestion date, which
    duplicates share. Malformed lines are written to ``OUTPUT/log_lines_unreadable``.
    """
    logs = Telemetry(spark, data_dir, streaming=True, **source_options).logs
    path = f"{resolve_output_folder(spark, output_dir, 'stream_log_export')}/log_lines"
    key_cols = ["run_id", "artefact", "event_id"]

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = format_log_lines(
            join_logs_to_runs(batch_df, Telemetry(spark, data_dir).runs)
        ).select(
            *key_cols, "ts", "line", "ingested_at", to_date("ingested_at").alias("day")
        )
        append_new_rows(lines, path, batch_id, key_cols, "ingested_at")

    run_stream(logs, append_batch, path, trigger)
    return read_table(spark, path).select(*key_cols, "ts", "line")


def stream_slow_command_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Write each node's CPU utilization for minutes with slow commands to ``OUTPUT/node_minutes``.

    The two streams are unioned and aggregated rather than joined, so either can run ahead. Partial
    aggregates retain the event IDs of slow log entries so that redeliveries can be deduplicated.
    """
    telemetry = Telemetry(spark, data_dir, streaming=True, **source_options)
    path = f"{resolve_output_folder(spark, output_dir, 'stream_slow_command_load')}/node_minutes"
    common_cols = ["node", "ts", "ingested_at"]
    slow_commands = slow_entries(telemetry.logs).select(
        *common_cols, "event_id", "duration_us"
    )
    cpu_samples = filter_node_samples(telemetry.samples, [CPU_UTILIZATION]).select(
        *common_cols, "value"
    )
    stream_df = slow_commands.unionByName(cpu_samples, allowMissingColumns=True).filter(
        ~is_late(lateness_minutes)
    )
    for source_df in (telemetry.logs, telemetry.samples):
        if UNREADABLE in source_df.columns:
            stream_df = stream_df.unionByName(
                source_df.select(UNREADABLE).dropna(), allowMissingColumns=True
            )

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Per node and minute: one row per event, plus one with a null event_id for the CPU samples.
        partials = batch_df.groupBy(
            "node", bucket_start("ts").alias("bucket"), "event_id"
        ).agg(
            F.max("duration_us").alias("max_us"),
            F.sum("value").alias("cpu_total"),
            count("value").alias("cpu_samples"),
            latest_arrival(),
        )
        return partials.withColumn(MOMENT_COLUMN, bucket_inclusive_end("bucket", 60))

    def merge_partials(partials: DataFrame) -> DataFrame:
        node_minutes = partials.groupBy("day", MOMENT_COLUMN, "node", "bucket").agg(
            count_distinct("event_id").alias("entries"),
            F.max("max_us").alias("max_us"),
            try_divide(F.sum("cpu_total"), F.sum("cpu_samples")).alias("avg_cpu_pct"),
        )
        return node_minutes.filter(col("entries") > 0)

    node_minutes = LiveTable(
        path, compute_partials, derive_by_day(merge_partials), lateness_minutes
    ).follow(stream_df, trigger)
    return node_minutes.select("node", "bucket", "entries", "max_us", "avg_cpu_pct")
