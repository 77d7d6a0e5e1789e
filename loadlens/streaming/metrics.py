"""Streaming statistics, rates and node sessions computed from metric samples."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    make_interval,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from loadlens.conventions import COMMANDS, ALLOWED_LATENESS_MINUTES
from loadlens.functions.metrics import (
    gbps,
    hit_rate_pct,
    mib_per_s,
    coalesce_zero,
    sample_rejection_reason,
)
from loadlens.functions.times import (
    MICROS_PER_SECOND,
    bucket_start,
    is_late,
    bucket_inclusive_end,
    seconds_between,
)
from loadlens.operators.derived import (
    READ_METRICS,
    TRAFFIC_METRICS,
    metric_sums,
    with_network_limit,
)
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.series import filter_node_samples
from loadlens.operators.stats import (
    TIME_CHUNK_COLUMNS,
    samples_to_stats,
    datapoint_columns,
    rollup_period,
    spread_stats,
    compute_stats_and_rejects,
)
from loadlens.sources.tables import write_batch
from loadlens.sources.telemetry import Telemetry
from loadlens.sources.unreadable import split_unreadable, union_unreadable
from loadlens.storage import resolve_output_folder
from loadlens.streaming.runner import (
    MOMENT_COLUMN,
    LiveTable,
    PartsReader,
    derive_by_day,
    latest_arrival,
)


def stream_period_stats(
    samples: DataFrame,
    path: str,
    rejects_path: str,
    period_s: int = 60,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
) -> DataFrame:
    """Compute statistics per series, unit and tumbling window for any stream of samples.

    Finalized windows are written to the table at ``path``. Late samples, invalid samples and
    malformed lines are written to ``rejects_path``, each with a ``reason``.
    """
    rejection_reason = coalesce(
        sample_rejection_reason(), when(is_late(lateness_minutes), "late")
    )

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        read_result = split_unreadable(batch_df, "metric_samples")
        stats, rejects = compute_stats_and_rejects(
            read_result.rows, rejection_reason, period_s, others=[latest_arrival()]
        )
        all_rejects = union_unreadable(rejects, read_result.unreadable)
        write_batch(all_rejects, rejects_path, batch_id, partition_by=())
        return stats.withColumn(MOMENT_COLUMN, bucket_inclusive_end("bucket", period_s))

    def merge_partials(stats: DataFrame) -> DataFrame:
        repartitioned = spread_stats(stats.drop("latest_arrival"), period_s, by=["day"])
        return rollup_period(
            repartitioned, period_s, by=["day", MOMENT_COLUMN, *TIME_CHUNK_COLUMNS]
        ).drop(*TIME_CHUNK_COLUMNS)

    table = LiveTable(
        path,
        compute_partials,
        derive_by_day(merge_partials),
        lateness_minutes,
        ranged=True,
    )
    return table.follow(samples, trigger, keeps_unreadable=True)


def stream_minute_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Per-minute statistics of every series. Finished minutes go to ``OUTPUT/minute_stats``.

    Late, invalid and unreadable samples do not count, and are kept in ``OUTPUT/uncounted_samples``.
    """
    samples = Telemetry(spark, data_dir, streaming=True, **source_options).samples
    output_root = resolve_output_folder(spark, output_dir, "stream_minute_stats")
    table_paths = f"{output_root}/minute_stats", f"{output_root}/uncounted_samples"
    stats = stream_period_stats(samples, *table_paths, 60, lateness_minutes, trigger)
    stat_cols = ["sample_count", "average", "total", "maximum", "minimum"]
    return stats.select(*datapoint_columns(), *stat_cols)


def stream_derived_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period_s: int = 300,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Write per-run hit rate, command rate, traffic and capacity alerts to ``OUTPUT/run_rates``."""
    samples = Telemetry(spark, data_dir, streaming=True, **source_options).samples
    run_cols = ["run_id", "limit_gbps"]
    summed_metrics = {**READ_METRICS, **TRAFFIC_METRICS, "commands": COMMANDS}
    ingress = coalesce_zero("bytes_in")
    egress = coalesce_zero("bytes_out")
    rates = {
        "hit_rate_pct": hit_rate_pct("hits", "misses"),
        "ops_per_s": coalesce_zero("commands") / period_s,
        "in_mib_per_s": mib_per_s(ingress, period_s),
        "out_mib_per_s": mib_per_s(egress, period_s),
        "in_gbps": gbps(ingress, period_s),
        "out_gbps": gbps(egress, period_s),
        "over_limit": gbps(greatest(ingress, egress), period_s) > col("limit_gbps"),
    }

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        static_data = Telemetry(spark, data_dir)
        on_time = batch_df.filter(~is_late(lateness_minutes))
        runs = with_network_limit(static_data.runs, static_data.node_limits)
        stats = samples_to_stats(
            get_run_node_samples(on_time, runs, static_data.members, carry=run_cols)
        )
        grouped = stats.groupBy(*run_cols, bucket_start("ts", period_s).alias("bucket"))
        partials = grouped.agg(*metric_sums(summed_metrics), latest_arrival())
        return partials.withColumn(
            MOMENT_COLUMN, bucket_inclusive_end("bucket", period_s)
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        grouped = partials.groupBy("day", MOMENT_COLUMN, *run_cols, "bucket")
        return grouped.agg(
            *(F.sum(name).alias(name) for name in summed_metrics)
        ).withColumns(rates)

    path = f"{resolve_output_folder(spark, output_dir, 'stream_derived_metrics')}/run_rates"
    table = LiveTable(
        path, compute_partials, derive_by_day(merge_partials), lateness_minutes
    )
    return table.follow(samples, trigger).select("run_id", "bucket", *rates)


def stream_node_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_s: int = 150,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Sessionize each cache node's samples and write the sessions to ``OUTPUT/node_sessions``.

    A gap longer than ``gap_s`` ends a session. Samples are pre-aggregated into buckets of that
    length before any shuffle, so a high-volume node sends only a few rows to the task that merges
    them. Sessions are partitioned by the day on which they close.
    """
    samples = Telemetry(spark, data_dir, streaming=True, **source_options).samples
    session_end_us = unix_micros("last_ts") + gap_s * MICROS_PER_SECOND
    session_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("samples").alias("samples"),
    ]

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        on_time = filter_node_samples(batch_df).filter(~is_late(lateness_minutes))
        initial_cols = {"first_ts": col("ts"), "last_ts": col("ts"), "samples": lit(1)}
        grouped = on_time.withColumns(initial_cols).groupBy(
            "node", bucket_start("ts", gap_s).alias("period")
        )
        partials = grouped.agg(*session_aggs, latest_arrival()).drop("period")
        return partials.withColumn(MOMENT_COLUMN, col("first_ts"))

    def merge_partials(partials: DataFrame) -> DataFrame:
        duration_us = (session_end_us - unix_micros("first_ts")).cast("decimal(18,0)")
        session_window = F.session_window(
            "first_ts", make_interval(secs=duration_us / MICROS_PER_SECOND)
        )
        sessions = (
            partials.groupBy("node", session_window)
            .agg(*session_aggs)
            .drop("session_window")
        )
        session_end = timestamp_micros(session_end_us)
        return sessions.withColumns(
            {MOMENT_COLUMN: session_end, "day": to_date(session_end)}
        )

    def compute_sessions(
        read_partials: PartsReader, first_day: date | None
    ) -> DataFrame:
        """Return sessions closing from ``first_day`` on, doubling the lookback until complete."""
        lookback = timedelta(days=1)
        while first_day:
            since = first_day - lookback
            sessions = merge_partials(read_partials(since)).filter(
                col("day") >= first_day
            )
            start_offset_s = seconds_between(lit(since).cast("timestamp"), "first_ts")
            if sessions.filter(start_offset_s <= 2 * gap_s).isEmpty():
                return sessions
            lookback *= 2
        return merge_partials(read_partials(None))

    path = f"{resolve_output_folder(spark, output_dir, 'stream_node_sessions')}/node_sessions"
    table = LiveTable(
        path, compute_partials, compute_sessions, lateness_minutes, chained=True
    )
    return table.follow(samples, trigger).select(
        "node", "first_ts", "last_ts", "samples"
    )
