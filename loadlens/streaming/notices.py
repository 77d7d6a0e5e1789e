"""Streaming notifications for the test lifecycle, from start to teardown verification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnotnull,
    lit,
    to_date,
    when,
)

from loadlens.conventions import ALLOWED_LATENESS_MINUTES
from loadlens.functions.times import from_micros, is_late, add_minutes
from loadlens.operators.admission import (
    admit_starts,
    match_events,
    build_run_notifications,
)
from loadlens.sources.tables import append_new_rows
from loadlens.sources.telemetry import Telemetry
from loadlens.sources.unreadable import UNREADABLE
from loadlens.storage import checkpoint, resolve_output_folder
from loadlens.streaming.runner import MOMENT_COLUMN, LiveTable, PartsReader

_START_COLUMNS = ("cluster_id", "event_id", "ts", "duration", "verify_delay")
_ARRIVAL_COLUMNS = ("events_until", "states_until")


def stream_run_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    patience_minutes: int = 10,
    trigger: str | None = None,
    wall_clock: bool = False,
    **source_options: str,
) -> DataFrame:
    """Emit each test's start, completion, and leak or all-clear notifications as they become due.

    A notification is appended to ``OUTPUT/notices`` once both sources, measured across all
    clusters, have advanced ``lateness_minutes`` past its timestamp. An idle source delays
    notifications by at most ``patience_minutes``. Downstream consumers can read the table
    incrementally by ``batch``. If later records invalidate a notification, its day partition is
    rewritten.

    If both sources can go idle, as with a single cluster, set ``wall_clock`` together with a
    ``trigger`` from the first run onward. Processing time then acts as a source that never lags.

    The result also includes pending notifications. Late starts are excluded and written to
    ``OUTPUT/late_starts``. Malformed lines are written to ``OUTPUT/notices_unreadable``.
    """
    if wall_clock and not trigger:
        raise ValueError("wall_clock needs a trigger")
    telemetry = Telemetry(spark, data_dir, streaming=True, **source_options)
    output_root = resolve_output_folder(spark, output_dir, "stream_run_notices")
    state_cols = telemetry.states.drop(UNREADABLE).columns
    stream_df = telemetry.events.unionByName(telemetry.states, True).withColumn(
        "now", from_micros(None)
    )
    if wall_clock:
        rate_stream = spark.readStream.load(
            format="rate", rowsPerSecond=1, numPartitions=1
        )
        stream_df = stream_df.unionByName(
            rate_stream.select(current_timestamp().alias("now")), True
        )

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df = checkpoint(batch_df)
        starts = match_events(
            batch_df, Telemetry(spark, data_dir).start_rules
        ).distinct()
        late_starts = starts.filter(is_late(lateness_minutes)).withColumn(
            "day", to_date("ts")
        )
        append_new_rows(
            late_starts,
            f"{output_root}/late_starts",
            batch_id,
            ["cluster_id", "event_id"],
            "ts",
        )

        on_time = starts.filter(~is_late(lateness_minutes)).select(*_START_COLUMNS)
        snapshots = batch_df.filter(isnotnull("state_id")).select(state_cols)
        snapshot_ts = when(isnotnull("state_id"), col("ts"))
        idle_cutoff = add_minutes("now", -patience_minutes)
        progress_aggs = (
            F.max(coalesce(ts_col, idle_cutoff))
            for ts_col in ("ingested_at", snapshot_ts)
        )
        heartbeat = batch_df.agg(*progress_aggs).toDF(*_ARRIVAL_COLUMNS)
        records = on_time.unionByName(snapshots, True).withColumn(
            MOMENT_COLUMN, col("ts")
        )
        partials = records.unionByName(
            heartbeat.withColumn(MOMENT_COLUMN, greatest(*_ARRIVAL_COLUMNS)), True
        )
        return partials.dropna(subset=MOMENT_COLUMN)

    def compute_notifications(
        read_partials: PartsReader, first_day: date | None
    ) -> DataFrame:
        history = read_partials(None)
        last_deadline = add_minutes("ts", greatest("duration", "verify_delay", lit(0)))
        is_active = isnotnull("event_id") & (to_date(last_deadline) >= first_day)
        active_clusters = history.filter(is_active).select("cluster_id").distinct()
        active_history = checkpoint(
            history.join(active_clusters, "cluster_id", "left_semi")
        )
        starts = active_history.filter(isnotnull("event_id")).select(*_START_COLUMNS)
        states = active_history.filter(isnotnull("state_id")).select(state_cols)
        event_time = greatest("ts", "due_at")
        notifications = build_run_notifications(admit_starts(starts, states), states)
        return notifications.withColumns(
            {MOMENT_COLUMN: event_time, "day": to_date(event_time)}
        ).drop("ts")

    table = LiveTable(
        f"{output_root}/notices",
        compute_partials,
        compute_notifications,
        lateness_minutes,
        chained=True,
        arrivals=_ARRIVAL_COLUMNS,
        patience_minutes=patience_minutes,
    )
    return table.follow(stream_df, trigger).select(
        "cluster_id", "event_id", "notice", "due_at"
    )
