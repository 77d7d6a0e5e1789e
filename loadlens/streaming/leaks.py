"""Streaming detection of leaked resources that outlive their run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, when

from loadlens.functions.liveness import is_live, state_snapshot
from loadlens.operators.resources import join_states_to_runs
from loadlens.sources.tables import read_table, upsert
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder
from loadlens.streaming.runner import run_stream


def stream_leak_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch_hours: int = 24,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Return one alert per run and resource observed live after the run's verify time.

    Snapshots can arrive in any order and have no lateness limit, so streaming state could never be
    evicted. Instead, each micro-batch is upserted into ``OUTPUT/leak_alerts``, rewriting only the
    affected day partitions.
    """
    states_stream = Telemetry(spark, data_dir, streaming=True, **source_options).states
    path = (
        f"{resolve_output_folder(spark, output_dir, 'stream_leak_watch')}/leak_alerts"
    )

    def get_observations(states: DataFrame) -> DataFrame:
        live = is_live(col("kind"), state_snapshot())
        runs = Telemetry(spark, data_dir).runs
        return join_states_to_runs(states, runs, "verify_time", watch_hours).select(
            to_date("window_start").alias("day"),
            "run_id",
            "kind",
            live.cast("long").alias("live_snapshots"),
            when(live, col("ts")).alias("first_live_at"),
            when(live, col("ts")).alias("last_live_at"),
            struct("ts", "state_id", live.alias("still_open")).alias("newest"),
        )

    def aggregate_observations(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "run_id", "kind").agg(
            F.sum("live_snapshots").alias("live_snapshots"),
            F.min("first_live_at").alias("first_live_at"),
            F.max("last_live_at").alias("last_live_at"),
            F.max("newest").alias("newest"),
        )

    def build_alerts(partials: DataFrame) -> DataFrame:
        leaks = aggregate_observations(partials).filter(col("live_snapshots") > 0)
        return leaks.withColumn("still_open", col("newest.still_open")).drop("newest")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            aggregate_observations(get_observations(batch_df)),
            path,
            batch_id,
            build_alerts,
        )

    run_stream(states_stream, upsert_batch, path, trigger)
    return read_table(spark, path).drop("day")
