"""Analysis of slow commands and engine warnings in the cache logs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, struct, translate, when

from loadlens.conventions import CPU_UTILIZATION, MEMORY_USAGE
from loadlens.functions.times import bucket_start, add_minutes
from loadlens.operators.artefacts import join_logs_to_runs
from loadlens.operators.joins import join_windows
from loadlens.operators.logs import engine_warnings, slow_entries
from loadlens.operators.ordered import as_of_join, top_n_per_group
from loadlens.operators.quantiles import compute_nearest_rank_percentiles
from loadlens.operators.series import filter_node_samples
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint

_ENTRY_COLUMNS = ("event_id", "ts", "node", "command", "cache_key", "duration_us")


def slow_command_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's slow log by node and case-insensitive command name."""
    normalised_command = translate("command", ascii_lowercase, ascii_uppercase)
    entries = checkpoint(
        _get_run_entries(Telemetry(spark, data_dir)).withColumn(
            "command", normalised_command
        )
    )
    group_keys = ["run_id", "node", "command"]
    totals = entries.groupBy(group_keys).agg(
        F.count("*").alias("entries"),
        F.sum("duration_us").alias("total_us"),
        F.max("duration_us").alias("max_us"),
        count_distinct("cache_key").alias("distinct_keys"),
    )
    percentiles = compute_nearest_rank_percentiles(
        entries, group_keys, "duration_us", p95_us=0.95
    )
    summary = totals.join(percentiles, group_keys)
    return summary.select(
        *group_keys, "entries", "total_us", "max_us", "p95_us", "distinct_keys"
    )


def slowest_commands(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` slowest commands per run, breaking ties by earliest timestamp."""
    order_cols = [desc("duration_us"), "ts", "event_id"]
    slowest = top_n_per_group(
        _get_run_entries(Telemetry(spark, data_dir)), ["run_id"], order_cols, count
    )
    return slowest.select("run_id", "place", *_ENTRY_COLUMNS)


def slow_key_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the cache keys that account for at least ``min_share`` of slow commands with a key.

    Deduplicating deliveries already requires a shuffle, so exact counts cost little more than
    an approximate sketch would.
    """
    key_counts = checkpoint(
        slow_entries(Telemetry(spark, data_dir).logs)
        .select("event_id", "cache_key")
        .dropna()
        .distinct()
        .groupBy("cache_key")
        .agg(F.count("*").alias("est_entries"))
    )
    key_counts = key_counts.withColumn(
        "total_entries", key_counts.agg(F.sum("est_entries")).scalar()
    )
    return key_counts.filter(col("est_entries") / col("total_entries") >= min_share)


def warning_context(
    spark: SparkSession, data_dir: str, lookback_minutes: int = 5
) -> DataFrame:
    """Enrich each engine warning with its node's latest CPU and memory usage as of the warning."""
    telemetry = Telemetry(spark, data_dir)
    warnings = engine_warnings(telemetry.logs).select(
        "event_id", "ts", "node", "warning"
    )
    warnings = checkpoint(warnings.distinct())

    # Prefilter to the lookback windows so that the as-of join only sorts samples near a warning.
    lookback_windows = warnings.select(
        "node",
        add_minutes(bucket_start("ts"), -lookback_minutes).alias("window_start"),
        add_minutes(bucket_start("ts"), 1).alias("window_end"),
    ).distinct()
    samples = join_windows(
        filter_node_samples(telemetry.samples, [CPU_UTILIZATION, MEMORY_USAGE]),
        lookback_windows,
        ["node"],
        "left_semi",
    )
    samples = samples.select("node", "ts", "metric_name", "value").distinct()

    def get_reading(metric: str) -> Column:
        return when(col("metric_name") == metric, struct("ts", "value"))

    def get_value_if_recent(name: str) -> Column:
        is_recent = col(name).ts >= add_minutes("ts", -lookback_minutes)
        return when(is_recent, col(name).value).alias(name)

    reading_cols = {
        "cpu_pct": get_reading(CPU_UTILIZATION),
        "memory_pct": get_reading(MEMORY_USAGE),
    }
    enriched = as_of_join(warnings, samples, ["node"], "ts", **reading_cols)
    return enriched.select(*warnings.columns, *map(get_value_if_recent, reading_cols))


def _get_run_entries(telemetry: Telemetry) -> DataFrame:
    entries = slow_entries(
        join_logs_to_runs(telemetry.logs, telemetry.runs, ["elasticache"])
    )
    return entries.select("run_id", *_ENTRY_COLUMNS).distinct()
