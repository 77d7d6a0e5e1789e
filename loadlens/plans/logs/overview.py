"""Pattern summaries and samples for exploring large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit, xxhash64

from loadlens.functions.messages import first_line, mask_numbers
from loadlens.operators.artefacts import join_logs_to_runs
from loadlens.operators.ordered import top_n_per_group
from loadlens.sources.telemetry import Telemetry


def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log messages by pattern: the first line with numbers and ids masked."""
    telemetry = Telemetry(spark, data_dir)
    return (
        join_logs_to_runs(telemetry.logs, telemetry.runs)
        .withColumn("pattern", mask_numbers(first_line(col("message"))))
        .groupBy("artefact", "pattern")
        .agg(
            count_distinct("event_id").alias("event_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def log_preview_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of the events in each run's log files, with sampling weights.

    The events with the lowest hashes are selected, so the sample is independent of row order and
    duplicate deliveries.
    """
    telemetry = Telemetry(spark, data_dir)
    file_keys = ["run_id", "artefact"]
    event_cols = [*file_keys, "event_id", "ts", "message"]
    events = (
        join_logs_to_runs(telemetry.logs, telemetry.runs).select(event_cols).distinct()
    )
    event_hash = xxhash64(lit(seed), *file_keys, "event_id")
    population_sizes = events.groupBy(file_keys).agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(size))
    sampled = top_n_per_group(events, file_keys, [event_hash, "event_id"], size).join(
        population_sizes, file_keys
    )
    return sampled.select(*event_cols, "population", weight.alias("weight"))
