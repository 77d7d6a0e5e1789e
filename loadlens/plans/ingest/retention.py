"""Log retention."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    to_date,
    when,
    xxhash64,
)

from loadlens.functions.times import instant
from loadlens.operators.logs import is_retained, with_retention
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint, resolve_output_folder, qualify_path

# Fraction of shuffle partitions used for each day's retained events; this limits files per day.
_TASK_FRACTION_PER_DAY = 1 / 3


def log_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | datetime = "2024-04-12",
) -> DataFrame:
    """Copy unexpired events to ``OUTPUT/log_events.parquet``, leaving the source unchanged.

    Returns the counts of retained events, expired events and expired bytes per log group.
    """
    output = resolve_output_folder(spark, output_dir, "log_retention")
    data = Telemetry(spark, data_dir, output)
    if qualify_path(spark, output) == qualify_path(spark, data.folder):
        raise ValueError(
            "The kept events would replace their source; choose another output folder"
        )
    events = checkpoint(
        deduplicate_events(with_retention(data.logs, data.runs), instant(as_of))
    )
    is_unexpired = col("kept_event").isNotNull()
    write_report(
        events.filter(is_unexpired).select("kept_event.*"),
        f"{output}/log_events.parquet",
        ["day"],
    )
    return events.groupBy("log_group", "retention_days").agg(
        count_if(is_unexpired).alias("kept_events"),
        count_if(~is_unexpired).alias("expired_events"),
        F.sum(when(is_unexpired, 0).otherwise(col("bytes"))).alias("expired_bytes"),
    )


def deduplicate_events(logs: DataFrame, as_of: Column) -> DataFrame:
    """Deduplicate the output of ``with_retention``, dropping the payload of expired events.

    Retained events keep their full record in ``kept_event``; expired ones keep their size in bytes.
    The deduplication shuffle also partitions retained events by day, ready to be written.
    """
    num_partitions = int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_unexpired = is_retained(as_of, col("retention_days"))
    salt = pmod(
        F.hash("event_id"), lit(math.ceil(num_partitions * _TASK_FRACTION_PER_DAY))
    )
    projected = logs.withColumn("day", to_date("ts")).select(
        "event_id",
        "log_group",
        "retention_days",
        octet_length("message").alias("bytes"),
        when(is_unexpired, struct("*").dropFields("retention_days")).alias(
            "kept_event"
        ),
        when(is_unexpired, xxhash64("day", salt))
        .otherwise(col("event_id"))
        .alias("place"),
    )
    return projected.repartition("place").distinct()
