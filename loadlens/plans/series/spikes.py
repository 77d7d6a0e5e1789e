"""Spike detection for cache node metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    get,
    sequence,
    shiftright,
    size,
    sort_array,
)

from loadlens.functions.times import MINUTES_PER_DAY, bucket_start, period_index
from loadlens.operators.columns import compute_once
from loadlens.operators.series import filter_node_samples
from loadlens.sources.telemetry import Telemetry


def metric_spikes(
    spark: SparkSession,
    data_dir: str,
    history_minutes: int = 10,
    min_history: int = 5,
    threshold: float = 10.0,
) -> DataFrame:
    """Find minutes whose peak is more than ``threshold`` MADs from the trailing median.

    ``spread`` is the median absolute deviation (MAD), which is robust to earlier spikes. Series are
    partitioned by day; the minutes before midnight are replicated into the next day as history.
    """
    minute = col("minute")
    source_day = floor(minute / MINUTES_PER_DAY)
    last_day = floor((minute + history_minutes) / MINUTES_PER_DAY)
    history_window = (
        Window.partitionBy("node", "metric_name", "day")
        .orderBy(minute)
        .rangeBetween(-history_minutes, -1)
    )
    minute_peaks = (
        filter_node_samples(Telemetry(spark, data_dir).samples)
        .groupBy("node", "metric_name", bucket_start("ts").alias("bucket"))
        .agg(F.max("value").alias("value"))
        .withColumn("minute", period_index("bucket"))
        .withColumn("day", explode(sequence(source_day, last_day)))
        .withColumn("history", collect_list("value").over(history_window))
        .filter((col("day") == source_day) & (size("history") >= min_history))
    )

    def lower_median(values: Column) -> Column:
        # Sort descending so that the nulls padding a short history come last.
        return get(sort_array(values, asc=False), shiftright(size("history"), 1))

    baseline = col("baseline")
    spread = col("spread")
    deviations = array(
        *(F.abs(get("history", i) - baseline) for i in range(history_minutes))
    )
    minute_peaks = compute_once(minute_peaks, "baseline", lower_median(col("history")))
    minute_peaks = compute_once(minute_peaks, "spread", lower_median(deviations))
    spikes = minute_peaks.filter(
        (spread > 0) & (F.abs(col("value") - baseline) > threshold * spread)
    )
    return spikes.select("node", "metric_name", "bucket", "value", "baseline", "spread")
