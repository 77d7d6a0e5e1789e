"""Cache trends under load: warm-up time and memory growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    when,
)

from loadlens.conventions import CACHE_HITS, MEMORY_USAGE, CACHE_MISSES
from loadlens.functions.metrics import value_for_metrics
from loadlens.functions.times import bucket_start, minutes_between, seconds_between
from loadlens.operators.runs import get_run_node_samples
from loadlens.sources.telemetry import Telemetry

_MIN_READ_MINUTES = 4
_MIN_GROWTH_PCT_PER_MINUTE = 0.001


def cache_warmup(
    spark: SparkSession, data_dir: str, warm_fraction: float = 0.95
) -> DataFrame:
    """Compute how long each run took to reach ``warm_fraction`` of its second-half hit rate."""
    telemetry = Telemetry(spark, data_dir)
    run_window = Window.partitionBy("run_id")
    hits = col("hits")
    reads = col("hits") + col("misses")

    def sum_second_half(column: Column) -> Column:
        return F.sum(when(2 * col("from_end") <= col("read_minutes"), column)).over(
            run_window
        )

    is_warm = 100 * hits / reads >= warm_fraction * col("settled_pct")
    warm_at = F.min(when(is_warm, col("bucket")))
    return (
        get_run_node_samples(
            telemetry.samples,
            telemetry.runs,
            telemetry.members,
            [CACHE_HITS, CACHE_MISSES],
        )
        .groupBy("run_id", bucket_start("ts").alias("bucket"))
        .agg(
            F.sum(value_for_metrics(CACHE_HITS)).alias("hits"),
            F.sum(value_for_metrics(CACHE_MISSES)).alias("misses"),
        )
        .filter(reads > 0)
        .withColumn("from_end", row_number().over(run_window.orderBy(desc("bucket"))))
        .withColumn("read_minutes", count("*").over(run_window))
        .filter(col("read_minutes") >= _MIN_READ_MINUTES)
        .withColumn("settled_pct", 100 * sum_second_half(hits) / sum_second_half(reads))
        .groupBy("run_id")
        .agg(
            F.max("read_minutes").alias("read_minutes"),
            F.max("settled_pct").alias("settled_pct"),
            warm_at.alias("warm_at"),
            minutes_between(F.min("bucket"), warm_at).alias("warmup_minutes"),
        )
    )


def memory_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the minutes from export until each node's memory is full, by linear regression.

    Samples from an already full cache carry no information about growth and are excluded.
    """
    telemetry = Telemetry(spark, data_dir)
    minutes_after_export = seconds_between("window_end", "ts") / 60
    slope = col("pct_per_minute")
    intercept = col("pct_at_export")
    minutes_to_full = greatest(lit(0.0), (100 - intercept) / slope)
    return (
        get_run_node_samples(
            telemetry.samples, telemetry.runs, telemetry.members, [MEMORY_USAGE]
        )
        .filter(col("value") < 100)
        .groupBy("run_id", "node")
        .agg(
            count("*").alias("samples"),
            regr_slope("value", minutes_after_export).alias("pct_per_minute"),
            regr_intercept("value", minutes_after_export).alias("pct_at_export"),
            ((count_distinct("ts") >= 3) & (F.min("value") < F.max("value"))).alias(
                "fits"
            ),
        )
        .filter("fits")
        .drop("fits")
        .withColumn(
            "minutes_to_full", when(slope > _MIN_GROWTH_PCT_PER_MINUTE, minutes_to_full)
        )
    )
