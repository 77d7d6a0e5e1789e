"""Pairwise correlations between a run's metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    least,
    stddev_pop,
    struct,
    try_divide,
)

from loadlens.functions.times import SECONDS_PER_DAY, period_index
from loadlens.operators.runs import get_run_node_samples
from loadlens.sources.telemetry import Telemetry

_MIN_RANGE = 1e-6


def metric_correlations(
    spark: SparkSession, data_dir: str, min_minutes: int = 10
) -> DataFrame:
    """Compute each run's pairwise Pearson correlations of cache metrics over their shared minutes.

    Samples are averaged per minute and metric, then paired within each minute and partially
    aggregated before the next shuffle. Partitioning by run and day means each pair's partial sums
    are shuffled once per day regardless of the task count, while a long run still spans many tasks.
    Constant metrics are excluded.
    """
    telemetry = Telemetry(spark, data_dir)
    day = period_index("ts", SECONDS_PER_DAY).alias("day_number")
    metric_pairs = (
        get_run_node_samples(telemetry.samples, telemetry.runs, telemetry.members)
        .groupBy("run_id", day, period_index("ts").alias("minute"), "metric_name")
        .agg(avg("value").alias("mean"))
        .repartition("run_id", "day_number")
        .groupBy("run_id", "day_number", "minute")
        .agg(collect_list(struct("metric_name", "mean")).alias("means"))
        .select("run_id", "means", inline("means").alias("metric_a", "a"))
        .select("run_id", "metric_a", "a", inline("means").alias("metric_b", "b"))
        .filter(col("metric_a") < col("metric_b"))
    )
    # Unlike F.corr, this does not fail on a constant metric.
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        metric_pairs.groupBy("run_id", "metric_a", "metric_b")
        .agg(
            count("*").alias("minutes"),
            F.round(correlation, 6).alias("correlation"),
            least(F.max("a") - F.min("a"), F.max("b") - F.min("b")).alias(
                "least_range"
            ),
        )
        .filter((col("minutes") >= min_minutes) & (col("least_range") > _MIN_RANGE))
        .drop("least_range")
    )
