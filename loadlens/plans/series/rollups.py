"""Single-series statistics, time rollups and cross-series aggregates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, expr, lit

from loadlens.conventions import CACHE_NAMESPACE, CPU_UTILIZATION
from loadlens.functions.times import instant
from loadlens.operators.joins import filter_time_range
from loadlens.operators.quantiles import approx_percentiles
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.series import select_exact_series
from loadlens.operators.stats import (
    MEASURES,
    aggregate_across_series,
    samples_to_stats,
    datapoint_columns,
    compute_period_stats,
    rollup_period,
)
from loadlens.sources.reports import write_report
from loadlens.sources.tables import read_table
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder


def series_statistics(
    spark: SparkSession,
    data_dir: str,
    namespace: str = CACHE_NAMESPACE,
    metric_name: str = CPU_UTILIZATION,
    dimensions: Mapping[str, str] | None = None,
    period_s: int = 300,
    time_range: tuple[str | datetime, str | datetime] | None = None,
) -> DataFrame:
    """Compute per-period statistics of the series with exactly these dimensions, for ad hoc charts.

    Defaults to the account-wide cache CPU series, which has no dimensions, with no time filter.
    """
    samples = Telemetry(spark, data_dir).samples
    if time_range is not None:
        samples = filter_time_range(samples, *map(instant, time_range))
    series = select_exact_series(samples, namespace, metric_name, dimensions or {})
    return compute_period_stats(series, period_s).select("bucket", "unit", *MEASURES)


def stats_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minute_stats: str | None = None,
) -> DataFrame:
    """Write the ``OUTPUT/five_minute_stats`` and ``OUTPUT/hourly_stats`` tiers and return both.

    Reads the raw samples, or the table at ``minute_stats`` maintained by ``minute_stats_upsert`` or
    ``stream_minute_stats``. The hourly tier is rolled up from the five-minute tier.
    """
    output_path = resolve_output_folder(spark, output_dir, "stats_rollup")
    if minute_stats is None:
        stats = samples_to_stats(Telemetry(spark, data_dir).samples)
    else:
        stats = read_table(spark, minute_stats)

    # Count each five-minute period's distinct minutes with a bitmask to avoid a second shuffle.
    minute_bit = expr("shiftleft(1, int(pmod(unix_seconds(bucket), 300) div 60))")
    minute_count = bit_count(bit_or(minute_bit)).alias("minutes")
    five_minute = write_report(
        rollup_period(stats, 300, others=[minute_count]),
        f"{output_path}/five_minute_stats",
    )
    minute_count = F.sum("minutes").cast("int").alias("minutes")
    hourly = write_report(
        rollup_period(five_minute, 3600, others=[minute_count]),
        f"{output_path}/hourly_stats",
    )

    def select_tier_columns(period_s: int, df: DataFrame) -> DataFrame:
        period = lit(period_s).alias("period_s")
        return df.select(period, *datapoint_columns(), "minutes", *MEASURES)

    return select_tier_columns(300, five_minute).union(
        select_tier_columns(3600, hourly)
    )


def fleet_metric_pool(
    spark: SparkSession, data_dir: str, period_s: int = 300
) -> DataFrame:
    """Aggregate each metric across all series of the same dimension level, per period."""
    aggregated = aggregate_across_series(
        samples_to_stats(Telemetry(spark, data_dir).samples), period_s
    )
    key_columns = ["namespace", "metric_name", "dim_level", "bucket"]
    return aggregated.select(*key_columns, "series_count", *MEASURES)


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cache metric's percentiles, min and max per node type, for alert thresholds."""
    telemetry = Telemetry(spark, data_dir)
    samples = get_run_node_samples(
        telemetry.samples, telemetry.runs, telemetry.members, carry=["node_type"]
    )
    return samples.groupBy("node_type", "metric_name").agg(
        count("*").alias("samples"),
        F.min("value").alias("minimum"),
        *approx_percentiles("value", p50=0.5, p95=0.95, p99=0.99),
        F.max("value").alias("maximum"),
    )
