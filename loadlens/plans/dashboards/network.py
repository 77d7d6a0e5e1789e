"""Compare cache network traffic with node capacity and with the load tasks' counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from loadlens.conventions import BYTES_IN, BYTES_OUT, CACHE_NAMESPACE, TASK_NAMESPACE
from loadlens.functions.metrics import mib_per_s
from loadlens.functions.times import period_index, add_minutes
from loadlens.operators.derived import (
    LIMIT_COLUMNS,
    NETWORK_METRICS,
    align_series,
    flag_saturation,
    with_network_limit,
)
from loadlens.operators.runs import get_run_level_samples, get_run_node_samples
from loadlens.operators.stats import samples_to_stats
from loadlens.sources.telemetry import Telemetry

_LINK_KEY = ("run_id", "node", "direction")
_TASK_TRAFFIC_METRICS = {
    "tasks_sent": "NetworkTxBytes",
    "tasks_received": "NetworkRxBytes",
}
_CACHE_TRAFFIC_METRICS = {"cache_received": BYTES_IN, "cache_sent": BYTES_OUT}


def network_saturation(
    spark: SparkSession, data_dir: str, period_s: int = 300
) -> DataFrame:
    """Compute each node's ingress and egress per period, flagging rates above capacity."""
    return _compute_link_rates(Telemetry(spark, data_dir), period_s).select(
        *_LINK_KEY, "bucket", "mib_per_s", "gbps", "limit_known", "over_mb", "over_gbps"
    )


def saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive minutes in which a node's link exceeded its Gbps limit."""
    # Gaps and islands: minute index minus row number is constant across consecutive minutes.
    row_number = F.row_number().over(Window.partitionBy(*_LINK_KEY).orderBy("bucket"))
    return (
        _compute_link_rates(Telemetry(spark, data_dir), 60)
        .filter("over_gbps")
        .withColumn("episode", period_index("bucket") - row_number)
        .groupBy(*_LINK_KEY, "episode")
        .agg(
            F.min("bucket").alias("started_at"),
            add_minutes(F.max("bucket"), 1).alias("ended_at"),
            count("*").cast("int").alias("minutes"),
            F.max("gbps").alias("peak_gbps"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("episode")
    )


def traffic_reconciliation(
    spark: SparkSession, data_dir: str, period_s: int = 300
) -> DataFrame:
    """Compute task and cache throughput per run and period, with cache-to-task ratios by direction.

    A ratio well above 1 means that something other than the test was using the cache.
    """
    data = Telemetry(spark, data_dir)
    traffic_sources = [
        (TASK_NAMESPACE, "cluster", _TASK_TRAFFIC_METRICS),
        (CACHE_NAMESPACE, "node", _CACHE_TRAFFIC_METRICS),
    ]
    is_task_traffic, is_cache_traffic = (
        (col("namespace") == namespace)
        & (col("series_level") == level)
        & col("metric_name").isin(*counters.values())
        for namespace, level, counters in traffic_sources
    )
    samples = get_run_level_samples(
        data.samples, data.runs, data.members, ["cluster", "node"]
    )
    inputs = {
        name: [metric]
        for name, metric in (_TASK_TRAFFIC_METRICS | _CACHE_TRAFFIC_METRICS).items()
    }
    totals = align_series(
        samples_to_stats(samples.filter(is_task_traffic | is_cache_traffic)),
        inputs,
        period_s,
        ["run_id"],
    )
    return totals.select(
        "run_id",
        "bucket",
        *(mib_per_s(col(name), period_s).alias(f"{name}_mib_per_s") for name in inputs),
        try_divide("cache_received", "tasks_sent").alias("request_ratio"),
        try_divide("cache_sent", "tasks_received").alias("reply_ratio"),
    )


def _compute_link_rates(data: Telemetry, period_s: int) -> DataFrame:
    runs = with_network_limit(data.runs, data.node_limits)
    samples = get_run_node_samples(
        data.samples,
        runs,
        data.members,
        NETWORK_METRICS,
        carry=["run_id", *LIMIT_COLUMNS],
    )
    return flag_saturation(samples_to_stats(samples), period_s, by=["run_id", "node"])
