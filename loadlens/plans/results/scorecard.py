"""Summary metrics and bottleneck analysis for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from loadlens.conventions import (
    CACHE_NAMESPACE,
    COMMANDS,
    CPU_UTILIZATION,
    SERVICE_NAMESPACE,
)
from loadlens.functions.times import bucket_start
from loadlens.operators.runs import get_run_level_samples, get_run_node_samples
from loadlens.operators.series import filter_metric_names
from loadlens.operators.summaries import summarise_runs
from loadlens.sources.telemetry import Telemetry


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run: operations, peak rate, hit rate, CPU, memory, evictions and egress.

    A measure is null if the run has no samples for it.
    """
    telemetry = Telemetry(spark, data_dir)
    summaries = summarise_runs(
        get_run_node_samples(telemetry.samples, telemetry.runs, telemetry.members)
    )
    scorecard = telemetry.runs.select("run_id").join(
        summaries.drop("throughput"), "run_id", "left"
    )
    return scorecard.fillna({"nodes": 0})


def node_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure command skew across active nodes, for runs with at least two of them."""
    telemetry = Telemetry(spark, data_dir)
    max_commands = F.max("work")
    return (
        get_run_node_samples(
            telemetry.samples, telemetry.runs, telemetry.members, COMMANDS
        )
        .groupBy("run_id", "node")
        .agg(F.sum("value").alias("work"))
        .filter(col("work") > 0)
        .groupBy("run_id")
        .agg(
            count("*").alias("working_nodes"),
            min_by("node", struct(-col("work"), "node")).alias("busiest_node"),
            (max_commands / F.sum("work")).alias("busiest_share"),
            greatest(max_commands / avg("work"), lit(1.0)).alias("max_over_mean"),
            (max_commands / F.min("work")).alias("max_over_min"),
        )
        .filter(col("working_nodes") >= 2)
    )


def loadgen_bottleneck(
    spark: SparkSession, data_dir: str, busy_pct: float = 90.0
) -> DataFrame:
    """Determine whether each run was CPU-bound on the cache or on its load generator.

    A minute is cache-bound if the busiest node reaches ``busy_pct``; otherwise it is loadgen-bound
    if the load service does. ``verdict`` is the bottleneck for at least half of the minutes.
    """
    telemetry = Telemetry(spark, data_dir)
    namespace = col("namespace")
    level = col("series_level")
    is_cache_node = (namespace == CACHE_NAMESPACE) & (level == "node")
    is_load_service = (namespace == SERVICE_NAMESPACE) & (level == "service")
    cache_busy = col("cache_cpu") >= busy_pct
    loadgen_busy = col("loadgen_cpu") >= busy_pct

    cpu_samples = filter_metric_names(telemetry.samples, [CPU_UTILIZATION])
    minute_counts = (
        get_run_level_samples(
            cpu_samples, telemetry.runs, telemetry.members, ["node", "service"]
        )
        .groupBy(
            "run_id", namespace, level, "owner", bucket_start("ts").alias("bucket")
        )
        .agg(avg("value").alias("cpu"))
        .groupBy("run_id", "bucket")
        .agg(
            F.max(when(is_cache_node, col("cpu"))).alias("cache_cpu"),
            F.max(when(is_load_service, col("cpu"))).alias("loadgen_cpu"),
        )
        .dropna()
        .groupBy("run_id")
        .agg(
            count("*").alias("minutes"),
            count_if(cache_busy).alias("cache_bound_minutes"),
            count_if(~cache_busy & loadgen_busy).alias("loadgen_bound_minutes"),
        )
    )
    verdict = (
        when(col("minutes") == 0, "no_data")
        .when(2 * col("cache_bound_minutes") >= col("minutes"), "cache")
        .when(2 * col("loadgen_bound_minutes") >= col("minutes"), "loadgen")
        .otherwise("neither")
    )
    all_runs = (
        telemetry.runs.select("run_id").join(minute_counts, "run_id", "left").fillna(0)
    )
    return all_runs.withColumn("verdict", verdict)
