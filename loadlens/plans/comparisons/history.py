"""Comparisons of a run with previous runs, its node type's baseline and its nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from loadlens.conventions import COMMANDS, CPU_UTILIZATION, WORKLOAD_COLUMNS
from loadlens.functions.metrics import value_for_metrics
from loadlens.functions.times import bucket_start, minutes_between
from loadlens.operators.neighbours import find_nearest_neighbours
from loadlens.operators.ordered import with_predecessors
from loadlens.operators.quantiles import compute_interpolated_percentiles
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.summaries import PROFILE_SIZE
from loadlens.plans.shared import get_measured_runs, get_profiled_runs
from loadlens.sources.telemetry import Telemetry

# Runs that share this key are repeats of the same test. Their engine versions may differ.
BASELINE_KEY = ("team", "engine", "node_type", *WORKLOAD_COLUMNS)


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's throughput with the median of the previous five runs of the same test."""
    comparison = compare_with_baseline(get_measured_runs(Telemetry(spark, data_dir)))
    baseline_runs = size("baseline_ids").alias("baseline_runs")
    return comparison.select(
        "run_id", "throughput", baseline_runs, "baseline", "ratio", "regressed"
    )


def compare_with_baseline(
    runs: DataFrame, lookback_runs: int = 5, min_ratio: float = 0.9
) -> DataFrame:
    """Return ``run_id, throughput, baseline_ids, baseline, ratio, regressed`` for measured runs."""
    runs_with_history = with_predecessors(
        runs.select(
            struct(*BASELINE_KEY).alias("test"), "export_time", "run_id", "throughput"
        ),
        by=["test"],
        order=["export_time", "run_id"],
        value=struct("run_id", "throughput"),
        count=lookback_runs,
    )
    sorted_throughputs = sort_array("predecessors.throughput")
    count = size("predecessors")
    median_low, median_high = (
        get(sorted_throughputs, shiftright(index, 1)) for index in (count - 1, count)
    )
    ratio = col("throughput") / col("baseline")
    return runs_with_history.withColumn(
        "baseline", (median_low + median_high) / 2
    ).select(
        "run_id",
        "throughput",
        col("predecessors.run_id").alias("baseline_ids"),
        "baseline",
        ratio.alias("ratio"),
        coalesce(ratio < min_ratio, lit(False)).alias("regressed"),
    )


def elapsed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p10, p50 and p90 CPU utilization per node type and minute since the load started."""
    telemetry = Telemetry(spark, data_dir)
    run_columns = ["run_id", "node_type"]
    load_start = F.min(when(col("commands") > 0, col("bucket"))).over(
        Window.partitionBy(run_columns)
    )
    minute_stats = (
        get_run_node_samples(
            telemetry.samples,
            telemetry.runs,
            telemetry.members,
            [CPU_UTILIZATION, *COMMANDS],
            carry=run_columns,
        )
        .groupBy(*run_columns, bucket_start("ts").alias("bucket"))
        .agg(
            F.sum(value_for_metrics(*COMMANDS)).alias("commands"),
            avg(value_for_metrics(CPU_UTILIZATION)).alias("cpu"),
        )
        .withColumn("elapsed_min", minutes_between(load_start, "bucket"))
        .filter(col("elapsed_min") >= 0)
    )
    cpu_percentiles = compute_interpolated_percentiles(
        minute_stats,
        ["node_type", "elapsed_min"],
        "cpu",
        cpu_p10=0.1,
        cpu_p50=0.5,
        cpu_p90=0.9,
    )
    return cpu_percentiles.withColumnRenamed("n", "run_count")


def similar_runs(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each run's nearest neighbours by profile vector among the runs of other clusters."""
    points = get_profiled_runs(Telemetry(spark, data_dir)).toDF(
        "id", "family", "vector"
    )
    neighbours = find_nearest_neighbours(points, PROFILE_SIZE, count)
    return neighbours.withColumnsRenamed({"id": "run_id", "other_id": "other_run_id"})
