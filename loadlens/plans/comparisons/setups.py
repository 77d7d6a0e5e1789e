"""Throughput comparisons across hardware and engines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, struct

from loadlens.conventions import SETUP_COLUMNS, WORKLOAD_COLUMNS
from loadlens.operators.columns import expand_grouping_sets
from loadlens.operators.effects import estimate_setup_effects
from loadlens.operators.quantiles import compute_interpolated_percentiles
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.summaries import summarise_runs
from loadlens.plans.shared import get_measured_runs
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint


def config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-node throughput by engine and node type, with subtotals.

    All runs are weighted equally.
    """
    telemetry = Telemetry(spark, data_dir)
    per_node_throughput = checkpoint(
        summarise_runs(
            get_run_node_samples(telemetry.samples, telemetry.runs, telemetry.members)
        )
        .dropna(subset=["throughput"])
        .join(telemetry.runs, "run_id")
        .select("engine", "node_type", (col("throughput") / col("nodes")).alias("ops"))
    )
    engine = col("engine")
    node_type = col("node_type")
    placeholder = lit("")
    expanded_runs = expand_grouping_sets(
        per_node_throughput,
        ["engine", "node_type"],
        engine_node_type=[engine, node_type],
        engine=[engine, placeholder],
        node_type=[placeholder, node_type],
        all=[placeholder, placeholder],
    )
    group_columns = ["grouped_by", "engine", "node_type"]
    group_stats = expanded_runs.groupBy(group_columns).agg(
        count("*").alias("run_count"),
        avg("ops").alias("mean_ops"),
        F.max("ops").alias("max_ops"),
    )
    comparison = group_stats.join(
        compute_interpolated_percentiles(
            expanded_runs, group_columns, "ops", median_ops=0.5
        ),
        group_columns,
    )
    return comparison.select(
        *group_columns, "run_count", "mean_ops", "median_ops", "max_ops"
    )


def engine_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Valkey's speed-up over Redis per version pair, on matching hardware and workloads."""
    join_keys = ["node_type", *WORKLOAD_COLUMNS]
    avg_throughput = checkpoint(
        get_measured_runs(Telemetry(spark, data_dir))
        .groupBy(*join_keys, "engine", "engine_version")
        .agg(avg("throughput").alias("ops"))
    )

    def get_engine_throughput(engine: str) -> DataFrame:
        column_mapping = {"engine_version": f"{engine}_version", "ops": f"{engine}_ops"}
        return avg_throughput.filter(col("engine") == engine).withColumnsRenamed(
            column_mapping
        )

    ratio = col("valkey_ops") / col("redis_ops")
    return (
        get_engine_throughput("redis")
        .join(get_engine_throughput("valkey"), join_keys)
        .groupBy("node_type", "redis_version", "valkey_version")
        .agg(
            count("*").alias("workloads"),
            exp(avg(log(ratio))).alias("speedup"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def setup_speed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a speed factor per node type, engine and version, controlling for workload."""
    observations = get_measured_runs(Telemetry(spark, data_dir)).select(
        struct(*WORKLOAD_COLUMNS).alias("workload"),
        struct(*SETUP_COLUMNS).alias("setup"),
        log("throughput").alias("y"),
    )
    return estimate_setup_effects(observations).select(
        "setup.*", "run_count", "workloads", exp("effect").alias("speed_factor")
    )
