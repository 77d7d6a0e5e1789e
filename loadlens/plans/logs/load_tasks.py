"""Throughput, latency and resource utilisation as logged by the load tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from loadlens.conventions import GET_COMMANDS, SET_COMMANDS
from loadlens.functions.times import bucket_start
from loadlens.operators.artefacts import join_logs_to_runs
from loadlens.operators.columns import expand_grouping_sets
from loadlens.operators.derived import compute_ops_per_second
from loadlens.operators.logs import progress_lines, task_records
from loadlens.operators.quantiles import approx_percentiles
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.stats import samples_to_stats
from loadlens.sources.telemetry import Telemetry


def client_server_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare client-side rate and latency with server-side throughput, per run and minute."""
    telemetry = Telemetry(spark, data_dir)
    rate = col("rate").cast("double")
    client_stats = (
        _parse_run_progress(telemetry)
        .select("run_id", "event_id", "ts", "log_stream", "rate", "latency_us")
        .distinct()
        .groupBy("run_id", bucket_start("ts").alias("bucket"), "log_stream")
        .agg(
            avg(rate).alias("task_ops"),
            F.sum(rate).alias("weight"),
            F.sum(rate * col("latency_us")).alias("weighted_latency"),
        )
        .groupBy("run_id", "bucket")
        .agg(
            count("*").alias("tasks"),
            F.sum("task_ops").alias("client_ops"),
            try_divide(F.sum("weighted_latency"), F.sum("weight")).alias("latency_us"),
        )
    )
    command_stats = samples_to_stats(
        get_run_node_samples(
            telemetry.samples,
            telemetry.runs,
            telemetry.members,
            [GET_COMMANDS, SET_COMMANDS],
        )
    )
    server_stats = compute_ops_per_second(
        command_stats, 60, ["run_id"], ops_per_s=[GET_COMMANDS, SET_COMMANDS]
    )
    return (
        client_stats.join(server_stats, ["run_id", "bucket"], "full")
        .withColumnRenamed("ops_per_s", "server_ops")
        .fillna({"tasks": 0})
        .withColumn("ratio", try_divide("client_ops", "server_ops"))
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles under load: per run, per node type and overall."""
    telemetry = Telemetry(spark, data_dir)
    readings = (
        _parse_run_progress(telemetry)
        .filter(col("rate") > 0)
        .select("run_id", "node_type", "event_id", "latency_us")
        .distinct()
    )
    expanded = expand_grouping_sets(
        readings,
        ["group_value"],
        run=[col("run_id").cast("string")],
        node_type=[col("node_type")],
        all=[lit("")],
    )
    return expanded.groupBy("grouped_by", "group_value").agg(
        count("*").alias("readings"),
        *approx_percentiles("latency_us", p50_us=0.5, p95_us=0.95, p99_us=0.99),
        F.max("latency_us").alias("max_us"),
    )


def task_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each load task's utilisation of its reserved CPU and memory, for task sizing."""
    telemetry = Telemetry(spark, data_dir)
    return (
        task_records(
            join_logs_to_runs(telemetry.logs, telemetry.runs, ["container_insights"])
        )
        .select("run_id", "event_id", "ts", "task_id", "cpu_pct", "memory_pct")
        .distinct()
        .groupBy("run_id", "task_id")
        .agg(
            count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg("cpu_pct").alias("avg_cpu_pct"),
            F.max("cpu_pct").alias("max_cpu_pct"),
            F.max("memory_pct").alias("max_memory_pct"),
        )
    )


def _parse_run_progress(telemetry: Telemetry) -> DataFrame:
    loadgen_logs = join_logs_to_runs(
        telemetry.logs, telemetry.runs, ["loadgen"], carry=["run_id", "node_type"]
    )
    return progress_lines(loadgen_logs)
