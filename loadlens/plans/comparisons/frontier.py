"""Pareto frontier of throughput and latency among runs with the same cache configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from loadlens.operators.artefacts import join_logs_to_runs
from loadlens.operators.logs import progress_lines
from loadlens.operators.ordered import OrderedSlices
from loadlens.operators.quantiles import compute_interpolated_percentiles
from loadlens.sources.telemetry import Telemetry

PEER_GROUP_COLUMNS = ("node_type", "engine", "shards", "data_size")


def latency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's median rate and latency under load, and the best rate within that latency.

    Runs are compared within groups of ``PEER_GROUP_COLUMNS``. A run is ``on_frontier`` unless a
    peer dominates it, i.e. is at least as good on both measures and better on one. A running
    maximum ordered by latency determines this without a self-join.
    """
    telemetry = Telemetry(spark, data_dir)
    active_progress = progress_lines(telemetry.logs).filter(col("rate") > 0)
    measures = ["rate", "latency_us"]
    measurements = (
        join_logs_to_runs(active_progress, telemetry.runs, ["loadgen"])
        .select("run_id", "event_id", *measures)
        .distinct()
        .unpivot("run_id", measures, "measure", "value")
    )
    runs = (
        compute_interpolated_percentiles(
            measurements, ["run_id", "measure"], "value", median=0.5
        )
        .groupBy("run_id")
        .pivot("measure", measures)
        .max("median")
        .join(
            telemetry.runs.select("run_id", "task_count", *PEER_GROUP_COLUMNS), "run_id"
        )
        .withColumn("ops", col("task_count") * col("rate"))
    )
    # Break ties on rate in favour of the lower latency.
    rank_key = struct("ops", (-col("latency_us")).alias("speed"))
    by_latency = OrderedSlices.by_range(
        runs, PEER_GROUP_COLUMNS, ["latency_us", desc("ops"), "run_id"]
    )
    return by_latency.running(best=(F.max, rank_key)).rows.select(
        "run_id",
        *PEER_GROUP_COLUMNS,
        "ops",
        "latency_us",
        col("best.ops").alias("best_ops"),
        (col("best") == rank_key).alias("on_frontier"),
    )
