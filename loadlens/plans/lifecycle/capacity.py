"""Concurrent resource usage across load tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
)

from loadlens.functions.times import MINUTES_PER_DAY, inclusive_end, add_minutes
from loadlens.operators.ordered import OrderedSlices
from loadlens.operators.runs import with_export_window
from loadlens.sources.telemetry import Telemetry


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent runs and cache nodes per node type, for quota planning.

    Each run emits a positive delta at its start and a negative delta at its end. A running sum of
    these deltas gives the concurrency at each instant without a self-join.
    """
    group_keys = ["node_type", "day"]
    days = sequence(to_date("window_start"), to_date(inclusive_end("window_end")))
    day_start = col("day").cast("timestamp")
    node_count = col("shards") * (col("replicas").cast("long") + 1)

    def build_delta(ts: Column, sign: int) -> Column:
        return struct(
            ts.alias("at"), lit(sign).alias("runs"), (sign * node_count).alias("nodes")
        )

    start_delta = build_delta(greatest("window_start", day_start), 1)
    end_delta = build_delta(col("window_end"), -1)
    deltas = (
        with_export_window(Telemetry(spark, data_dir).runs)
        .withColumn("day", explode(days))
        .select(*group_keys, inline(array(start_delta, end_delta)))
        .filter(col("at") < add_minutes(day_start, MINUTES_PER_DAY))
        .groupBy(*group_keys, "at")
        .agg(
            count_if(col("runs") > 0).alias("begun"),
            F.sum("runs").alias("runs"),
            F.sum("nodes").alias("nodes"),
        )
    )
    running_totals = OrderedSlices.by_range(deltas, group_keys, ["at"]).running(
        runs_now=(F.sum, col("runs")), nodes_now=(F.sum, col("nodes"))
    )
    return running_totals.rows.groupBy(*group_keys).agg(
        F.sum("begun").alias("active_runs"),
        F.max("runs_now").alias("peak_runs"),
        min_by("at", struct(-col("runs_now"), "at")).alias("peak_at"),
        F.max("nodes_now").alias("peak_nodes"),
    )
