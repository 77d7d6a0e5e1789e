"""Scalability curves: per-shard throughput as a function of load, and its saturation point."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from loadlens.operators.joins import lookup_join
from loadlens.operators.least_squares import fit_nonnegative_least_squares
from loadlens.plans.shared import get_measured_runs
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint

PEER_GROUP_COLUMNS = ("node_type", "data_size")
# The product of these settings is a run's number of in-flight requests.
LOAD_SETTINGS = ("task_count", "thread_count", "client_count", "request_depth")


def scaling_curve(
    spark: SparkSession, data_dir: str, max_extrapolation: float = 10
) -> DataFrame:
    """Return each run's per-shard load and throughput, with its fitted throughput and ceiling.

    The curve 1 / (a/n + b + c n) of the load n is fitted per ``PEER_GROUP_COLUMNS`` by minimizing
    relative error. Here a is the round-trip time, b is a shard's service time per command, and c is
    an overhead that grows with concurrency. The ceiling is the curve's peak. It is null if the
    group has fewer than three distinct loads, or if it would exceed ``max_extrapolation`` times the
    group's highest observed throughput.
    """
    concurrency = math.prod(col(name).cast("double") for name in LOAD_SETTINGS)
    runs = get_measured_runs(Telemetry(spark, data_dir)).filter(
        least("shards", *LOAD_SETTINGS) > 0
    )
    run_totals = {"shard_load": concurrency, "shard_ops": col("throughput")}
    per_shard_columns = (
        (total / col("shards")).alias(name) for name, total in run_totals.items()
    )
    points = checkpoint(runs.select("run_id", *PEER_GROUP_COLUMNS, *per_shard_columns))

    load = col("shard_load")
    ops = col("shard_ops")
    group_aggregates = count_distinct(load).alias("loads"), F.max(ops).alias("best_ops")
    curves = fit_nonnegative_least_squares(
        points,
        PEER_GROUP_COLUMNS,
        [ops / load, ops, ops * load],
        lit(1.0),
        *group_aggregates,
    )
    a, b, c = (col("coefficients")[index] for index in range(3))
    peak = try_divide(lit(1.0), b + 2 * sqrt(a * c))
    is_peak_reliable = (col("loads") >= 3) & (
        peak <= max_extrapolation * col("best_ops")
    )
    return lookup_join(points, curves, PEER_GROUP_COLUMNS, "run_id").select(
        *points.columns,
        (1 / (a / load + b + c * load)).alias("fitted_ops"),
        when(is_peak_reliable, peak).alias("ceiling_ops"),
    )
