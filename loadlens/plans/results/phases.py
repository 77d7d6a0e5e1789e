"""Steady-state throughput and change point detection for each run.

Both algorithms iterate until convergence. Spark aggregates the samples to one rate per minute, and
a pandas UDF iterates over each run's small array of rates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
)

from loadlens.conventions import COMMANDS
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.summaries import compute_minute_rates
from loadlens.session import register_pickle_by_value
from loadlens.sources.telemetry import Telemetry

register_pickle_by_value(__name__)

OUTLIER_DEVIATIONS = 2
OUTLIER_MARGIN = 1e-6
MIN_PHASE_MINUTES = 3
SHIFT_RATIO = 0.8

# Treat values that differ only by floating-point error as equal.
_TOLERANCE_FACTOR = 1 - 1e-12


def steady_state_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's steady-state throughput, excluding ramp-up, stall and burst minutes."""
    schema = "kept_minutes long, rounds int, steady_ops double, low_ops double, high_ops double"

    @pandas_udf(schema)
    def steady_state_udf(rate_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            (len(inliers), iterations, inliers.mean(), inliers.min(), inliers.max())
            for inliers, iterations in map(trim_outliers, rate_arrays)
        )

    runs = _collect_rate_series(Telemetry(spark, data_dir)).withColumn(
        "steady", steady_state_udf("series.rate")
    )
    return runs.select(
        "run_id", size("series").cast("long").alias("minutes"), "steady.*"
    )


def throughput_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each run into phases of stable throughput to reveal throttling."""

    @pandas_udf("array<struct<first:int, last:int, mean_ops:double>>")
    def phases_udf(rate_arrays: pd.Series) -> pd.Series:
        return rate_arrays.map(
            lambda rates: [
                {"first": start, "last": end - 1, "mean_ops": rates[start:end].mean()}
                for start, end in split_phases(rates)
            ]
        )

    runs = _collect_rate_series(Telemetry(spark, data_dir))
    first_index = col("phase.first")
    last_index = col("phase.last")
    buckets = col("series.bucket")
    return runs.select(
        "*", posexplode(phases_udf("series.rate")).alias("index", "phase")
    ).select(
        "run_id",
        (col("index") + 1).alias("phase_no"),
        get(buckets, first_index).alias("first_minute"),
        get(buckets, last_index).alias("last_minute"),
        (last_index - first_index + 1).cast("long").alias("minutes"),
        "phase.mean_ops",
    )


def trim_outliers(rates: np.ndarray) -> tuple[np.ndarray, int]:
    """Remove outliers by iterative sigma clipping; return the inliers and the iteration count."""
    iterations = 0
    while True:
        is_outlier = (
            np.abs(rates - rates.mean())
            > OUTLIER_DEVIATIONS * rates.std() + OUTLIER_MARGIN
        )
        if not is_outlier.any():
            return rates, iterations
        rates = rates[~is_outlier]
        iterations = iterations + 1


def split_phases(rates: np.ndarray) -> list[tuple[int, int]]:
    """Find phases by binary segmentation and return their half-open index ranges in order."""
    phases, pending = [], [(0, len(rates))]
    while pending:
        start, end = pending.pop()
        change_point = _find_change_point(rates[start:end])
        if change_point is None:
            phases.append((start, end))
        else:
            pending += [(start + change_point, end), (start, start + change_point)]
    return phases


def _find_change_point(rates: np.ndarray) -> int | None:
    """Return the earliest split that minimizes squared error, if the two means differ enough."""
    splits = np.arange(MIN_PHASE_MINUTES, len(rates) - MIN_PHASE_MINUTES + 1)
    if not len(splits):
        return None
    gains = np.cumsum(rates - rates.mean())[splits - 1] ** 2 / (
        splits * (len(rates) - splits)
    )
    best_split = int(splits[np.argmax(gains >= gains.max() * _TOLERANCE_FACTOR)])
    low_mean, high_mean = sorted((rates[:best_split].mean(), rates[best_split:].mean()))
    return (
        best_split if low_mean < SHIFT_RATIO * high_mean * _TOLERANCE_FACTOR else None
    )


def _collect_rate_series(telemetry: Telemetry) -> DataFrame:
    rates = compute_minute_rates(
        get_run_node_samples(
            telemetry.samples, telemetry.runs, telemetry.members, COMMANDS
        )
    )
    sorted_series = sort_array(collect_list(struct("bucket", "rate")))
    return rates.groupBy("run_id").agg(sorted_series.alias("series"))
