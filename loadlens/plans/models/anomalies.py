"""Multivariate anomaly detection on per-minute cache metrics.

Normal behaviour is modelled as a multivariate Gaussian per node type, workload and phase (idle,
ramp or load). Each minute is scored by its Mahalanobis distance, so high CPU at a low command rate
is flagged even if neither value is unusual alone. The model is fitted with plain aggregations.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    log1p,
    pandas_udf,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from loadlens.conventions import (
    BYTES_IN,
    BYTES_OUT,
    COMMANDS,
    CONNECTIONS,
    CPU_UTILIZATION,
    EVICTIONS,
    FRAGMENTATION,
    CACHE_HITS,
    MEMORY_USAGE,
    CACHE_MISSES,
    NEW_CONNECTIONS,
    REPLICATION_LAG,
    SWAP_USAGE,
    WORKLOAD_COLUMNS,
)
from loadlens.functions.metrics import coalesce_zero, value_for_metrics
from loadlens.functions.times import bucket_start
from loadlens.operators.joins import lookup_join
from loadlens.operators.runs import get_run_node_samples
from loadlens.session import register_pickle_by_value
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint

register_pickle_by_value(__name__)

SIGNALS = (
    *("cpu", "memory", "hit_rate", "commands", "bytes_in", "bytes_out", "evictions"),
    *("swap", "connections", "new_connections", "fragmentation", "replication_lag"),
)

_CONTEXT_COLUMNS = ("node_type", "workload", "phase")
_SIGNAL_INDICES = range(len(SIGNALS))
# Prior weight, in minutes, for shrinking a workload's covariance towards its node type's.
_PRIOR_MINUTES = 30
# Minimum standard deviation of any signal: two percentage points, or 2% for counters.
_MIN_DEVIATION = 0.02


def anomalous_minutes(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Compute an anomaly ``score`` per run and minute, and its top contributor, ``main_signal``.

    The score is comparable to a z-score regardless of how many signals the minute has. It is null
    if the minute's samples provide none of the signals.
    """
    telemetry = Telemetry(spark, data_dir)
    minutes = compute_minute_signals(
        get_run_node_samples(telemetry.samples, telemetry.runs, telemetry.members)
    )
    settings = telemetry.runs.select(
        "run_id", "node_type", struct(*WORKLOAD_COLUMNS).alias("workload")
    )
    return score_minutes(minutes.join(settings, "run_id"), threshold)


def compute_minute_signals(samples: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` per run and minute: percentages as fractions, the rest log-transformed."""

    def sum_metrics(*metrics: str) -> Column:
        return F.sum(value_for_metrics(*metrics))

    run_window = Window.partitionBy("run_id")
    active_minute = when(col("commands") > 0, col("bucket"))
    minute = col("bucket")
    active_bounds = (
        F.min(active_minute).over(run_window),
        F.max(active_minute).over(run_window),
    )
    phase = when(minute.isin(*active_bounds), "ramp").when(
        minute.between(*active_bounds), "load"
    )
    return (
        samples.groupBy("run_id", bucket_start("ts").alias("bucket"))
        .agg(
            (avg(value_for_metrics(CPU_UTILIZATION)) / 100).alias("cpu"),
            (avg(value_for_metrics(MEMORY_USAGE)) / 100).alias("memory"),
            try_divide(
                sum_metrics(CACHE_HITS),
                sum_metrics(CACHE_HITS) + sum_metrics(CACHE_MISSES),
            ).alias("hit_rate"),
            log1p(sum_metrics(*COMMANDS)).alias("commands"),
            log1p(sum_metrics(BYTES_IN)).alias("bytes_in"),
            log1p(sum_metrics(BYTES_OUT)).alias("bytes_out"),
            log1p(sum_metrics(EVICTIONS)).alias("evictions"),
            log1p(avg(value_for_metrics(SWAP_USAGE)) / 1024**2).alias("swap"),
            log1p(avg(value_for_metrics(CONNECTIONS))).alias("connections"),
            log1p(sum_metrics(NEW_CONNECTIONS)).alias("new_connections"),
            log1p(avg(value_for_metrics(FRAGMENTATION))).alias("fragmentation"),
            log1p(avg(value_for_metrics(REPLICATION_LAG))).alias("replication_lag"),
        )
        .withColumn("phase", phase.otherwise("idle"))
    )


def score_minutes(minutes: DataFrame, threshold: float) -> DataFrame:
    """Score minutes in two passes, refitting without outliers so that they do not mask others."""
    first_pass = _fit_and_score(
        minutes.withColumn("is_anomalous", lit(False)), threshold
    )
    return _fit_and_score(
        first_pass.select(*minutes.columns, "is_anomalous"), threshold
    ).select(
        "run_id", "bucket", "phase", "signals", "score", "is_anomalous", "main_signal"
    )


def _fit_and_score(minutes: DataFrame, threshold: float) -> DataFrame:
    """Fit the model on the minutes not flagged as anomalous, then score all minutes."""
    minutes = checkpoint(minutes)
    is_inlier = ~col("is_anomalous")
    mean = array(*map(avg, SIGNALS)).alias("mean")
    means = minutes.where(is_inlier).groupBy(*_CONTEXT_COLUMNS).agg(mean)
    offsets = array(*(col(name) - col("mean")[i] for i, name in enumerate(SIGNALS)))
    centred = lookup_join(
        minutes, means, _CONTEXT_COLUMNS, "bucket", "left"
    ).withColumn("offsets", offsets)

    score_udf = pandas_udf(
        _compute_anomaly_scores, "signals int, score double, main_signal string"
    )
    covariance = coalesce("covariance", lit(np.eye(len(SIGNALS)).ravel()))
    return (
        lookup_join(
            centred,
            _estimate_covariances(centred.where(is_inlier)),
            _CONTEXT_COLUMNS,
            "bucket",
            "left",
        )
        .withColumn("result", score_udf("offsets", covariance))
        .select(*minutes.columns, "result.*")
        .withColumn("is_anomalous", coalesce(col("score") > threshold, lit(False)))
    )


def _estimate_covariances(centred: DataFrame) -> DataFrame:
    """Estimate each context's ``covariance`` matrix, flattened in row-major order.

    Missing signals are treated as zero offsets, and each signal is then scaled by its own degrees
    of freedom. Unlike pairwise deletion, this always gives a positive semi-definite matrix.
    """
    offsets = col("offsets")
    agg_exprs = {
        "freedom": count("*") - 1,
        **{
            f"freedom{a}": greatest(count(offsets[a]) - 1, lit(0))
            for a in _SIGNAL_INDICES
        },
        **{
            f"scatter{a}_{b}": F.sum(offsets[a] * offsets[b])
            for a, b in combinations_with_replacement(_SIGNAL_INDICES, 2)
        },
    }

    def normalise_scatter(scatter: Column, index: Column) -> Column:
        row = floor(index / len(SIGNALS)).cast("int")
        column = index % len(SIGNALS)
        return coalesce_zero(
            try_divide(scatter, get(scales, row) * get(scales, column))
        )

    scales = array(*(sqrt(f"freedom{a}") for a in _SIGNAL_INDICES))
    scatter_cols = [
        f"scatter{min(pair)}_{max(pair)}" for pair in product(_SIGNAL_INDICES, repeat=2)
    ]
    covariance = transform(array(*scatter_cols), normalise_scatter)
    context_stats = centred.groupBy(*_CONTEXT_COLUMNS).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    pooled = (
        context_stats.groupBy("node_type", "phase")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .select("node_type", "phase", covariance.alias("pooled"))
    )
    weight = col("freedom") / (col("freedom") + _PRIOR_MINUTES)
    shrunk_covariance = zip_with(
        covariance,
        "pooled",
        lambda estimate, prior: weight * estimate + (1 - weight) * prior,
    )
    models = context_stats.join(pooled, ["node_type", "phase"])
    return models.select(*_CONTEXT_COLUMNS, shrunk_covariance.alias("covariance"))


def _compute_anomaly_scores(offsets: pd.Series, covariances: pd.Series) -> pd.DataFrame:
    num_signals = len(SIGNALS)
    offset_matrix = np.stack(offsets).astype(float)
    is_observed = np.isfinite(offset_matrix)
    offset_matrix = np.where(is_observed, offset_matrix, 0.0)
    # Zeroing a missing signal's covariances gives the marginal distribution of the observed ones.
    both_observed = is_observed[:, :, None] & is_observed[:, None, :]
    covariance = (
        np.stack(covariances).reshape(-1, num_signals, num_signals) * both_observed
    )
    covariance += _MIN_DEVIATION**2 * np.eye(num_signals)
    contributions = (
        offset_matrix * np.linalg.solve(covariance, offset_matrix[:, :, None])[:, :, 0]
    )

    # The Wilson-Hilferty cube-root transformation converts the chi-squared distance to a z-score.
    num_observed = is_observed.sum(axis=1)
    dof = np.where(num_observed > 0, num_observed, np.nan)
    variance = 2 / (9 * dof)
    score = (np.cbrt(contributions.sum(axis=1) / dof) - 1 + variance) / np.sqrt(
        variance
    )
    main_signal = np.array(SIGNALS)[
        np.where(is_observed, contributions, -np.inf).argmax(axis=1)
    ]
    return pd.DataFrame(
        {
            "signals": num_observed,
            "score": score,
            "main_signal": np.where(num_observed > 0, main_signal, None),
        }
    )
