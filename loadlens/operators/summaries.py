"""Run-level metrics, computed from the output of ``runs.get_run_node_samples``.

Samples are pre-aggregated by minute, so values collected per run are bounded to one per minute of
the run's window, regardless of the sampling rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    median,
    size,
    try_divide,
    when,
)

from loadlens.conventions import (
    BYTES_IN,
    BYTES_OUT,
    COMMANDS,
    CPU_UTILIZATION,
    EVICTIONS,
    CACHE_HITS,
    MEMORY_USAGE,
    CACHE_MISSES,
)
from loadlens.functions.metrics import gbps, hit_rate_pct, value_for_metrics
from loadlens.functions.times import bucket_start

PROFILE_METRICS = (
    CPU_UTILIZATION,
    MEMORY_USAGE,
    CACHE_HITS,
    CACHE_MISSES,
    BYTES_IN,
    BYTES_OUT,
)
PROFILE_SIZE = 4


def compute_minute_rates(samples: DataFrame) -> DataFrame:
    """Compute commands per second for each run and minute with load: ``run_id, bucket, rate``."""
    return (
        samples.filter(col("metric_name").isin(*COMMANDS))
        .groupBy("run_id", bucket_start("ts").alias("bucket"))
        .agg((F.sum("value") / 60).alias("rate"))
        .filter(col("rate") > 0)
    )


def compute_run_throughput(samples: DataFrame) -> DataFrame:
    """Compute each run's ``throughput``: its median minute rate, robust to ramp-up and stalls."""
    return (
        compute_minute_rates(samples)
        .groupBy("run_id")
        .agg(median("rate").alias("throughput"))
    )


def summarise_runs(samples: DataFrame) -> DataFrame:
    """Compute summary metrics for each run that has samples, in a single scan."""
    agg_specs = {
        "commands": (F.sum, value_for_metrics(*COMMANDS)),
        "hits": (F.sum, value_for_metrics(CACHE_HITS)),
        "misses": (F.sum, value_for_metrics(CACHE_MISSES)),
        "cpu_total": (F.sum, value_for_metrics(CPU_UTILIZATION)),
        "cpu_samples": (F.sum, when(col("metric_name") == CPU_UTILIZATION, 1)),
        "memory": (F.max, value_for_metrics(MEMORY_USAGE)),
        "evictions": (F.sum, value_for_metrics(EVICTIONS)),
        "bytes_out": (F.sum, value_for_metrics(BYTES_OUT)),
    }
    # Two grouping sets per run: minute rows carry the measures, and node rows give the node count.
    is_minute_row = col("bucket").isNotNull()
    minutes_and_nodes = (
        samples.groupBy("run_id", "node", bucket_start("ts").alias("bucket"))
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in agg_specs.items()
            )
        )
        .groupingSets(
            [["run_id", "bucket"], ["run_id", "node"]], "run_id", "bucket", "node"
        )
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()))
        .withColumns({name: when(is_minute_row, col(name)) for name in agg_specs})
    )
    rate = col("commands") / 60
    return minutes_and_nodes.groupBy("run_id").agg(
        count("node").alias("nodes"),
        F.sum("commands").alias("commands"),
        F.max(rate).alias("peak_ops_per_s"),
        hit_rate_pct(F.sum("hits"), F.sum("misses")).alias("hit_rate_pct"),
        (F.sum("cpu_total") / F.sum("cpu_samples")).alias("avg_cpu_pct"),
        F.max("memory").alias("max_memory_pct"),
        F.sum("evictions").alias("evictions"),
        gbps(F.max("bytes_out"), 60).alias("peak_egress_gbps"),
        median(when(rate > 0, rate)).alias("throughput"),
    )


def compute_run_profiles(
    samples: DataFrame, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Build each run's ``profile`` vector: mean CPU, peak memory, hit rate and inbound share.

    All four features are fractions. Runs for which any of them cannot be computed are dropped.
    """

    def share_of_total(metric: str, other_metric: str) -> Column:
        return try_divide(
            F.sum(value_for_metrics(metric)),
            F.sum(value_for_metrics(metric)) + F.sum(value_for_metrics(other_metric)),
        )

    profile = array(
        avg(value_for_metrics(CPU_UTILIZATION)) / 100,
        F.max(value_for_metrics(MEMORY_USAGE)) / 100,
        share_of_total(CACHE_HITS, CACHE_MISSES),
        share_of_total(BYTES_IN, BYTES_OUT),
    )
    profiles = samples.groupBy(*by).agg(array_compact(profile).alias("profile"))
    return profiles.filter(size("profile") == PROFILE_SIZE)
