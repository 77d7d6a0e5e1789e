"""Rates and ratios derived from metric sums.

Each operator takes statistics at any finer grain (see ``stats.samples_to_stats`` for raw samples)
and returns one row per ``by`` and bucket. Rates divide by the full period, even for partial
buckets at the start or end of a run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadlens import conventions as names
from loadlens.functions.metrics import gbps, hit_rate_pct, mib_per_s, value_for_metrics
from loadlens.functions.times import bucket_start

NETWORK_METRICS = (names.BYTES_IN, names.BYTES_OUT)
READ_METRICS = {"hits": [names.CACHE_HITS], "misses": [names.CACHE_MISSES]}
TRAFFIC_METRICS = {"bytes_in": [names.BYTES_IN], "bytes_out": [names.BYTES_OUT]}
LIMIT_COLUMNS = ("limit_known", "limit_mb_per_s", "limit_gbps")


def metric_sums(metric_groups: Mapping[str, Sequence[str]]) -> list[Column]:
    """Return one aggregate expression per entry of ``metric_groups``, summing its metrics."""
    return [
        F.sum(value_for_metrics(*metrics, column="total")).alias(name)
        for name, metrics in metric_groups.items()
    ]


def align_series(
    stats: DataFrame,
    metric_groups: Mapping[str, Sequence[str]],
    period_s: int,
    by: Sequence[str],
) -> DataFrame:
    """Pivot metric sums into columns, like a full outer join but with a single shuffle.

    A bucket is included if any metric group has data for it; missing sums are filled with 0.
    """
    metric_names = sorted(
        {metric for metrics in metric_groups.values() for metric in metrics}
    )
    return (
        stats.filter(col("metric_name").isin(metric_names))
        .groupBy(*by, bucket_start("bucket", period_s).alias("bucket"))
        .agg(*metric_sums(metric_groups))
        .fillna(0.0, subset=list(metric_groups))
    )


def compute_byte_rate(
    stats: DataFrame, metrics: Sequence[str], period_s: int, by: Sequence[str]
) -> DataFrame:
    """Sum byte counters into ``total_bytes`` and add the rate as ``mib_per_s`` and ``gbps``."""
    total = col("total_bytes")
    return align_series(stats, {"total_bytes": metrics}, period_s, by).withColumns(
        {"mib_per_s": mib_per_s(total, period_s), "gbps": gbps(total, period_s)}
    )


def compute_throughput_gbps(
    stats: DataFrame, period_s: int, by: Sequence[str]
) -> DataFrame:
    """Compute the cache's byte rate for each ``direction`` (``in``, ``out``) that has samples."""
    direction = when(col("metric_name") == names.BYTES_IN, "in").otherwise("out")
    with_direction = stats.withColumn("direction", direction)
    return compute_byte_rate(
        with_direction, NETWORK_METRICS, period_s, [*by, "direction"]
    )


def hit_rate(stats: DataFrame, period_s: int, by: Sequence[str]) -> DataFrame:
    """Compute ``hits``, ``misses`` and ``hit_rate_pct``, which is null if there are no reads."""
    reads = align_series(stats, READ_METRICS, period_s, by)
    return reads.withColumn("hit_rate_pct", hit_rate_pct("hits", "misses"))


def compute_ops_per_second(
    stats: DataFrame, period_s: int, by: Sequence[str], **counters: Sequence[str]
) -> DataFrame:
    """Compute ``ops_per_s`` over the six command counters, and a rate for each of ``counters``.

    The read and write counters may overlap with the per-data-type counters. Pass ``ops_per_s`` to
    sum only a subset.
    """
    counters.setdefault("ops_per_s", names.COMMANDS)
    sums = align_series(stats, counters, period_s, by)
    return sums.withColumns({name: col(name) / period_s for name in counters})


def with_network_limit(runs: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the node type's ``limit_mb_per_s`` and ``limit_gbps``, and a ``limit_known`` flag."""
    return (
        runs.join(limits, "node_type", "left")
        .withColumn("limit_known", col("limit_gbps").isNotNull())
        .fillna(
            {
                "limit_mb_per_s": names.DEFAULT_LIMIT_MB_PER_S,
                "limit_gbps": names.DEFAULT_LIMIT_GBPS,
            }
        )
    )


def flag_saturation(stats: DataFrame, period_s: int, by: Sequence[str]) -> DataFrame:
    """Compute throughput and flag rates strictly above the limit in ``over_mb`` and ``over_gbps``.

    ``stats`` must include the columns from ``with_network_limit``. ``over_mb`` compares MiB/s with
    a limit in decimal MB/s, so the two flags disagree just above capacity. It is null when that
    limit is 0.
    """
    limit_mb = col("limit_mb_per_s")
    rates = compute_throughput_gbps(stats, period_s, [*by, *LIMIT_COLUMNS])
    return rates.withColumns(
        {
            "over_mb": when(limit_mb != 0, col("mib_per_s") > limit_mb),
            "over_gbps": col("gbps") > col("limit_gbps"),
        }
    )
