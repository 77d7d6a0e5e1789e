"""Column expressions for validating metric samples and computing rates from sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def has_metric_name() -> Column:
    """Return whether ``metric_name`` is neither null nor empty."""
    return col("metric_name").isNotNull() & (col("metric_name") != "")


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. NaN fails too, as Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def sample_rejection_reason() -> Column:
    """Return the reason a sample fails validation, or null if it is valid."""
    value = col("value")
    return (
        when(~has_metric_name(), "missing_name")
        .when(value.isNull(), "null_value")
        .when(~is_finite(value), "non_finite")
    )


def value_for_metrics(*metric_names: str, column: str = "value") -> Column:
    """Return ``column`` for the given metrics and null otherwise, for conditional aggregation."""
    return when(col("metric_name").isin(*metric_names), col(column))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def mib_per_s(total_bytes: Column, period_s: Column | int) -> Column:
    """Convert a byte total to MiB per second over the nominal period."""
    return total_bytes / period_s / 1024 / 1024


def gbps(total_bytes: Column, period_s: Column | int) -> Column:
    """Convert a byte total to decimal gigabits per second over the nominal period."""
    return total_bytes / period_s * 8 / 1000 / 1000 / 1000


def share_pct(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return 100 * try_divide(part, total)


def hit_rate_pct(hits: Column | str, misses: Column | str) -> Column:
    """Return hits as a percentage of all reads, or null with no reads. Null counters count as 0."""
    return share_pct(coalesce_zero(hits), coalesce_zero(hits) + coalesce_zero(misses))
