"""Epoch-based timestamp arithmetic and timestamp formatting for exported files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from loadlens.conventions import ALLOWED_LATENESS_MINUTES

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = 60 * MINUTES_PER_DAY


def instant(time: str | datetime) -> Column:
    """Create a timestamp literal. A time without an offset is interpreted as UTC."""
    if isinstance(time, str):
        time = datetime.fromisoformat(time)
    return lit(time if time.tzinfo else time.replace(tzinfo=timezone.utc))


def from_micros(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, avoiding Python time zone conversion."""
    return timestamp_micros(lit(micros).cast("long"))


def time_range_conditions(
    column: str, boundaries: Sequence[str | datetime]
) -> list[Column]:
    """Build predicates that split ``column`` into time ranges at the ascending ``boundaries``.

    Each boundary is the inclusive start of the next range. The first and last are open-ended.
    """
    conditions = []
    lower_bound_condition = lit(True)
    for boundary in map(instant, boundaries):
        conditions.append(lower_bound_condition & (col(column) < boundary))
        lower_bound_condition = col(column) >= boundary
    return [*conditions, lower_bound_condition]


def bucket_start(time: Column | str, period_s: Column | int = 60) -> Column:
    """Return the start of the epoch-aligned, half-open bucket that contains ``time``."""
    seconds = unix_seconds(time)
    return timestamp_seconds(seconds - pmod(seconds, lit(period_s)))


def period_index(time: Column | str, period_s: int = 60) -> Column:
    """Return the number of whole periods from the epoch to ``time``."""
    return floor(unix_seconds(time) / period_s)


def add_minutes(time: Column | str, minutes: Column | int) -> Column:
    """Add a whole number of minutes, which may be negative, to ``time``."""
    offset_micros = lit(minutes).cast("long") * MICROS_PER_MINUTE
    return timestamp_micros(unix_micros(time) + offset_micros)


def inclusive_end(time: Column | str) -> Column:
    """Convert an exclusive end time to an inclusive one by subtracting one microsecond."""
    return timestamp_micros(unix_micros(time) - 1)


def bucket_inclusive_end(start: Column | str, period_s: Column | int) -> Column:
    """Return the last microsecond of the bucket that begins at ``start``."""
    return timestamp_micros(unix_micros(start) + period_s * MICROS_PER_SECOND - 1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, after truncating both to the minute."""
    return (period_index(end) - period_index(start)).cast("int")


def is_late(lateness_minutes: int = ALLOWED_LATENESS_MINUTES) -> Column:
    """Return whether ``ingested_at`` is more than ``lateness_minutes`` after event time ``ts``."""
    return col("ingested_at") > add_minutes("ts", lateness_minutes)


def format_csv_time(time: Column | str) -> Column:
    """Format a timestamp for metric CSV files, e.g. ``2024-03-05T10:07:00+00:00``."""
    return date_format(time, "yyyy-MM-dd'T'HH:mm:ssxxx")


def format_log_time(time: Column | str) -> Column:
    """Format a timestamp for log files, with six fractional digits unless it is a whole second."""
    is_whole_second = unix_micros(time) % MICROS_PER_SECOND == 0
    return when(is_whole_second, date_format(time, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
