"""Formatters and parsers for exported object keys, metric CSV records and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    length,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    rint,
    rtrim,
    split,
    struct,
    try_to_timestamp,
    when,
)

from loadlens.conventions import ARTEFACT_KEYS, DEFAULT_PREFIX
from loadlens.functions.metrics import is_finite
from loadlens.functions.times import format_log_time

# Export file format constants.
CSV_COLUMNS = (
    "Timestamp",
    "Namespace",
    "MetricName",
    "Stat",
    "Value",
    "Unit",
    "Dimensions",
)
CSV_HEADER = ",".join(CSV_COLUMNS)
CSV_LINE_END = "\r\n"
LOG_HEADER_PREFIX = "LogGroup: "
LOG_ERROR_PREFIX = "Error fetching logs from "
EXPORT_TIMESTAMP_FORMAT = "yyyyMMdd-HHmmss"

_ISO_SECOND = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_DECIMAL = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_EXPORT_KEY = (
    r"(?s)\A(.*)((?!0000)\d{8}-\d{6})/"
    r"((?:metrics|logs)/(?:[^/]+/)?)([^/]*?)((?:-ecs)?\.csv|\.txt)\z"
)
_EVENT_PREFIX = rf"(?s)\A\[({_ISO_SECOND}(?:\.\d{{6}})?)\] \[(.*?)\] "


def export_folder() -> Column:
    """Build the common prefix of a run's object keys from its ``prefix`` and ``export_time``."""
    prefix = coalesce("prefix", lit(DEFAULT_PREFIX))
    return concat(prefix, date_format("export_time", EXPORT_TIMESTAMP_FORMAT), lit("/"))


def object_key(artefact: str) -> Column:
    """Build the object key for one of a run's six artefacts."""
    subdir, suffix = ARTEFACT_KEYS[artefact]
    return concat(export_folder(), lit(subdir), "cluster_id", lit(suffix))


def parse_object_key(key: Column) -> Column:
    """Parse an object key into a ``(prefix, export_time, artefact, cluster_id)`` struct.

    If any field is null, the key is not a valid export key.
    """
    parts = (regexp_extract(key, _EXPORT_KEY, group) for group in range(1, 6))
    prefix, timestamp, subdir, cluster_id, suffix = parts
    patterns = ["*".join(affixes) for affixes in ARTEFACT_KEYS.values()]
    artefact_by_pattern = map_from_arrays(lit(patterns), lit(list(ARTEFACT_KEYS)))
    return struct(
        prefix.alias("prefix"),
        try_to_timestamp(timestamp, lit(EXPORT_TIMESTAMP_FORMAT)).alias("export_time"),
        artefact_by_pattern[concat_ws("*", subdir, suffix)].alias("artefact"),
        nullif(cluster_id, lit("")).alias("cluster_id"),
    )


def csv_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting it only when necessary."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def format_csv_number(value: Column) -> Column:
    """Format a finite double as Python does: ``10000000.0`` and ``1e-05``, not ``1.0E7``."""
    text = value.cast("string")
    magnitude = F.abs(value)
    integer_text = concat(value.cast("long").cast("string"), lit(".0"))
    decimal_text = rtrim(value.cast("decimal(38,22)").cast("string"), lit("0"))
    exponent_prefix = (
        when(magnitude >= 1, "e+").when(magnitude >= 1e-9, "e-0").otherwise("e-")
    )
    scientific_text = text
    for search, replacement in {".0E": "E", "E-": "E", "E": exponent_prefix}.items():
        scientific_text = replace(scientific_text, lit(search), lit(replacement))
    return (
        when(
            (magnitude >= 1) & (magnitude < 1e16) & (value == rint(value)), integer_text
        )
        .when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), decimal_text)
        .otherwise(scientific_text)
    )


def split_csv(record: Column) -> Column:
    """Split a CSV record into fields without unquoting them; null if the quoting is malformed."""
    terminated = concat(record, lit(","))
    return when(~record.contains('"'), split(record, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_CSV_FIELD}),)++\z"),
        regexp_extract_all(terminated, lit(f"({_CSV_FIELD}),"), 1),
    )


def unquote_csv(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_csv``."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_csv_time(text: Column) -> Column:
    """Parse a metric record's timestamp; null if it is invalid or not in the export format."""
    return when(text.rlike(rf"\A{_ISO_SECOND}\+00:00\z"), text.try_cast("timestamp"))


def parse_csv_number(text: Column) -> Column:
    """Parse a metric record's value; null unless it is a finite decimal number."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(value), value)


def format_log_line(timestamp: Column, log_stream: Column, message: Column) -> Column:
    """Format a log event as ``[TIME] [STREAM] MESSAGE``, stripping trailing line feeds."""
    text = rtrim(message, lit("\n"))
    return concat(
        lit("["), format_log_time(timestamp), lit("] ["), log_stream, lit("] "), text
    )


def parse_log_line(line: Column) -> Column:
    """Parse a log line into ``(ts, log_stream, text)``; ``ts`` is null unless it opens an event."""
    timestamp_text = concat(regexp_extract(line, _EVENT_PREFIX, 1), lit("Z"))
    return struct(
        timestamp_text.try_cast("timestamp").alias("ts"),
        regexp_extract(line, _EVENT_PREFIX, 2).alias("log_stream"),
        regexp_extract(line, _EVENT_PREFIX + "(.*)", 3).alias("text"),
    )
