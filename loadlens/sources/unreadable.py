"""Detection and quarantine of unreadable input lines, with row counts for reconciliation.

Every input line produces exactly one row: either a valid record or an ``unreadable`` struct with
the ``feed``, ``file``, ``reason`` and ``raw_record``. Jobs continue without unreadable lines, but
never drop them silently.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_keys,
    size,
    struct,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, TimestampType

from loadlens import storage
from loadlens.functions.messages import is_json_object
from loadlens.operators.columns import compute_once
from loadlens.sources.schemas import InputTable

UNREADABLE = "unreadable"
UNREADABLE_COLUMNS = ("feed", "file", "reason", "raw_record")

# Day partitions use four-digit years. 0001-01-01 and 9999-12-31 are sentinels for a missing time.
_VALID_TIMESTAMP_RANGE = (
    datetime(1, 1, 2, tzinfo=UTC),
    datetime(9999, 12, 30, tzinfo=UTC),
)


class UnreadableRecords(UserWarning):
    """Warns that an input has unreadable lines. Escalate it to an error to fail the job."""


@dataclass(frozen=True)
class ReadResult:
    """An input's readable ``rows`` and its ``unreadable`` lines.

    ``counts`` is ``(readable, unreadable)``, or None for Parquet that was read without validation.
    """

    rows: DataFrame
    unreadable: DataFrame
    counts: tuple[int, int] | None = None


def parse_lines(lines_df: DataFrame, table: InputTable) -> DataFrame:
    """Parse batch or streaming JSON lines into the table's columns plus ``unreadable``.

    For an unreadable line, the table's columns are null and the reason is one of:

    - ``blank_line``: the line is empty or contains only whitespace.
    - ``malformed_json``: the line is not exactly one complete JSON object.
    - ``wrong_type``: a value does not match the schema.
    - ``missing_<column>``: a required column is null.
    - ``impossible_<column>``: a required timestamp is out of range, e.g. in the wrong unit.
    - ``repeated_key_in_<column>``: a map column has duplicate keys.
    """
    fields, line = table.fields, col("_line")
    # Spark ignores trailing content after a JSON object, such as a second object. Wrap the line in
    # an envelope whose trailing checksum is only parsed if the line ends with its first object.
    checksum = F.hex(xxhash64(line))
    envelope = concat(lit('{"all":['), line, lit('],"end":"'), checksum, lit('"}'))
    schema = f"`all` array<{fields.simpleString()}>, `end` string, damage string"
    with_file_df = lines_df.withColumn("_file", col("_metadata.file_path"))
    parsed_df = compute_once(
        with_file_df.withColumnRenamed("value", "_line"),
        "_parsed",
        from_json(envelope, schema, {"columnNameOfCorruptRecord": "damage"}),
    )

    partition_cols = set(lines_df.columns) - {"value"}
    values = {
        field.name: (
            col(field.name).cast(field.dataType)
            if field.name in partition_cols
            else get("_parsed.all", 0)[field.name]
        )
        for field in fields
    }
    is_single_object = (col("_parsed.end") == checksum) & (size("_parsed.all") == 1)
    validation_error = coalesce(
        *_required_value_errors(values, table),
        *_duplicate_map_key_errors(values, table),
    )
    reason = (
        when(is_single_object & isnull("_parsed.damage"), validation_error)
        .when(line.rlike(r"\A\s*\z"), "blank_line")
        .when(is_json_object(line), "wrong_type")
        .otherwise("malformed_json")
    )
    error_values = [
        lit(table.name),
        col("_file"),
        col("_reason"),
        make_valid_utf8(line),
    ]
    error_cols = (
        value.alias(name) for name, value in zip(UNREADABLE_COLUMNS, error_values)
    )
    return parsed_df.withColumn("_reason", reason).select(
        *(when(isnull("_reason"), value).alias(name) for name, value in values.items()),
        when(isnotnull("_reason"), struct(*error_cols)).alias(UNREADABLE),
    )


def split_unreadable(df: DataFrame, table_name: str) -> ReadResult:
    """Split ``df`` into readable and unreadable records, and warn if any are unreadable.

    JSON is parsed once, materialized as Parquet in the shared directory and counted during that
    write. The job then reads the columnar copy, so its accepted and rejected rows add up to the
    line count of a single scan.
    """
    if UNREADABLE not in df.columns:
        null_cols = (
            lit(None).cast("string").alias(name) for name in UNREADABLE_COLUMNS
        )
        return ReadResult(df, df.select(*null_cols).limit(0))
    spark = df.sparkSession
    observation = Observation()
    parsed_dir = storage.resolve_output_folder(spark, None, table_name)
    count_exprs = count("*").alias("lines"), count(UNREADABLE).alias("lost")
    df.observe(observation, *count_exprs).write.parquet(parsed_dir)
    total = observation.get["lines"]
    invalid_count = observation.get["lost"]
    if invalid_count:
        message = f"{invalid_count} of {total} lines of {table_name} are unreadable; they are kept in {parsed_dir}"
        warnings.warn(message, UnreadableRecords, stacklevel=2)
    parsed_df = spark.read.schema(df.schema).parquet(storage.literal(parsed_dir))
    is_valid = isnull(f"{UNREADABLE}.reason")
    valid_df = parsed_df.filter(is_valid)
    invalid_df = parsed_df.filter(~is_valid)
    return ReadResult(
        valid_df.drop(UNREADABLE),
        invalid_df.select(f"{UNREADABLE}.*"),
        (total - invalid_count, invalid_count),
    )


def validate_records(df: DataFrame, table: InputTable) -> ReadResult:
    """Separate valid Parquet rows from those with a null or out-of-range required value.

    If a file lacks a required column, all of its rows are invalid. An invalid row's ``raw_record``
    is the row serialized as JSON. Validation scans the required columns once and copies no data.
    """
    columns = table.fields.names
    reason = _row_error_reason(table)
    total, invalid_count = df.agg(count("*"), count(reason)).first()
    invalid_df = df.filter(reason.isNotNull()).select(_unreadable_row_columns(table))
    if not invalid_count:
        return ReadResult(df.select(columns), invalid_df.limit(0), (total, 0))
    message = f"{invalid_count} of {total} rows of {table.name} are unreadable"
    warnings.warn(message, UnreadableRecords, stacklevel=2)
    return ReadResult(
        df.filter(reason.isNull()).select(columns),
        invalid_df,
        (total - invalid_count, invalid_count),
    )


def flag_invalid_records(df: DataFrame, table: InputTable) -> DataFrame:
    """Apply the ``validate_records`` checks to a stream, using ``parse_lines``' output schema."""
    is_valid = _row_error_reason(table).isNull()
    return df.select(
        *(when(is_valid, col(name)).alias(name) for name in table.fields.names),
        when(~is_valid, struct(*_unreadable_row_columns(table))).alias(UNREADABLE),
    )


def union_unreadable(rejected_df: DataFrame, unreadable_df: DataFrame) -> DataFrame:
    """Union rejected records (with ``reason`` and ``copies`` columns) and unreadable lines."""
    lines_df = unreadable_df.drop("feed").withColumn("copies", lit(1).cast("long"))
    return rejected_df.unionByName(lines_df, allowMissingColumns=True)


def _row_error_reason(table: InputTable) -> Column:
    values = {name: col(name) for name in table.required}
    return coalesce(*_required_value_errors(values, table), lit(None).cast("string"))


def _unreadable_row_columns(table: InputTable) -> list[Column]:
    row_json = to_json(struct(*table.fields.names))
    error_values = [
        lit(table.name),
        col("_metadata.file_path"),
        _row_error_reason(table),
        row_json,
    ]
    return [value.alias(name) for name, value in zip(UNREADABLE_COLUMNS, error_values)]


def _required_value_errors(
    values: Mapping[str, Column], table: InputTable
) -> Iterator[Column]:
    min_millis, max_millis = (
        int(bound.timestamp()) * 1000 for bound in _VALID_TIMESTAMP_RANGE
    )
    for name in table.required:
        yield when(values[name].isNull(), f"missing_{name}")
        is_timestamp = isinstance(table.fields[name].dataType, TimestampType)
        if is_timestamp or name in table.epoch_millis:
            millis = unix_millis(values[name]) if is_timestamp else values[name]
            yield when(~millis.between(min_millis, max_millis), f"impossible_{name}")


def _duplicate_map_key_errors(
    values: Mapping[str, Column], table: InputTable
) -> Iterator[Column]:
    """Yield a duplicate-key check for each map column.

    Spark's JSON parser keeps both entries for a duplicate key, which would create a spurious series.
    """
    for field in table.fields:
        if isinstance(field.dataType, MapType):
            keys = map_keys(values[field.name])
            has_duplicates = size(array_distinct(keys)) < size(keys)
            yield when(has_duplicates, f"repeated_key_in_{field.name}")
