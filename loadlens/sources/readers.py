"""Batch and streaming readers for input tables stored as Parquet or JSON Lines.

Batch JSON reads exclude unreadable lines and emit a warning. Streaming reads keep them in the
``unreadable`` column for the job to quarantine; see the ``unreadable`` module.

Required values in Parquet are not validated by default, which preserves predicate pushdown. When
``spark.loadlens.checkParquet`` is ``true``, rows missing them are treated as unreadable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from loadlens import storage
from loadlens.session import use_utc
from loadlens.sources import schemas
from loadlens.sources.input_files import scan_files, stream_files
from loadlens.sources.schemas import InputTable
from loadlens.sources.tables import BATCH, read_table
from loadlens.sources.unreadable import (
    ReadResult,
    validate_records,
    flag_invalid_records,
    parse_lines,
    split_unreadable,
)

CHECK_PARQUET_SETTING = "spark.loadlens.checkParquet"

# Read JSON as text so that lines that fail to parse can be preserved verbatim.
_SOURCE_BY_FORMAT = {"parquet": "parquet", "json": "text"}
_MIN_SPLIT_BYTES = 4 * 1024**2


def open_input(
    spark: SparkSession,
    table: InputTable,
    path: str | Sequence[str],
    fmt: str = "parquet",
    check_parquet: bool = False,
    **options: str,
) -> ReadResult:
    """Read an input and return its readable records and unreadable lines.

    ``fmt`` is ``parquet``, ``json``, or ``table`` for the output of an ingest job.
    ``check_parquet`` enables Parquet validation regardless of the session config. ``options`` are
    passed to the Spark reader.
    """
    if fmt == "parquet" and (check_parquet or _is_parquet_check_enabled(spark)):
        use_utc(spark)
        result = validate_records(
            scan_files(spark, table, path, fmt, **options).rows, table
        )
        return replace(result, rows=_with_defaults(result.rows, table))
    return split_unreadable(
        _read_records(spark, table, path, fmt, False, options), table.name
    )


def read_input(
    spark: SparkSession,
    table: InputTable,
    path: str | Sequence[str],
    fmt: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read an input's records. Streams accept ``options`` such as ``maxFilesPerTrigger``."""
    if streaming:
        return _read_records(spark, table, path, fmt, True, options)
    return open_input(spark, table, path, fmt, **options).rows


def read_metric_samples(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read raw metric samples, including invalid measurements."""
    return read_input(spark, schemas.METRIC_SAMPLES, path, fmt, streaming, **options)


def read_log_events(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read log events, adding ``ts`` and ``ingested_at`` and filling null text with ''."""
    return read_input(spark, schemas.LOG_EVENTS, path, fmt, streaming, **options)


def read_lifecycle_events(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read the container service's deployment events, one row per delivery."""
    return read_input(spark, schemas.LIFECYCLE_EVENTS, path, fmt, streaming, **options)


def read_resource_states(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read service and cache snapshots, filling null counts with 0 and status with ``unknown``."""
    return read_input(spark, schemas.RESOURCE_STATES, path, fmt, streaming, **options)


def read_export_archive(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read archived export files, one file per row.

    Exports compress so well that an archive too small for Spark to split can hold millions of
    lines. Small archives are repartitioned across all cores; larger ones keep their partitioning.
    """
    archive_df = read_input(spark, schemas.EXPORT_ARCHIVE, path, fmt)
    cores = spark.sparkContext.defaultParallelism
    if storage.total_bytes(spark, path) < cores * _MIN_SPLIT_BYTES:
        return archive_df.repartition(cores, "object_key")
    return archive_df


def _read_records(
    spark: SparkSession,
    table: InputTable,
    path: str | Sequence[str],
    fmt: str,
    streaming: bool,
    options: dict[str, str],
) -> DataFrame:
    use_utc(spark)
    if fmt == "table" and not streaming:
        # Spark reads empty-string partition values back as null.
        raw_df = read_table(spark, path).drop(BATCH)
        return raw_df.fillna("", subset=list(table.required))
    if fmt not in _SOURCE_BY_FORMAT:
        raise ValueError(
            f"{table.name} must be Parquet or JSON files, not a {fmt!r}: {path}"
        )

    if streaming:
        raw_df = stream_files(spark, table, path, _SOURCE_BY_FORMAT[fmt], **options)
    else:
        raw_df = scan_files(spark, table, path, _SOURCE_BY_FORMAT[fmt], **options).rows
    if fmt == "json":
        return _with_defaults(parse_lines(raw_df, table), table)
    if streaming and _is_parquet_check_enabled(spark):
        return _with_defaults(flag_invalid_records(raw_df, table), table)
    # Select the declared columns to drop any extras added by partition discovery.
    return _with_defaults(raw_df.select(table.fields.names), table)


def _is_parquet_check_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(CHECK_PARQUET_SETTING, "false").lower() == "true"


def _with_defaults(df: DataFrame, table: InputTable) -> DataFrame:
    if table == schemas.RESOURCE_STATES:
        return df.fillna({"running_count": 0, "desired_count": 0, "status": "unknown"})
    if table == schemas.LOG_EVENTS:
        ts_cols = {"ts": "timestamp_ms", "ingested_at": "ingested_ms"}
        with_ts_df = df.withColumns(
            {name: timestamp_millis(ms) for name, ms in ts_cols.items()}
        )
        return with_ts_df.fillna("", subset=["log_stream", "message"])
    return df
