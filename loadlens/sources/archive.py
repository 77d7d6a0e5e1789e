"""Readers for archived exports, stored in a folder or in a table with one row per file.

Both sources are first converted to one row per line: ``object_key``, the fields parsed from the
key, ``line``, and its location in the file as ``_slice`` and ``position``. A slice is a bounded
chunk of one file, so a very large file is parsed by many tasks. Non-export objects are ignored.
Unparseable lines are returned as rejects and trigger an ``UnreadableRecords`` warning.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    timestamp_millis,
    try_divide,
    when,
)

from loadlens.conventions import STATISTICS
from loadlens.functions import formats
from loadlens.functions.times import instant
from loadlens.operators.columns import compute_once
from loadlens.operators.joins import lookup_join
from loadlens.operators.ordered import SLICE_COLUMN, OrderedSlices
from loadlens.session import use_utc
from loadlens.sources.stored_files import read_text_files
from loadlens.sources.unreadable import UnreadableRecords
from loadlens.storage import Folder, checkpoint

FILE_COLUMNS = ("object_key", "cluster_id", "artefact", "export_time")
DATAPOINT_KEY = ("namespace", "metric_name", "dimensions", "unit", "bucket")

_LINES_PER_SLICE = 100_000
_MAX_SAMPLE_COUNT = 1e15


class ParseResult(NamedTuple):
    """Parsed rows, and rejected lines with their ``FILE_COLUMNS``, ``line`` and ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def export_filter(
    cluster_ids: str | Sequence[str] | None = None,
    since: str | datetime | None = None,
    until: str | datetime | None = None,
) -> Column:
    """Build a predicate matching exports of these clusters with ``since <= export_time < until``."""
    predicate = lit(True)
    if cluster_ids is not None:
        ids = [cluster_ids] if isinstance(cluster_ids, str) else list(cluster_ids)
        predicate &= col("cluster_id").isin(ids)
    if since is not None:
        predicate &= col("export_time") >= instant(since)
    if until is not None:
        predicate &= col("export_time") < instant(until)
    return predicate


def split_objects(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return export files, with ``prefix, export_time, artefact, cluster_id``, and other objects."""
    parsed = compute_once(objects, "_key", formats.parse_object_key(col("object_key")))
    key = col("_key")
    is_unrecognized = (
        key.export_time.isNull() | key.artefact.isNull() | key.cluster_id.isNull()
    )
    export_files = parsed.filter(~is_unrecognized).select(*objects.columns, "_key.*")
    return export_files, parsed.filter(is_unrecognized).drop("_key")


@dataclass(frozen=True)
class Archive:
    """Stored ``objects``, each with its ``object_key``, ``last_modified`` and ``size`` in bytes.

    Content comes from a ``body`` column or from the files in ``folder``. Filter ``objects`` to read
    fewer files.
    """

    objects: DataFrame
    folder: Folder | None = None

    @classmethod
    def of_table(cls, table: DataFrame) -> Archive:
        """Create an archive from a table with columns ``object_key, last_modified, body``."""
        return cls(table.withColumn("size", octet_length("body").cast("long")))

    @classmethod
    def of_folder(cls, spark: SparkSession, root: str) -> Archive:
        """Create an archive of all files under ``root``, regardless of name, keyed by relative path."""
        use_utc(spark)
        folder = Folder(spark, root)
        schema = {"object_key": "string", "size": "int64", "modified_ms": "int64"}
        files = pa.array(folder.all_files(), pa.struct(schema))
        listing = spark.createDataFrame(pa.Table.from_struct_array(files))
        last_modified = timestamp_millis("modified_ms").alias("last_modified")
        return cls(listing.select("object_key", last_modified, "size"), folder)

    def lines(
        self, artefacts: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        """Read the lines of these artefacts' files, optionally filtering exports by ``predicate``.

        An empty file yields one line. Only matching files are opened.
        """
        files = split_objects(self.objects)[0].filter(col("artefact").isin(*artefacts))
        if predicate is not None:
            files = files.filter(predicate)
        if self.folder is None:
            return _split_bodies_into_lines(files)
        non_empty_files = files.filter(col("size") > 0).select(*FILE_COLUMNS)
        raw_lines = read_text_files(
            self.folder, non_empty_files.select("object_key").toArrow()[0].to_pylist()
        )
        keyed_lines = raw_lines.select(
            col("path").alias("object_key"), "position", "line", SLICE_COLUMN
        )
        empty_file_lines = _split_bodies_into_lines(
            files.filter(col("size") == 0).withColumn("body", lit(""))
        )
        return lookup_join(
            keyed_lines, non_empty_files, ["object_key"], SLICE_COLUMN
        ).unionByName(empty_file_lines)


def read_metric_records(lines: DataFrame, wanted: Column | None = None) -> ParseResult:
    """Parse metric files into records with the ``DATAPOINT_KEY`` columns, ``stat`` and ``value``.

    Duplicate statistics within a file resolve to the maximum value. ``wanted`` filters only valid
    records, because any rejected line might have been a match.
    """
    validated = _parse_and_validate_records(lines)
    if wanted is not None:
        validated = validated.filter(isnotnull("reason") | wanted)
    return _aggregate_valid_records(
        validated, [*DATAPOINT_KEY, "stat"], value=F.max("value")
    )


def read_metrics_csv(lines: DataFrame) -> ParseResult:
    """Parse metric files and pivot the statistics into one row per file and datapoint.

    Duplicate statistics resolve to the maximum value. The files have no sample count, so it is
    derived as sum / average; if that fails, it defaults to 1 and ``count_estimated`` is true.
    """
    stat_aggregates = {
        column: F.max(when(col("stat") == stat, col("value")))
        for stat, column in STATISTICS.items()
    }
    stats, rejects = _aggregate_valid_records(
        _parse_and_validate_records(lines), DATAPOINT_KEY, **stat_aggregates
    )
    derived_count = F.round(try_divide("total", "average"))
    valid_count = when(
        derived_count.between(1, _MAX_SAMPLE_COUNT), derived_count.try_cast("long")
    )
    stats_with_counts = stats.withColumns(
        {
            "sample_count": coalesce(valid_count, lit(1)),
            "count_estimated": valid_count.isNull(),
        }
    )
    return ParseResult(stats_with_counts, rejects)


def read_log_text(lines: DataFrame) -> ParseResult:
    """Parse log files into events with ``seq, log_group, ts, log_stream, message``.

    The format does not escape newlines, so any line matching the event format starts a new event.
    Every other line continues the previous event, except for the exporter's own error lines.
    """
    line, event = col("line"), col("event")
    is_event_start = event.ts.isNotNull()
    header_log_group = when(
        line.startswith(formats.LOG_HEADER_PREFIX),
        substr(line, lit(len(formats.LOG_HEADER_PREFIX) + 1)),
    )
    parsed = compute_once(lines, "event", formats.parse_log_line(line))
    numbered = OrderedSlices(parsed, ["object_key"], ["position"]).running(
        seq=(F.sum, is_event_start.cast("long")),
        head=(
            F.min,
            struct(SLICE_COLUMN, "position", header_log_group.alias("log_group")),
        ),
    )

    reject_reason = (
        when(col("head.log_group").isNull(), "no_header")
        .when(col("position") == col("head.position"), None)
        .when(line.startswith(formats.LOG_ERROR_PREFIX), "export_error")
        .when(col("seq") == 0, "before_first_event")
    )
    validated = numbered.rows.withColumn("reason", reject_reason)

    message_part = struct(
        SLICE_COLUMN,
        "position",
        when(is_event_start, event.text).otherwise(line).alias("text"),
    )
    events = (
        validated.filter(col("reason").isNull() & (col("seq") > 0))
        .groupBy(*FILE_COLUMNS, "seq", col("head.log_group").alias("log_group"))
        .agg(
            F.max(event.ts).alias("ts"),
            F.max(when(is_event_start, event.log_stream)).alias("log_stream"),
            array_join(sort_array(collect_list(message_part))["text"], "\n").alias(
                "message"
            ),
        )
    )
    rejects = validated.filter(isnotnull("reason")).select(
        *FILE_COLUMNS, "line", "reason"
    )
    return ParseResult(events, _warn_on_rejects(checkpoint(rejects), "log"))


def _split_bodies_into_lines(files: DataFrame) -> DataFrame:
    lines = split(regexp_replace("body", r"\n\z", ""), "\n")
    numbered = files.select(*FILE_COLUMNS, posexplode(lines).alias("position", "line"))
    return numbered.withColumn(SLICE_COLUMN, floor(col("position") / _LINES_PER_SLICE))


def _parse_and_validate_records(lines: DataFrame) -> DataFrame:
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    records = compute_once(lines, "fields", formats.split_csv(stripped_line)).filter(
        ~line.isin(formats.CSV_HEADER, formats.CSV_HEADER + "\r", "")
    )
    time, namespace, metric_name, stat, value, unit, dimensions = (
        formats.unquote_csv(get("fields", index))
        for index in range(len(formats.CSV_COLUMNS))
    )
    record = struct(
        namespace.alias("namespace"),
        metric_name.alias("metric_name"),
        dimensions.alias("dimensions"),
        unit.alias("unit"),
        formats.parse_csv_time(time).alias("bucket"),
        stat.alias("stat"),
        formats.parse_csv_number(value).alias("value"),
    )
    reject_reason = (
        when(~size("fields").eqNullSafe(len(formats.CSV_COLUMNS)), "not_seven_fields")
        .when(col("record.bucket").isNull(), "bad_time")
        .when(~col("record.stat").isin(*STATISTICS), "bad_stat")
        .when(col("record.value").isNull(), "bad_value")
    )
    parsed = compute_once(records, "record", record).withColumn("reason", reject_reason)
    return parsed.select(
        *FILE_COLUMNS, SLICE_COLUMN, "position", "line", "reason", "record.*"
    )


def _aggregate_valid_records(
    validated: DataFrame, by: Sequence[str], **aggregates: Column
) -> ParseResult:
    """Aggregate each file's valid records, passing each rejected line through as its own group.

    This parses the files once, so rows and rejects stay consistent even if a file is overwritten.
    """
    reject = when(
        isnotnull("reason"), struct(SLICE_COLUMN, "position", "line", "reason")
    )
    grouped = validated.groupBy(*FILE_COLUMNS, *by, reject.alias("reject"))
    aggregated = checkpoint(
        grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    rejects = aggregated.filter(isnotnull("reject"))
    return ParseResult(
        aggregated.filter(isnull("reject")).drop("reject"),
        _warn_on_rejects(
            rejects.select(*FILE_COLUMNS, "reject.line", "reject.reason"), "metric"
        ),
    )


def _warn_on_rejects(rejects: DataFrame, kind: str) -> DataFrame:
    reject_count, first_key = rejects.agg(count("*"), F.min("object_key")).first()
    if reject_count:
        message = f"{reject_count} lines of archived {kind} files are unreadable, the first in {first_key}"
        warnings.warn(message, UnreadableRecords, stacklevel=2)
    return rejects
