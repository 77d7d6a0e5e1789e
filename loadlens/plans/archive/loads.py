"""Jobs that load exported files back into tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from loadlens.conventions import LOG_ARTEFACTS, METRIC_ARTEFACTS
from loadlens.plans.shared import open_archive
from loadlens.session import run_concurrently
from loadlens.sources.archive import (
    ParseResult,
    export_filter,
    read_log_text,
    read_metrics_csv,
)
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder


def archive_metrics_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    cluster_ids: str | Sequence[str] | None = None,
    since: str | datetime | None = None,
    until: str | datetime | None = None,
) -> DataFrame:
    """Load metric files into ``OUTPUT/archived_stats``, one row per file, series and minute.

    Given ``cluster_ids`` or a range of export times, only those exports are read and returned;
    stored rows of other exports are preserved. Unparseable records go to
    ``OUTPUT/quarantined_records``.
    """
    telemetry = Telemetry(spark, data_dir)
    export_predicate = export_filter(cluster_ids, since, until)
    parsed = read_metrics_csv(
        open_archive(telemetry, archive_dir).lines(METRIC_ARTEFACTS, export_predicate)
    )
    output_path = resolve_output_folder(spark, output_dir, "archive_metrics_load")
    return _write_rows_and_rejects(
        parsed,
        f"{output_path}/archived_stats",
        f"{output_path}/quarantined_records",
        export_predicate,
    )


def archive_logs_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    cluster_ids: str | Sequence[str] | None = None,
    since: str | datetime | None = None,
    until: str | datetime | None = None,
) -> DataFrame:
    """Load log files into ``OUTPUT/archived_events``, reassembling multiline messages.

    Exports are filtered as in ``archive_metrics_load``. Lines that belong to no event go to
    ``OUTPUT/quarantined_lines``.
    """
    telemetry = Telemetry(spark, data_dir)
    export_predicate = export_filter(cluster_ids, since, until)
    parsed = read_log_text(
        open_archive(telemetry, archive_dir).lines(LOG_ARTEFACTS, export_predicate)
    )
    output_path = resolve_output_folder(spark, output_dir, "archive_logs_load")
    events = _write_rows_and_rejects(
        parsed,
        f"{output_path}/archived_events",
        f"{output_path}/quarantined_lines",
        export_predicate,
    )
    file_columns = ["cluster_id", "artefact", "export_time", "log_group"]
    return events.select(
        "object_key", "seq", *file_columns, "ts", "log_stream", "message"
    )


def _write_rows_and_rejects(
    parsed: ParseResult, table_path: str, quarantine_path: str, export_predicate: Column
) -> DataFrame:
    written_rows, _ = run_concurrently(
        parsed.rows.sparkSession,
        lambda: write_report(parsed.rows, table_path, replacing=export_predicate),
        lambda: write_report(
            parsed.rejects, quarantine_path, replacing=export_predicate
        ),
    )
    return written_rows
