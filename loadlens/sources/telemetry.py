"""Access to the directory of input tables that every job reads."""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadlens import storage
from loadlens.sources import readers, schemas, standard
from loadlens.sources.schemas import InputTable
from loadlens.sources.tables import is_table, replace_partitions
from loadlens.sources.unreadable import ReadResult

_FORMAT_BY_EXTENSION = {".parquet": "parquet", ".jsonl": "json", ".json": "json"}


class Telemetry:
    """Lazily loads the input tables in a directory.

    Each table is a file or directory named ``NAME.parquet``, ``NAME.jsonl`` or ``NAME.json``, or a
    table ``NAME`` written by an ingest job. With ``streaming``, the four feeds (samples, logs,
    events and states) are read as streams using ``options``; the other tables remain static.

    Unreadable lines in a JSON table trigger an ``UnreadableRecords`` warning. If ``output_dir`` is
    set, audit tables are written there for every JSON table that is read; see ``account_for``.
    ``check_feeds`` applies the same handling to Parquet feed rows that lack a required value.
    Enabling Parquet validation for the session (see ``readers``) extends it to every table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output_dir: str | None = None,
        streaming: bool = False,
        check_feeds: bool = False,
        **options: str,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._output_dir = output_dir
        self._streaming = streaming
        self._feed_options = options
        self._checked = schemas.FEEDS if check_feeds else ()
        self._readings: dict[InputTable, ReadResult] = {}
        self._opening = threading.Lock()

    def has(self, table: InputTable) -> bool:
        """Return whether the table exists in the input directory."""
        return self._find(table) is not None

    def locate(self, table: InputTable) -> tuple[str, str]:
        """Return the table's path and format."""
        location = self._find(table)
        if location is None:
            raise FileNotFoundError(f"No {table.name} table in {self.folder}")
        return location

    def unreadable(self, table: InputTable) -> DataFrame:
        """Return the table's unreadable lines as ``feed, file, reason, raw_record``."""
        return self._open(table).unreadable

    def account_for(self, table: InputTable) -> None:
        """Write the audit tables ``OUTPUT/read_counts`` and ``OUTPUT/unreadable_records``.

        The counts are the table's ``readable_lines`` and ``unreadable_lines``. Both outputs are
        partitioned by ``feed``, and a rerun overwrites that feed's partition. JSON tables are
        audited automatically when read and do not need this call.
        """
        result = self._open(table)
        if result.counts is None:
            self._write_accounts(table, result.unreadable, (result.rows.count(), 0))

    @cached_property
    def samples(self) -> DataFrame:
        """Raw metric samples."""
        return self._feed(schemas.METRIC_SAMPLES)

    @cached_property
    def logs(self) -> DataFrame:
        """Log events, including duplicate deliveries."""
        return self._feed(schemas.LOG_EVENTS)

    @cached_property
    def events(self) -> DataFrame:
        """Deployment events, including duplicate deliveries."""
        return self._feed(schemas.LIFECYCLE_EVENTS)

    @cached_property
    def states(self) -> DataFrame:
        """State snapshots of load generator services and caches."""
        return self._feed(schemas.RESOURCE_STATES)

    @cached_property
    def runs(self) -> DataFrame:
        """One row per exported test run, with its settings."""
        return self._static(schemas.RUNS)

    @cached_property
    def members(self) -> DataFrame:
        """Lookup results listing each cluster's cache nodes."""
        return self._static(schemas.GROUP_MEMBERS)

    @cached_property
    def selectors(self) -> DataFrame:
        """User-defined selectors for the series to export."""
        return self._static(schemas.SELECTORS)

    @cached_property
    def start_rules(self) -> DataFrame:
        """Rules mapping each cluster to the service whose deployment starts a test."""
        return self._static(schemas.START_RULES)

    @cached_property
    def archive(self) -> DataFrame:
        """Archived export files, one file per row."""
        return readers.read_export_archive(
            self.spark, *self.locate(schemas.EXPORT_ARCHIVE)
        )

    @cached_property
    def archive_runs(self) -> DataFrame:
        """Node type metadata for archived exports; empty if the table is missing."""
        if self.has(schemas.ARCHIVE_RUNS):
            return self._static(schemas.ARCHIVE_RUNS)
        return self.spark.createDataFrame([], schemas.ARCHIVE_RUNS.ddl)

    @cached_property
    def node_limits(self) -> DataFrame:
        """Network capacity per node type; falls back to the defaults if the table is missing."""
        if self.has(schemas.NODE_LIMITS):
            return self._static(schemas.NODE_LIMITS)
        return standard.node_limits(self.spark)

    @cached_property
    def dashboard_lines(self) -> DataFrame:
        """Chart line definitions; falls back to the default dashboard if the table is missing."""
        if self.has(schemas.DASHBOARD_LINES):
            return self._static(schemas.DASHBOARD_LINES)
        return standard.dashboard_lines(self.spark)

    def _find(self, table: InputTable) -> tuple[str, str] | None:
        path = f"{self.folder}/{table.name}"
        for extension, fmt in _FORMAT_BY_EXTENSION.items():
            if storage.exists(self.spark, path + extension):
                return path + extension, fmt
        return (path, "table") if is_table(self.spark, path) else None

    def _static(self, table: InputTable) -> DataFrame:
        return self._open(table).rows

    def _feed(self, table: InputTable) -> DataFrame:
        if not self._streaming:
            return self._open(table, **self._feed_options).rows
        path, fmt = self.locate(table)
        return readers.read_input(
            self.spark, table, path, fmt, True, **self._feed_options
        )

    def _open(self, table: InputTable, **options: str) -> ReadResult:
        with self._opening:
            if table not in self._readings:
                (path, fmt), check_parquet = self.locate(table), table in self._checked
                result = readers.open_input(
                    self.spark, table, path, fmt, check_parquet, **options
                )
                if result.counts and self._output_dir:
                    self._write_accounts(table, result.unreadable, result.counts)
                self._readings[table] = result
            return self._readings[table]

    def _write_accounts(
        self, table: InputTable, unreadable_df: DataFrame, counts: tuple[int, int]
    ) -> None:
        count_cols = (lit(count).cast("long") for count in counts)
        counts_df = self.spark.range(1, numPartitions=1).select(
            lit(table.name), *count_cols
        )
        audit_tables = {
            "unreadable_records": unreadable_df,
            "read_counts": counts_df.toDF("feed", "readable_lines", "unreadable_lines"),
        }
        for name, df in audit_tables.items():
            replace_partitions(
                df, f"{self._output_dir}/{name}", ["feed"], [f"feed={table.name}"]
            )
