"""Incrementally ingest raw sample and log files into tables partitioned by day.

Files are loaded in numbered batches. Once their rows are written, a manifest records each file's
path, size and modification time. A rerun therefore repeats at most one unfinished batch, loads only
new files, and fails if a previously loaded file has changed. The output folder can be used as the
data folder of other jobs, which then benefit from partition pruning by day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from loadlens import storage
from loadlens.functions.metrics import sample_rejection_reason
from loadlens.functions.times import is_late
from loadlens.operators.shuffles import range_partition, total_bytes
from loadlens.operators.stats import TIME_CHUNK_COLUMNS, repartition_samples
from loadlens.session import run_concurrently
from loadlens.sources import schemas
from loadlens.sources.input_files import scan_files
from loadlens.sources.readers import open_input, read_metric_samples
from loadlens.sources.tables import get_next_batch_id, read_table, upsert, write_batch
from loadlens.sources.telemetry import Telemetry
from loadlens.sources.unreadable import ReadResult

FILES_PER_BATCH = 10_000

_EVENT_COLUMNS = ("event_id", "ts", "day", "log_group", "log_stream", "message")
_STORED_EVENT_COLUMNS = (*_EVENT_COLUMNS, "timestamp_ms", "ingested_ms", "ingested_at")
_FILE_KEY = ["path", "length", "modificationTime"]


class InputChangedError(RuntimeError):
    """Raised when an input file has been modified since it was loaded."""


def metric_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load valid samples into ``OUTPUT/metric_samples`` and the rest into a quarantine.

    Returns how many stored rows got each verdict, per day and namespace, and how many came late.
    Lines that are ``unreadable`` have neither a day nor a namespace. An empty namespace is stored
    in Spark's folder for null; the library's readers give it back as empty.
    """
    output = storage.resolve_output_folder(spark, output_dir, "metric_ingest")
    samples_path = f"{output}/metric_samples"
    quarantine_path = f"{output}/quarantined_samples"

    def load_batch(read_result: ReadResult, batch_id: int) -> None:
        validated = read_result.rows.withColumns(
            {"day": to_date("ts"), "reason": sample_rejection_reason()}
        )
        valid = validated.filter(isnull("reason")).drop("reason")
        invalid = validated.filter(isnotnull("reason")).unionByName(
            read_result.unreadable, True
        )
        # Repartition first: each task sorts its output, and one Parquet split can hold gigabytes.
        partition_columns = ["day", "namespace"]
        repartitioned = repartition_samples(valid, by=partition_columns).drop(
            *TIME_CHUNK_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: write_batch(
                repartitioned,
                samples_path,
                batch_id,
                partition_columns,
                rebalance=False,
            ),
            lambda: write_batch(
                invalid.drop("feed"), quarantine_path, batch_id, partition_by=()
            ),
        )

    data = Telemetry(spark, data_dir)
    manifest_path = f"{output}/loaded_sample_files"
    _load_new_files(
        data, schemas.METRIC_SAMPLES, manifest_path, files_per_batch, load_batch
    )
    accepted = read_metric_samples(spark, samples_path, "table").withColumn(
        "verdict", lit("accepted")
    )
    rejection_reason = when(isnull("raw_record"), col("reason")).otherwise("unreadable")
    rejected = read_table(spark, quarantine_path).withColumn(
        "verdict", rejection_reason
    )
    return (
        accepted.unionByName(rejected, True)
        .groupBy("day", "namespace", "verdict")
        .agg(count("*").alias("samples"), count_if(is_late()).alias("late_samples"))
    )


def log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load deduplicated log events, with their delivery counts, into ``OUTPUT/log_events``.

    Returns the stored events. Unreadable records go to ``OUTPUT/quarantined_logs``.
    """
    output = storage.resolve_output_folder(spark, output_dir, "log_ingest")
    events_path = f"{output}/log_events"
    quarantine_path = f"{output}/quarantined_logs"

    def repartition_by_day(deliveries: DataFrame) -> DataFrame:
        return range_partition(deliveries, ["day", "event_id"], total_bytes(deliveries))

    def deduplicate(deliveries: DataFrame) -> DataFrame:
        # A single shuffle both co-locates duplicates and partitions the rows by day.
        repartitioned = repartition_by_day(deliveries)
        return repartitioned.groupBy(*_STORED_EVENT_COLUMNS).agg(
            count("*").alias("deliveries")
        )

    def load_batch(read_result: ReadResult, batch_id: int) -> None:
        deliveries = repartition_by_day(
            read_result.rows.withColumn("day", to_date("ts"))
        )
        run_concurrently(
            spark,
            lambda: upsert(
                deliveries, events_path, batch_id, deduplicate, rebalance=False
            ),
            lambda: write_batch(
                read_result.unreadable, quarantine_path, batch_id, partition_by=()
            ),
        )

    data = Telemetry(spark, data_dir)
    manifest_path = f"{output}/loaded_log_files"
    _load_new_files(
        data, schemas.LOG_EVENTS, manifest_path, files_per_batch, load_batch
    )
    return read_table(spark, events_path).select(*_EVENT_COLUMNS, "deliveries")


def _load_new_files(
    data: Telemetry,
    table: schemas.InputTable,
    manifest_path: str,
    files_per_batch: int,
    load_batch: Callable[[ReadResult, int], None],
) -> None:
    spark, (path, fmt) = data.spark, data.locate(table)
    listing, scan_options = scan_files(spark, table, path, "binaryFile")
    # Setting basePath preserves partition columns when reading individual files.
    files = listing.select(_FILE_KEY)
    options = scan_options or {"basePath": path}
    while True:
        loaded_files = read_table(spark, manifest_path, files.schema)
        new_files = files.join(loaded_files, _FILE_KEY, "left_anti")
        if changed_file := new_files.join(loaded_files, "path", "left_semi").first():
            raise InputChangedError(
                f"{changed_file.path} changed after it was loaded; use a new folder"
            )

        batch_files, batch_id = new_files.orderBy("path").limit(
            files_per_batch
        ), get_next_batch_id(spark, manifest_path)
        paths = [storage.literal(file.path) for file in batch_files.collect()]
        if paths or not storage.exists(spark, manifest_path):
            load_batch(
                open_input(
                    spark, table, paths or path, fmt, check_parquet=True, **options
                ),
                batch_id,
            )
            write_batch(
                batch_files, manifest_path, batch_id, partition_by=(), rebalance=False
            )
        if len(paths) < files_per_batch:
            return
