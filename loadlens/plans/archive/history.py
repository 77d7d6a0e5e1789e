"""Metric history across multiple exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, to_date

from loadlens.conventions import (
    CACHE_NAMESPACE,
    CACHE_HITS,
    METRIC_ARTEFACTS,
    CACHE_MISSES,
    NODE_DIMENSION,
)
from loadlens.functions.metrics import hit_rate_pct, coalesce_zero, value_for_metrics
from loadlens.functions.times import time_range_conditions
from loadlens.operators.joins import lookup_join
from loadlens.operators.runs import get_run_node_samples
from loadlens.plans.shared import open_archive
from loadlens.sources.archive import DATAPOINT_KEY, Archive, read_metric_records
from loadlens.sources.tables import (
    BATCH,
    get_next_batch_id,
    read_table,
    upsert,
    write_batch,
)
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder

_HISTORY_KEY = ("cluster_id", *DATAPOINT_KEY, "stat")
_FILE_RECORD_COLUMNS = ("day", *_HISTORY_KEY, "object_key", "export_time")


def archive_metrics_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_ends: Sequence[str | datetime] = ("2024-02-15",),
    archive_dir: str | None = None,
) -> DataFrame:
    """Merge overlapping metric files into ``OUTPUT/history``, keeping the latest export per key.

    Files are loaded in incremental batches, split by modification time at ``load_ends``.
    """
    archive = open_archive(Telemetry(spark, data_dir), archive_dir)
    output_path = resolve_output_folder(spark, output_dir, "archive_metrics_merge")
    for batch_predicate in time_range_conditions("last_modified", load_ends):
        batch_archive = replace(
            archive, objects=archive.objects.filter(batch_predicate)
        )
        history = merge_metric_files(batch_archive, output_path)
    return history.select(*_HISTORY_KEY, "value", "export_time", "files")


def merge_metric_files(archive: Archive, output_dir: str) -> DataFrame:
    """Upsert new and modified metric files into the history table and return it.

    Loaded files are tracked in the ``OUTPUT/loaded_files`` manifest. A rewritten file, e.g. from
    ``export_refresh``, replaces all its earlier records. The manifest is updated after the merge,
    so a failed batch is reprocessed on the next run. Unparseable records go to
    ``OUTPUT/unmerged_records``, under the current ``batch``.
    """
    spark = archive.objects.sparkSession
    manifest_path = f"{output_dir}/loaded_files"
    version_columns = ["object_key", "last_modified"]
    batch_id = get_next_batch_id(spark, manifest_path)
    manifest = read_table(
        spark, manifest_path, archive.objects.select(version_columns).schema
    )
    loaded_versions = manifest.groupBy("object_key").agg(
        F.max("last_modified").alias("loaded")
    )
    is_pending = isnull("loaded") | (col("last_modified") > col("loaded"))
    pending_files = archive.objects.join(loaded_versions, "object_key", "left").filter(
        is_pending
    )

    records, rejects = read_metric_records(
        replace(archive, objects=pending_files).lines(METRIC_ARTEFACTS)
    )
    records_with_day = records.withColumn("day", to_date("bucket"))
    changes = records_with_day.select(
        *_FILE_RECORD_COLUMNS, "value", lit(batch_id).alias(BATCH)
    )
    rewritten_files = pending_files.filter(isnotnull("loaded")).select("object_key")
    if not rewritten_files.isEmpty():
        parts = read_table(spark, f"{output_dir}/history_parts", changes.schema)
        stale_parts = lookup_join(
            parts.filter(col(BATCH) < batch_id),
            rewritten_files,
            ["object_key"],
            "bucket",
        )
        # A null value is a tombstone: it deletes the file's record unless this batch reinserts it.
        changes = changes.unionByName(
            stale_parts.drop("value"), allowMissingColumns=True
        )
    upsert(changes, f"{output_dir}/history", batch_id, _keep_latest_export)
    write_batch(rejects, f"{output_dir}/unmerged_records", batch_id, partition_by=())
    write_batch(
        pending_files.select(version_columns), manifest_path, batch_id, partition_by=()
    )
    return read_table(spark, f"{output_dir}/history")


def hit_rate_history(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Compute overall hit rates from samples for recent runs and from files for archived runs."""
    telemetry = Telemetry(spark, data_dir)
    export_key = ["export_ref", "cluster_id", "export_time"]

    runs = telemetry.runs.withColumn("export_ref", col("run_id").cast("string"))
    live = get_run_node_samples(
        telemetry.samples,
        runs,
        telemetry.members,
        [CACHE_HITS, CACHE_MISSES],
        carry=export_key,
    )

    dims_label = col("dimensions")
    archive = open_archive(telemetry, archive_dir)
    is_node_sum = (
        (col("namespace") == CACHE_NAMESPACE)
        & col("metric_name").isin(CACHE_HITS, CACHE_MISSES)
        & (col("stat") == "Sum")
        & dims_label.startswith(f"{NODE_DIMENSION}=")
        & ~dims_label.contains(";")
    )
    node_sums = read_metric_records(archive.lines(["cache_metrics"]), is_node_sum).rows
    archived = node_sums.withColumnRenamed("object_key", "export_ref")

    def sum_hits_and_misses(origin: str, df: DataFrame) -> DataFrame:
        return df.groupBy(lit(origin).alias("origin"), *export_key).agg(
            coalesce_zero(F.sum(value_for_metrics(CACHE_HITS))).alias("hits"),
            coalesce_zero(F.sum(value_for_metrics(CACHE_MISSES))).alias("misses"),
        )

    totals = sum_hits_and_misses("live", live).union(
        sum_hits_and_misses("archive", archived)
    )
    return totals.withColumn("hit_rate_pct", hit_rate_pct("hits", "misses"))


def _keep_latest_export(parts: DataFrame) -> DataFrame:
    # Repartition up front so both aggregations share one shuffle.
    by_file = parts.repartition("day", *_HISTORY_KEY).groupBy(*_FILE_RECORD_COLUMNS)
    latest_per_file = by_file.agg(F.max(struct(BATCH, "value"))["value"].alias("value"))
    latest_per_key = (
        latest_per_file.filter(isnotnull("value"))
        .groupBy("day", *_HISTORY_KEY)
        .agg(
            F.max(struct("export_time", "value")).alias("winner"),
            count("*").alias("files"),
        )
    )
    return latest_per_key.select("day", *_HISTORY_KEY, "winner.*", "files")
