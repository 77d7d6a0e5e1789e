"""Report read failures so that partial results are not mistaken for complete ones."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from loadlens.conventions import METRIC_ARTEFACTS
from loadlens.functions.liveness import RESOURCE_KINDS
from loadlens.functions.messages import is_json_object
from loadlens.functions.metrics import sample_rejection_reason
from loadlens.operators.artefacts import (
    join_logs_to_runs,
    join_samples_to_artefacts,
    build_standard_selectors,
)
from loadlens.operators.joins import WINDOW_COLUMNS, join_windows
from loadlens.operators.runs import with_export_window
from loadlens.operators.series import SAMPLE_COLUMNS
from loadlens.session import run_concurrently
from loadlens.sources import schemas
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint, resolve_output_folder

# The log artefacts whose messages are JSON.
JSON_ARTEFACTS = ("container_insights", "elasticache")
SOURCES = (*METRIC_ARTEFACTS, *JSON_ARTEFACTS, *RESOURCE_KINDS, "deployments")

_RUN_SOURCE_KEY = ["run_id", "source"]


def read_failure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the count and time range of failed records in each run's window, per source.

    Failures are invalid samples, messages that are not the expected JSON object, failed lookups,
    and deployment events without a name. The report is written to ``OUTPUT/read_failures`` and the
    failed records to ``OUTPUT/failed_records``. Unparseable lines cannot be attributed to a run and
    go to ``OUTPUT/unreadable_records``; ``OUTPUT/read_counts`` holds the line counts for each feed.
    A Parquet row with a missing or invalid required value also counts as unreadable.
    """
    output = resolve_output_folder(spark, output_dir, "read_failure_report")
    data = Telemetry(spark, data_dir, output, check_feeds=True)
    for feed in schemas.FEEDS:
        data.account_for(feed)

    checks = (
        partial(check, data)
        for check in (
            _check_samples,
            _check_log_messages,
            _check_lookups,
            _check_deployments,
        )
    )
    # Valid records collapse into one count per run and source; each distinct failure keeps a row.
    records = reduce(DataFrame.union, run_concurrently(spark, *checks))
    record_counts = checkpoint(
        records.groupBy(*_RUN_SOURCE_KEY, "failure").agg(count("*").alias("copies"))
    )
    is_failed = isnotnull("failure")
    write_report(
        record_counts.filter(is_failed).select(*_RUN_SOURCE_KEY, "failure.*", "copies"),
        f"{output}/failed_records",
    )

    totals = record_counts.groupBy(_RUN_SOURCE_KEY).agg(
        F.sum("copies").alias("records"),
        F.sum(when(is_failed, col("copies"))).alias("failed_records"),
        F.min("failure.ts").alias("first_failed_at"),
        F.max("failure.ts").alias("last_failed_at"),
    )
    status = (
        when(col("records") == 0, "empty")
        .when(col("failed_records") == col("records"), "failed")
        .when(col("failed_records") > 0, "partial")
        .otherwise("clean")
    )
    run_sources = data.runs.select(
        "run_id", explode(lit(list(SOURCES))).alias("source")
    )
    report = (
        run_sources.join(totals, _RUN_SOURCE_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
    )
    return write_report(report, f"{output}/read_failures")


def _check_samples(data: Telemetry) -> DataFrame:
    selectors = build_standard_selectors(data.runs, data.members)
    # Validate before joining, so valid samples carry only their timestamp and join keys.
    with_reason = data.samples.withColumn("reason", sample_rejection_reason())
    validated = with_reason.select(
        "ts", "namespace", "dimensions", _failure_column(*SAMPLE_COLUMNS)
    )
    joined = join_samples_to_artefacts(validated, data.runs, selectors)
    return joined.select("run_id", col("artefact").alias("source"), "failure")


def _check_log_messages(data: Telemetry) -> DataFrame:
    message = col("message")
    reason = when(message == "", "no_message").when(
        ~is_json_object(message), "malformed_json"
    )
    deliveries = join_logs_to_runs(data.logs, data.runs, JSON_ARTEFACTS)
    return _label_failures(
        deliveries, col("artefact"), reason, "event_id", "log_stream", "message"
    )


def _check_lookups(data: Telemetry) -> DataFrame:
    windows = with_export_window(data.runs).select(
        "run_id", "cluster_id", *WINDOW_COLUMNS
    )
    resources = data.states.filter(col("kind").isin(*RESOURCE_KINDS))
    snapshots = join_windows(resources, windows, ["cluster_id"])
    reason = when(~col("lookup").isin("found", "not_found"), "lookup_failed")
    return _label_failures(
        snapshots, col("kind"), reason, "state_id", "lookup", "error"
    )


def _check_deployments(data: Telemetry) -> DataFrame:
    services = data.start_rules.select("cluster_id", "service_arn")
    windows = with_export_window(data.runs).join(services, "cluster_id")
    service_events = data.events.withColumn(
        "service_arn", explode(array_distinct("resources"))
    )
    events = join_windows(
        service_events,
        windows.select("run_id", "service_arn", *WINDOW_COLUMNS),
        ["service_arn"],
    )
    reason = when(isnull("detail.event_name"), "no_event_name")
    return _label_failures(
        events, lit("deployments"), reason, "event_id", "detail_type", "resources"
    )


def _label_failures(
    df: DataFrame, source: Column, reason: Column, *record_columns: str
) -> DataFrame:
    """Return each record's run, source and nullable ``failure``, deduplicating redeliveries."""
    label_columns = [source.alias("source"), _failure_column(*record_columns)]
    with_reason = df.withColumn("reason", reason)
    if "event_id" in record_columns:
        return (
            with_reason.select("run_id", *label_columns, "event_id")
            .distinct()
            .drop("event_id")
        )
    return with_reason.select("run_id", *label_columns)


def _failure_column(*record_columns: str) -> Column:
    failure = struct("ts", "reason", to_json(struct(*record_columns)).alias("record"))
    return when(isnotnull("reason"), failure).alias("failure")
