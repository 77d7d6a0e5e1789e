"""Maintain tables incrementally with batch upserts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    map_entries,
    struct,
    to_date,
    when,
)

from loadlens.functions.times import time_range_conditions
from loadlens.operators.resources import RESOURCE_KEY
from loadlens.operators.series import (
    PER_SAMPLE_COLUMNS,
    SAMPLE_COLUMNS,
    filter_valid_samples,
)
from loadlens.operators.shuffles import unpack
from loadlens.operators.stats import (
    MEASURES,
    TIME_CHUNK_COLUMNS,
    datapoint_columns,
    compute_period_stats,
    rollup_period,
    repartition_samples,
    spread_stats,
)
from loadlens.session import overriding
from loadlens.sources import reports
from loadlens.sources.tables import read_table, upsert, write_batch
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import Folder, checkpoint, exists, resolve_output_folder

_STATE_FIELDS = ("lookup", "running_count", "desired_count", "status")
# Let each task write to several day partitions at once, so that it need not sort its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Maps each day to the row count and checksum of a batch's samples.
DayFingerprints = dict[date, str]


def minute_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_ends: Sequence[str | datetime] = ("2024-03-19", "2024-04-01"),
) -> DataFrame:
    """Build ``OUTPUT/minute_stats`` from batches of samples, split by arrival at ``batch_ends``.

    Late samples correct the minutes that they belong to. ``OUTPUT/minute_stats_batches`` records
    what each batch held on each day. Where that no longer holds, because samples were added,
    replaced or removed or the batches are cut differently, the day is built again. Returns the
    final table. To keep statistics for longer than their samples, call ``upsert_minute_stats`` with
    each new batch instead.
    """
    output = resolve_output_folder(spark, output_dir, "minute_stats_upsert")
    path = f"{output}/minute_stats"
    samples = filter_valid_samples(Telemetry(spark, data_dir, output).samples)
    batch_filters = dict(
        enumerate(time_range_conditions("ingested_at", batch_ends), start=1)
    )
    batch_column = coalesce(
        *(when(condition, batch) for batch, condition in batch_filters.items())
    )
    applied = _read_applied_batches(spark, path)
    fingerprints = (
        _compute_batch_fingerprints(
            samples.filter(batch_column.isin(list(applied))), batch_column
        )
        if applied
        else {}
    )
    for batch in sorted({*batch_filters, *applied}):
        batch_samples = samples.filter(batch_filters.get(batch, lit(False)))
        _apply(
            path,
            batch_samples,
            batch,
            fingerprints[batch] if applied[batch] else None,
            applied[batch],
        )
    return read_table(spark, path).select(*datapoint_columns(), *MEASURES, "last_batch")


def upsert_minute_stats(path: str, samples: DataFrame, batch: int) -> None:
    """Upsert one numbered batch into the table at ``path``, rewriting only the affected days.

    Reapplying a batch is a no-op. Reusing a batch id with different samples raises ``ValueError``.
    """
    valid_samples = filter_valid_samples(samples)
    applied = _read_applied_batches(samples.sparkSession, path)[batch]
    fingerprints = (
        _compute_batch_fingerprints(valid_samples, lit(batch))[batch]
        if applied
        else None
    )
    if applied and applied != fingerprints:
        raise ValueError(f"Batch {batch} was applied with other samples")
    _apply(path, valid_samples, batch, fingerprints, applied)


def _compute_batch_fingerprints(
    samples: DataFrame, batch: Column
) -> dict[int, DayFingerprints]:
    row = struct(*SAMPLE_COLUMNS).withField("dimensions", map_entries("dimensions"))
    fingerprint = concat_ws(":", F.count("*"), F.sum(F.hash(row)))
    daily_fingerprints = (
        samples.withColumn("batch", batch)
        .groupBy("batch", to_date("ts"))
        .agg(fingerprint)
    )
    return _group_by_batch(daily_fingerprints.collect())


def _read_applied_batches(spark: SparkSession, path: str) -> dict[int, DayFingerprints]:
    if not exists(spark, f"{path}_batches"):
        return _group_by_batch([])
    return _group_by_batch(
        read_table(spark, f"{path}_batches").select("batch", "day", "held").collect()
    )


def _group_by_batch(
    days: Sequence[tuple[int, date, str]],
) -> dict[int, DayFingerprints]:
    fingerprints = defaultdict(dict)
    for batch, day, fingerprint in days:
        fingerprints[batch][day] = fingerprint
    return fingerprints


def _repartition_and_fingerprint(
    samples_with_day: DataFrame, batch: int
) -> tuple[DataFrame, DayFingerprints]:
    """Repartition a batch's samples by day and compute its fingerprints in a single scan."""
    fingerprints = {}

    def checkpoint_and_fingerprint(packed: DataFrame) -> DataFrame:
        checkpointed = checkpoint(packed)
        fingerprints.update(
            _compute_batch_fingerprints(
                unpack(checkpointed, PER_SAMPLE_COLUMNS), lit(batch)
            )[batch]
        )
        return checkpointed.filter(col("day").isNotNull()).drop("ingested_at")

    return (
        repartition_samples(
            samples_with_day, by=["day"], keep=checkpoint_and_fingerprint
        ),
        fingerprints,
    )


def _find_multi_batch_days(spark: SparkSession, path: str) -> list[str]:
    """Return the days that have partitions from more than one batch."""
    partitions = Folder(spark, f"{path}_parts").matching("day=*/batch=*")
    batch_counts = Counter(
        name.removeprefix("day=").partition("/")[0] for name in partitions
    )
    return [day for day, count in batch_counts.items() if count > 1]


def _apply(
    path: str,
    samples: DataFrame,
    batch: int,
    held: DayFingerprints | None,
    applied: DayFingerprints,
) -> None:
    """Upsert the days whose current fingerprints (``held``) differ from the ``applied`` ones.

    ``held`` is None for a new batch.
    """

    def merge_stats(stats: DataFrame) -> DataFrame:
        # Each batch has one row per series and minute, so single-batch days need no re-aggregation.
        is_multi_batch_day = (
            col("day").cast("string").isin(_find_multi_batch_days(spark, path))
        )
        repartitioned = spread_stats(stats.filter(is_multi_batch_day), by=["day"])
        merged = rollup_period(
            repartitioned,
            60,
            ["day", *TIME_CHUNK_COLUMNS],
            [F.max("batch").alias("last_batch")],
        )
        single_batch_stats = stats.filter(~is_multi_batch_day).withColumnRenamed(
            "batch", "last_batch"
        )
        return merged.drop(*TIME_CHUNK_COLUMNS).unionByName(single_batch_stats)

    spark = samples.sparkSession
    samples_with_day = samples.withColumn("day", to_date("ts"))
    is_new = held is None
    if is_new:
        repartitioned, held = _repartition_and_fingerprint(samples_with_day, batch)
    changed_days = {day for day, _ in held.items() ^ applied.items()}
    if changed_days or not exists(spark, path):
        if not is_new:
            repartitioned = repartition_samples(
                samples_with_day.filter(col("day").isin(changed_days)), by=["day"]
            )
        partial_stats = compute_period_stats(
            repartitioned, by=["day", *TIME_CHUNK_COLUMNS]
        ).drop(*TIME_CHUNK_COLUMNS)
        # No rebalance needed: both aggregates and the stored parts are already partitioned by day.
        with overriding(spark, _CONCURRENT_WRITER_SETTINGS):
            upsert(
                partial_stats,
                path,
                batch,
                merge_stats,
                list(map(str, changed_days)),
                rebalance=False,
            )
        batch_metadata = {
            "day": pa.array(list(held), "date32"),
            "held": pa.array(held.values(), "string"),
        }
        write_batch(
            spark.createDataFrame(pa.table(batch_metadata)),
            f"{path}_batches",
            batch,
            (),
        )


def current_state_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_before: str | datetime = "2024-03-19",
) -> DataFrame:
    """Build ``OUTPUT/current_state`` from recent snapshots first, then backfill the older ones."""
    output = resolve_output_folder(spark, output_dir, "current_state_upsert")
    states = Telemetry(spark, data_dir, output).states
    for batch_filter in reversed(time_range_conditions("ts", [backfill_before])):
        current = upsert_current_state(
            f"{output}/current_state", states.filter(batch_filter)
        )
    return current.select(
        *RESOURCE_KEY, "state_id", "ts", *_STATE_FIELDS, "last_found_at"
    )


def upsert_current_state(path: str, states: DataFrame) -> DataFrame:
    """Upsert each resource's latest snapshot at ``path``. Idempotent and order-independent."""
    found_at = when(col("lookup") == "found", col("ts")).alias("last_found_at")
    snapshots = states.select(*RESOURCE_KEY, "ts", "state_id", *_STATE_FIELDS, found_at)
    if (existing := reports.load(states.sparkSession, path)) is not None:
        snapshots = snapshots.unionByName(existing)
    latest = snapshots.groupBy(*RESOURCE_KEY).agg(
        F.max(struct("ts", "state_id", *_STATE_FIELDS)).alias("state"),
        F.max("last_found_at").alias("last_found_at"),
    )
    return reports.write_report(
        latest.select(*RESOURCE_KEY, "state.*", "last_found_at"), path
    )
