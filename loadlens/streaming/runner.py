"""Run a streaming query and incrementally maintain a table of its finalized results.

Files can arrive in any order, and Spark's built-in watermark would drop on-time rows from an
out-of-order file. Instead, each micro-batch is reduced to partial results and stored as a partition
of ``PATH_parts``. The batch operators derive results from these partials, and a result is written
to the table ``PATH`` once no on-time row is expected to change it. If such a row still arrives, the
affected day partitions are corrected.

Spark's checkpoint tracks completed batches. A replayed batch overwrites its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    greatest,
    least,
    lit,
    to_date,
    transform,
    unix_micros,
)
from pyspark.sql.types import StructType

from loadlens import storage
from loadlens.conventions import ALLOWED_LATENESS_MINUTES
from loadlens.functions.times import from_micros, add_minutes
from loadlens.sources.tables import (
    BATCH,
    DAY,
    read_table,
    replace_partitions,
    list_stored_days,
    write_batch,
)
from loadlens.sources.unreadable import UNREADABLE, split_unreadable

# Result: the latest event time that can affect it. Partial: the earliest result moment it affects.
MOMENT_COLUMN = "moment"
# Reads the stored partials from the given day onward, or all of them for ``None``.
PartsReader = Callable[[date | None], DataFrame]


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    path: str,
    trigger: str | None = None,
    keeps_unreadable: bool = False,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on each micro-batch to update the table ``path``.

    With a ``trigger`` such as ``"30 seconds"``, this blocks until the query is stopped. Malformed
    lines are written to ``PATH_unreadable``, unless ``keeps_unreadable`` is set, in which case
    ``process_batch`` handles them.
    """
    parent_dir, _, table_name = path.rpartition("/")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if UNREADABLE in batch_df.columns and not keeps_unreadable:
            read_result = split_unreadable(batch_df, f"{table_name}-input")
            write_batch(
                read_result.unreadable, f"{path}_unreadable", batch_id, partition_by=()
            )
            batch_df = read_result.rows
        process_batch(batch_df, batch_id)

    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    writer = (
        stream_df.writeStream.queryName(path)
        .foreachBatch(handle_batch)
        .trigger(**trigger_options)
    )
    query = writer.start(checkpointLocation=f"{parent_dir}/checkpoints/{table_name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not storage.exists(stream_df.sparkSession, path):
        handle_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), -1)


def latest_arrival() -> Column:
    """Return the max ingestion time aggregate, which partials use to track source progress."""
    return F.max("ingested_at").alias("latest_arrival")


def derive_by_day(
    merge: Callable[[DataFrame], DataFrame],
) -> Callable[[PartsReader, date | None], DataFrame]:
    """Build a ``derive`` function from a ``merge`` of partials with the same moment and day."""
    return lambda read_partials, first_day: merge(read_partials(first_day))


@dataclass(frozen=True)
class LiveTable:
    """An incrementally maintained table at ``path``.

    ``summarise(batch_df, batch_id)`` reduces a micro-batch to partial results.
    ``derive(read_partials, first_day)`` computes, from the stored partials, at least all results
    from that day onward. Partials and results have a ``moment`` timestamp and its date as ``day``.
    Partials also have the ``arrivals`` columns, which track the progress of each source.

    A result is finalized once every source has advanced ``lateness_minutes`` past its moment. A
    source that lags another by more than ``patience_minutes`` is treated as idle. Set ``chained``
    if a partial can also affect the results of later days. ``PATH_progress`` records the watermark
    up to which results were finalized after each batch.

    Set ``ranged`` if partials and results are already range-partitioned by time, to write them
    without another shuffle. Each result must then depend only on partials with the same moment,
    because only the partials being finalized are read.
    """

    path: str
    summarise: Callable[[DataFrame, int], DataFrame]
    derive: Callable[[PartsReader, date | None], DataFrame]
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES
    chained: bool = False
    arrivals: Sequence[str] = ("latest_arrival",)
    patience_minutes: int = 0
    ranged: bool = False

    def follow(
        self,
        stream_df: DataFrame,
        trigger: str | None = None,
        keeps_unreadable: bool = False,
    ) -> DataFrame:
        """Run the stream and return both finalized and provisional results."""
        spark = stream_df.sparkSession
        run_stream(
            stream_df, partial(self._apply, spark), self.path, trigger, keeps_unreadable
        )
        watermark = F.max("finished_until")
        progress_df = read_table(spark, f"{self.path}_progress", self._progress_schema)
        watermark_us, watermark_day = progress_df.agg(
            unix_micros(watermark), to_date(watermark)
        ).first()
        is_finalized = (col(MOMENT_COLUMN) < from_micros(watermark_us)).eqNullSafe(True)
        partials = read_table(spark, f"{self.path}_parts")

        def read_partials(since: date | None) -> DataFrame:
            return partials.filter(col(DAY) >= since) if since else partials

        results = self.derive(read_partials, watermark_day)
        finalized = read_table(spark, self.path, results.schema)
        return finalized.filter(is_finalized).union(results.filter(~is_finalized))

    @property
    def _progress_schema(self) -> StructType:
        timestamp_cols = ["finished_until", *self.arrivals]
        return StructType.fromDDL(
            ", ".join(f"{name} timestamp" for name in timestamp_cols)
        )

    def _apply(self, spark: SparkSession, batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = {DAY: to_date(MOMENT_COLUMN), BATCH: lit(batch_id)}
        partials_path = f"{self.path}_parts"
        new_partials = self.summarise(batch_df, batch_id).withColumns(partition_cols)
        batch_days = write_batch(
            new_partials, partials_path, batch_id, rebalance=not self.ranged
        )

        @cache
        def read_partials(since: date | None) -> DataFrame:
            selected_days = since and [
                day
                for day in list_stored_days(spark, partials_path)
                if day >= str(since)
            ]
            return read_table(spark, partials_path, new_partials.schema, selected_days)

        batch_partials = read_partials(
            date.fromisoformat(batch_days[0]) if batch_days else date.max
        ).filter(col(BATCH) == batch_id)
        progress = self._advance(batch_partials, batch_id)
        moment_col = col(MOMENT_COLUMN)
        day_col = col(DAY)

        def derive_finalized(condition: Column) -> DataFrame:
            is_due = condition & (moment_col < from_micros(progress.finished_until))
            reader = (
                (lambda since: read_partials(since).filter(is_due))
                if self.ranged
                else read_partials
            )
            return self.derive(reader, progress.first_day).filter(is_due)

        if progress.before is None or progress.first >= progress.before:
            is_new = (
                lit(True)
                if progress.before is None
                else moment_col >= from_micros(progress.before)
            )
            write_batch(
                derive_finalized(is_new), self.path, batch_id, rebalance=not self.ranged
            )
        else:
            is_affected_day = day_col.isin(batch_days) | (
                day_col >= to_date(from_micros(progress.before))
            )
            needs_recompute = (
                day_col >= progress.first_day if self.chained else is_affected_day
            )
            self._correct(derive_finalized(needs_recompute), needs_recompute, batch_id)

        progress_cols = (
            from_micros(progress[name]).alias(name)
            for name in self._progress_schema.names
        )
        progress_df = spark.range(1, numPartitions=1).select(*progress_cols)
        write_batch(
            progress_df,
            f"{self.path}_progress",
            batch_id,
            partition_by=(),
            rebalance=False,
        )

    def _advance(self, partials: DataFrame, batch_id: int) -> Row:
        """Return the watermark and source progress after this batch, in epoch microseconds.

        The row also holds the previous watermark (``before``), the earliest moment whose results
        may have changed (``first``), and that moment's date (``first_day``).
        """
        spark = partials.sparkSession
        previous_path = f"{self.path}_progress/{BATCH}={batch_id - 1}"
        combined_df = read_table(
            spark, previous_path, self._progress_schema
        ).unionByName(partials, True)
        latest_arrivals = array(*map(F.max, self.arrivals))
        previous_watermark = F.max("finished_until")
        idle_cutoff = add_minutes(array_max(latest_arrivals), -self.patience_minutes)
        min_progress = array_min(
            transform(latest_arrivals, lambda arrival: greatest(arrival, idle_cutoff))
        )
        timestamps = {
            "finished_until": greatest(
                add_minutes(min_progress, -self.lateness_minutes), previous_watermark
            ),
            **{name: F.max(name) for name in self.arrivals},
            "before": previous_watermark,
            "first": least(F.min(MOMENT_COLUMN), previous_watermark),
        }
        micros_cols = (unix_micros(ts).alias(name) for name, ts in timestamps.items())
        return combined_df.agg(
            *micros_cols, to_date(timestamps["first"]).alias("first_day")
        ).first()

    def _correct(
        self, finalized: DataFrame, needs_recompute: Column, batch_id: int
    ) -> None:
        """Append new results, rewriting only the day partitions that contain stale rows."""
        recomputed = storage.checkpoint(finalized)
        schema = recomputed.withColumn(BATCH, lit(batch_id)).schema
        previous_batches = read_table(
            recomputed.sparkSession, self.path, schema
        ).filter(col(BATCH) < batch_id)
        existing = previous_batches.filter(needs_recompute).drop(BATCH)
        stale_days = [
            day
            for (day,) in existing.subtract(recomputed).select(DAY).distinct().collect()
        ]
        updates = recomputed.subtract(
            existing.filter(~col(DAY).isin(stale_days))
        ).withColumn(BATCH, lit(batch_id))
        partition_globs = [
            f"{DAY}=*/{BATCH}={batch_id}",
            *(f"{DAY}={day}/{BATCH}=*" for day in stale_days),
        ]
        replace_partitions(updates, self.path, [DAY, BATCH], partition_globs)
