"""Text search over live and archived logs, with context around each match."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from loadlens.conventions import LOG_ARTEFACTS
from loadlens.operators.joins import lookup_join
from loadlens.operators.ordered import SLICE_COLUMN, OrderedSlices
from loadlens.plans.shared import open_archive
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint

LOG_KEY = ["origin", "log_name", "log_stream"]


def log_search(
    spark: SparkSession,
    data_dir: str,
    terms: str | Sequence[str] = ("error", "warn"),
    context: int = 2,
    archive_dir: str | None = None,
) -> DataFrame:
    """Return log entries containing any of ``terms``, with ``context`` entries on either side.

    A live log is a stream of a log group, and its entries are whole messages. An archived log is a
    file in the ``export_archive`` table or under ``archive_dir``, and its entries are lines. Terms
    are matched literally, ignoring case for ASCII letters only. Consecutive entries share an
    ``excerpt_no``.
    """
    terms = [terms] if isinstance(terms, str) else list(terms)
    if not terms or context < 0:
        raise ValueError("Give at least one term, and a context of 0 or more entries")
    telemetry = Telemetry(spark, data_dir)
    is_match = col("entry").rlike("(?i)" + "|".join(map(re.escape, terms)))
    archived_entries = (
        open_archive(telemetry, archive_dir)
        .lines(LOG_ARTEFACTS)
        .select(
            lit("archive").alias("origin"),
            col("object_key").alias("log_name"),
            lit("").alias("log_stream"),
            col("line").alias("entry"),
            SLICE_COLUMN,
            "position",
        )
    )
    entries = _get_live_entries(telemetry.logs, is_match).unionByName(
        archived_entries, allowMissingColumns=True
    )
    excerpts = extract_excerpts(
        OrderedSlices(entries, LOG_KEY, ["position"]), is_match, context
    )
    return excerpts.select(
        *LOG_KEY, "position", "excerpt_no", "ts", is_match.alias("is_match"), "entry"
    )


def extract_excerpts(
    entries: OrderedSlices, is_match: Column, context: int
) -> DataFrame:
    """Return the rows within ``context`` rows of a match in their group, with an ``excerpt_no``.

    The input ``position`` must increase by one within each slice; in the output it is the 1-based
    row number within the group. Excerpts are computed per slice from the matching rows only, then
    joined back to the entries.
    """
    position = col("position")
    group_keys = list(entries.by)
    numbered = entries.renumbered("position").withColumn("position", position + 1)
    matches = checkpoint(
        numbered.filter(is_match).select(*group_keys, SLICE_COLUMN, "position")
    )
    with_previous = OrderedSlices(matches, group_keys, ["position"]).running(
        inclusive=False, last=(F.max, position)
    )
    starts_excerpt = when(position - col("last") <= 2 * context + 1, 0).otherwise(1)
    context_position = explode(sequence(position - context, position + context)).alias(
        "position"
    )
    excerpt_positions = with_previous.running(
        excerpt_no=(F.sum, starts_excerpt)
    ).rows.select(*group_keys, "excerpt_no", context_position)
    return lookup_join(
        numbered, excerpt_positions.distinct(), [*group_keys, "position"], "position"
    )


def _get_live_entries(logs: DataFrame, is_match: Column) -> DataFrame:
    """Return the deduplicated events of the logs that contain a match, in sorted slices."""
    log_keys = ["log_name", "log_stream"]
    order_cols = ["ts", "event_id"]
    deliveries = logs.withColumnsRenamed({"log_group": "log_name", "message": "entry"})
    matching_logs = deliveries.filter(is_match).select(log_keys).distinct()
    candidates = lookup_join(deliveries, matching_logs, log_keys, "event_id").select(
        *log_keys, *order_cols, "entry"
    )
    # Duplicate deliveries land in the same range partition, so distinct() needs no extra shuffle.
    events = candidates.repartitionByRange(*log_keys, *order_cols).distinct()
    sorted_events = events.sortWithinPartitions(*log_keys, *order_cols)
    metadata_cols = {"origin": lit("live"), "position": monotonically_increasing_id()}
    return OrderedSlices.of_partitions(
        sorted_events.withColumns(metadata_cols).drop("event_id"), log_keys, order_cols
    ).rows
