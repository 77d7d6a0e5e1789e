"""Derive test runs from deployment events: match start events and decide which to admit.

A cluster has one shutdown deadline. A start is admitted if its service is running and the
deadline, if there is one, is at most a minute away; it then sets a new deadline. Each decision
therefore depends on the last admitted start, not on the previous event.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    struct,
    when,
)

from loadlens.conventions import DEFAULT_DURATION_MINUTES, VERIFY_GRACE_MINUTES
from loadlens.functions.times import (
    bucket_start,
    minutes_between,
    period_index,
    add_minutes,
)
from loadlens.operators.joins import lookup_join
from loadlens.operators.ordered import OrderedSlices
from loadlens.operators.resources import (
    with_state_as_of,
    teardown_messages,
    verify_teardown,
)
from loadlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

DECISION_COLUMNS = (
    "cluster_id",
    "event_id",
    "ts",
    "outcome",
    "shutdown_time",
    "verify_time",
)

# A new start can replace a deadline that is at most this many minutes away.
RESTART_MARGIN_MINUTES = 1


@dataclass(frozen=True)
class EventPattern:
    """The allowed values of each event field. The defaults match a completed deployment."""

    sources: Sequence[str] = ("aws.ecs",)
    detail_types: Sequence[str] = ("ECS Deployment State Change",)
    event_names: Sequence[str] = ("SERVICE_DEPLOYMENT_COMPLETED",)


def match_events(
    events: DataFrame, rules: DataFrame, pattern: EventPattern = EventPattern()
) -> DataFrame:
    """Join each delivery of an event that matches ``pattern`` to the rules on service ARN.

    Adds the rule's ``cluster_id``, and its ``duration`` and ``verify_delay`` in minutes.
    """
    service_events = events.filter(
        col("source").isin(list(pattern.sources))
        & col("detail_type").isin(list(pattern.detail_types))
        & col("detail.event_name").isin(list(pattern.event_names))
    ).select(
        "event_id",
        "ts",
        "ingested_at",
        explode(array_distinct("resources")).alias("service_arn"),
    )
    duration = coalesce("duration_minutes", lit(DEFAULT_DURATION_MINUTES)).cast("long")
    rule_settings = rules.select(
        "service_arn",
        "cluster_id",
        duration.alias("duration"),
        coalesce("verify_delay_minutes", duration + VERIFY_GRACE_MINUTES).alias(
            "verify_delay"
        ),
    )
    return lookup_join(service_events, rule_settings, ["service_arn"], "event_id").drop(
        "service_arn"
    )


def admit_starts(starts: DataFrame, states: DataFrame) -> DataFrame:
    """Deduplicate the starts from ``match_events`` and return ``DECISION_COLUMNS`` for each."""
    return apply_deadlines(validate_starts(starts.distinct(), states)).select(
        *DECISION_COLUMNS
    )


def validate_starts(starts: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``refusal``: the rejection reason based on the service state as of the start, or null."""
    state = col("state")
    rejection_reason = (
        when(state.lookup == "not_found", "service_not_found")
        .when(~state.lookup.eqNullSafe("found"), "lookup_failed")
        .when(least(state.running_count, state.desired_count) < 1, "not_running")
    )
    service_states = states.filter(col("kind") == "service")
    starts_with_state = with_state_as_of(
        starts.withColumn("kind", lit("service")), service_states, "ts"
    )
    return starts_with_state.withColumn("refusal", rejection_reason).drop(
        "kind", "state"
    )


def apply_deadlines(starts: DataFrame) -> DataFrame:
    """Add ``outcome`` to validated starts, plus ``shutdown_time`` and ``verify_time`` if admitted.

    Deadlines are whole minutes, so whether one blocks a start depends only on the start's minute.
    Starts are therefore reduced to one per cluster and minute before the sequential step: a single
    pass over sorted rows, bounded by the minutes in the time range, with the deadline as its state.
    """
    starts = starts.withColumn("minute", period_index("ts"))
    candidates = (
        starts.filter(col("refusal").isNull())
        .groupBy("cluster_id", "minute")
        .agg(F.min(struct("ts", "event_id", "duration")).alias("first"))
        .select(
            "cluster_id",
            "minute",
            "first.duration",
            col("first.event_id").alias("first_id"),
        )
        .repartition("cluster_id")
        .sortWithinPartitions("cluster_id", "minute")
    )
    unblocked_minutes = candidates.mapInArrow(
        _filter_unblocked_minutes, candidates.schema
    ).drop("duration")

    # A very short test's deadline is already within the restart margin, so it never blocks a start.
    never_blocks = col("duration") <= RESTART_MARGIN_MINUTES
    first_id = col("first_id")
    is_admitted = first_id.isNotNull() & ((col("event_id") == first_id) | never_blocks)
    outcome = coalesce(
        "refusal", when(is_admitted, "scheduled").otherwise("already_scheduled")
    )
    is_scheduled = col("outcome") == "scheduled"
    return (
        starts.join(unblocked_minutes, ["cluster_id", "minute"], "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "shutdown_time", when(is_scheduled, add_minutes("ts", col("duration")))
        )
        .withColumn(
            "verify_time", when(is_scheduled, add_minutes("ts", col("verify_delay")))
        )
        .drop("minute", "first_id")
    )


def get_latest_deadlines(decisions: DataFrame) -> DataFrame:
    """Return each cluster's latest shutdown and verify deadlines, truncated to the minute."""
    return (
        decisions.filter(col("outcome") == "scheduled")
        .groupBy("cluster_id")
        .agg(
            bucket_start(F.max("shutdown_time")).alias("shutdown_deadline"),
            bucket_start(F.max("verify_time")).alias("verify_deadline"),
        )
    )


def build_run_windows(decisions: DataFrame) -> DataFrame:
    """Sessionize admitted starts into runs. A start before the pending deadline extends the run.

    Returns ``cluster_id, first_event_id, started_at, starts, duration_minutes, export_time`` and
    ``verify_time``.
    """
    # Pre-aggregate starts by deadline. A start that is already due cannot be extended and gets its
    # own partition key (``lane``), so each window partition has at most one row per minute.
    deadline = bucket_start("shutdown_time")
    partition_key = when(deadline <= col("ts"), col("event_id"))
    starts_by_deadline = (
        decisions.filter(col("outcome") == "scheduled")
        .groupBy("cluster_id", partition_key.alias("lane"), deadline.alias("deadline"))
        .agg(
            F.min(struct("ts", "event_id")).alias("opener"),
            count("*").alias("starts"),
            F.max(minutes_between("ts", "shutdown_time")).alias("duration_minutes"),
            F.max("verify_time").alias("verify_time"),
        )
    )
    deadline_window = Window.partitionBy("cluster_id", "lane").orderBy("deadline")
    extends_run = col("opener.ts") < lag("deadline").over(deadline_window)
    return (
        starts_by_deadline.withColumn("opens", when(extends_run, 0).otherwise(1))
        .withColumn("run_number", F.sum("opens").over(deadline_window))
        .groupBy("cluster_id", "lane", "run_number")
        .agg(
            F.min("opener")["event_id"].alias("first_event_id"),
            F.min("opener")["ts"].alias("started_at"),
            F.sum("starts").alias("starts"),
            F.max("duration_minutes").alias("duration_minutes"),
            F.max("deadline").alias("export_time"),
            bucket_start(F.max("verify_time")).alias("verify_time"),
        )
        .drop("lane", "run_number")
    )


def build_run_notifications(decisions: DataFrame, states: DataFrame) -> DataFrame:
    """Return each ``notice`` and its ``due_at`` per admitted start (``cluster_id, event_id, ts``).

    A test emits ``started``, then ``complete`` at shutdown, and the results of its teardown check.
    The cluster's next admitted start cancels any deadlines that are still pending.
    """
    key_cols = ["cluster_id", "event_id", "ts"]
    admitted = decisions.filter(col("outcome") == "scheduled")
    newest_first = OrderedSlices.by_range(
        admitted, ["cluster_id"], [desc("ts"), desc("event_id")]
    )
    with_next_start = newest_first.running(
        inclusive=False, next_start=(F.min, col("ts"))
    ).rows

    def filter_uncancelled(deadline_col: str) -> DataFrame:
        with_due_at = with_next_start.withColumn("due_at", bucket_start(deadline_col))
        return with_due_at.filter(col("due_at") <= coalesce("next_start", "due_at"))

    verified = verify_teardown(
        filter_uncancelled("verify_time").select(*key_cols, "due_at"), states, "due_at"
    )
    return (
        verified.select(
            *key_cols, explode(teardown_messages()).alias("notice"), "due_at"
        )
        .union(
            filter_uncancelled("shutdown_time").select(
                *key_cols, lit("complete"), "due_at"
            )
        )
        .union(newest_first.rows.select(*key_cols, lit("started"), "ts"))
    )


def _filter_unblocked_minutes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan each cluster's minutes in order and keep those not blocked by a pending deadline."""
    current_cluster, deadline = None, 0
    for batch in batches:
        mask = []
        columns = (
            batch[name].to_pylist() for name in ("cluster_id", "minute", "duration")
        )
        for cluster_id, minute, duration in zip(*columns):
            mask.append(
                cluster_id != current_cluster
                or deadline <= minute + RESTART_MARGIN_MINUTES
            )
            if mask[-1]:
                current_cluster = cluster_id
                deadline = minute + duration
        yield batch.filter(mask)
