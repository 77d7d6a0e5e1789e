"""Streaming admission control for test start events.

Micro-batches only collect start events, which are a small fraction of all events. The batch
admission logic is then rerun for the clusters with new data. Unlike streaming state keyed by
cluster, this distributes a skewed cluster's start events across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loadlens.conventions import ALLOWED_LATENESS_MINUTES
from loadlens.functions.times import is_late
from loadlens.operators.admission import (
    DECISION_COLUMNS,
    apply_deadlines,
    match_events,
    validate_starts,
)
from loadlens.operators.ordered import top_n_per_group
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint, resolve_output_folder
from loadlens.streaming.runner import (
    MOMENT_COLUMN,
    LiveTable,
    PartsReader,
    latest_arrival,
)


def stream_start_admission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
    **source_options: str,
) -> DataFrame:
    """Admit or reject start events as they arrive, in event-time order.

    A decision is provisional until no earlier start can still arrive on time, and is then appended
    to ``OUTPUT/decisions``. Both provisional and finalized decisions are returned. If an
    out-of-order file later delivers an earlier start, that cluster's decisions are corrected.
    """
    events = Telemetry(spark, data_dir, streaming=True, **source_options).events
    path = f"{resolve_output_folder(spark, output_dir, 'stream_start_admission')}/decisions"

    def load_rules_and_states() -> tuple[DataFrame, DataFrame]:
        static_data = Telemetry(spark, data_dir)
        return static_data.start_rules, static_data.states

    return stream_admit_starts(
        events, load_rules_and_states, path, lateness_minutes, trigger
    )


def stream_admit_starts(
    events: DataFrame,
    load_rules_and_states: Callable[[], tuple[DataFrame, DataFrame]],
    path: str,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger: str | None = None,
) -> DataFrame:
    """Apply the ``stream_start_admission`` logic to any stream of deployment events.

    Each start is validated against the rules and snapshots available at its first delivery.
    """

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df, (rules, states) = checkpoint(batch_df), load_rules_and_states()
        starts = match_events(batch_df, rules).distinct()
        cluster_states = states.join(
            starts.select("cluster_id").distinct(), "cluster_id", "left_semi"
        )
        rejection_reason = when(is_late(lateness_minutes), "late").otherwise(
            col("refusal")
        )
        validated = validate_starts(starts, cluster_states).withColumn(
            "refusal", rejection_reason
        )
        # Every event advances the watermark, even if it matches no start rule.
        heartbeat = (
            batch_df.agg(latest_arrival())
            .dropna()
            .withColumn(MOMENT_COLUMN, col("latest_arrival"))
        )
        return validated.withColumn(MOMENT_COLUMN, col("ts")).unionByName(
            heartbeat, allowMissingColumns=True
        )

    def compute_decisions(
        read_partials: PartsReader, first_day: date | None
    ) -> DataFrame:
        clusters = read_partials(first_day).select("cluster_id").distinct()
        history = read_partials(None).join(clusters, "cluster_id", "left_semi")
        starts = top_n_per_group(history, ["cluster_id", "event_id"], ["batch"], 1)
        return apply_deadlines(starts).select(*DECISION_COLUMNS, MOMENT_COLUMN, "day")

    table = LiveTable(
        path, compute_partials, compute_decisions, lateness_minutes, chained=True
    )
    return table.follow(events, trigger).select(*DECISION_COLUMNS)
