"""Derive the status of a cluster's load service and cache from state snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from loadlens.functions.liveness import (
    RESOURCE_KINDS,
    is_live,
    state_snapshot,
    format_state_detail,
)
from loadlens.functions.times import add_minutes
from loadlens.operators.joins import join_windows
from loadlens.operators.ordered import as_of_join

RESOURCE_KEY = ("cluster_id", "kind")


def classify_resources(states: DataFrame) -> DataFrame:
    """Filter to service and cache snapshots, and add ``is_running`` and ``detail``."""
    kind = col("kind")
    return states.filter(kind.isin(*RESOURCE_KINDS)).withColumns(
        {
            "is_running": is_live(kind, state_snapshot()),
            "detail": format_state_detail(kind, state_snapshot()),
        }
    )


def deduplicate_snapshots(states: DataFrame) -> DataFrame:
    """Keep the snapshot with the greatest ``state_id`` for each resource and timestamp."""
    latest_df = states.groupBy(*RESOURCE_KEY, "ts").agg(
        F.max(state_snapshot()).alias("state")
    )
    return latest_df.select(*RESOURCE_KEY, "state.*")


def with_state_as_of(df: DataFrame, states: DataFrame, time_col: str) -> DataFrame:
    """Add ``state``, the resource's latest snapshot at or before ``time_col``, or null if none."""
    return as_of_join(df, states, RESOURCE_KEY, time_col, state=state_snapshot())


def expand_run_resources(runs: DataFrame) -> DataFrame:
    """Explode each run into two rows, one per resource ``kind``."""
    return runs.withColumn("kind", explode(lit(list(RESOURCE_KINDS))))


def join_states_to_runs(
    states: DataFrame, runs: DataFrame, start_col: str, hours: int
) -> DataFrame:
    """Join each ``run_id`` to its cluster's resource snapshots within ``hours`` after ``start_col``."""
    windows = runs.select(
        "run_id",
        "cluster_id",
        col(start_col).alias("window_start"),
        add_minutes(start_col, 60 * hours).alias("window_end"),
    )
    resource_states = states.filter(col("kind").isin(*RESOURCE_KINDS))
    return join_windows(resource_states, windows, ["cluster_id"], slot_s=3600 * hours)


def verify_teardown(
    runs: DataFrame, states: DataFrame, time_col: str = "verify_time"
) -> DataFrame:
    """Add ``service_live, service_detail, cache_live, cache_detail`` as of ``time_col``.

    The rows of ``runs`` must be distinct.
    """
    kind, state = col("kind"), col("state")
    status_exprs = {
        "live": is_live(kind, state),
        "detail": format_state_detail(kind, state),
    }
    run_states = with_state_as_of(expand_run_resources(runs), states, time_col)
    return run_states.groupBy(runs.columns).agg(
        *(
            F.max(when(kind == resource, expr)).alias(f"{resource}_{name}")
            for resource in RESOURCE_KINDS
            for name, expr in status_exprs.items()
        )
    )


def teardown_messages() -> Column:
    """Build the messages for a ``verify_teardown`` row: a warning per live resource, or ``ok``."""
    service_live = col("service_live")
    cache_live = col("cache_live")
    messages = array(
        when(service_live, "service_running"),
        when(cache_live, "cache_running"),
        when(~service_live & ~cache_live, "ok"),
    )
    return array_compact(messages)
