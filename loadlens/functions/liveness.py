"""Liveness checks that determine from a snapshot whether a load service or cache is running.

A resource is considered live until a snapshot proves otherwise, because a missed leak costs more
than a false positive. Snapshots are passed as structs, with null meaning that none exists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    struct,
    when,
)

RESOURCE_KINDS = ("service", "cache")


def state_snapshot() -> Column:
    """Pack a ``resource_states`` row into a struct that sorts from oldest to newest."""
    return struct(
        "ts", "state_id", "lookup", "running_count", "desired_count", "status", "error"
    )


def is_live(kind: Column, state: Column) -> Column:
    """Return true unless the resource was not found or is a service with no running tasks."""
    is_idle_service = (
        (kind == "service") & (state.lookup == "found") & (state.running_count < 1)
    )
    return ~coalesce((state.lookup == "not_found") | is_idle_service, lit(False))


def format_state_detail(kind: Column, state: Column) -> Column:
    """Format a resource state as the one-line description used in teardown warnings."""
    is_service = kind == "service"
    found = state.lookup == "found"
    not_found = state.lookup == "not_found"
    service_detail = format_string(
        "running=%d desired=%d status=%s",
        state.running_count,
        state.desired_count,
        state.status,
    )
    return (
        when(state.isNull(), "describe_failed: no_snapshot")
        .when(not_found & is_service, "service_not_found")
        .when(not_found, "not_found")
        .when(found & is_service, service_detail)
        .when(found, concat(lit("status="), state.status))
        .otherwise(concat_ws("", lit("describe_failed: "), state.error))
    )
