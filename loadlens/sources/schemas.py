"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class InputTable:
    """An input table's name, DDL schema and required columns.

    A record missing a ``required`` value is unreadable. ``epoch_millis`` lists the columns that
    store timestamps as epoch milliseconds.
    """

    name: str
    ddl: str
    required: tuple[str, ...]
    epoch_millis: tuple[str, ...] = ()

    @cached_property
    def fields(self) -> StructType:
        """The schema parsed from ``ddl``. Requires an active SparkSession."""
        return StructType.fromDDL(self.ddl)


METRIC_SAMPLES = InputTable(
    "metric_samples",
    """ts timestamp, namespace string, metric_name string, dimensions map<string,string>,
    value double, unit string, ingested_at timestamp""",
    required=("ts", "namespace", "ingested_at"),
)

LOG_EVENTS = InputTable(
    "log_events",
    """event_id bigint, timestamp_ms bigint, log_group string, log_stream string, message string,
    ingested_ms bigint""",
    required=("event_id", "timestamp_ms", "log_group", "ingested_ms"),
    epoch_millis=("timestamp_ms", "ingested_ms"),
)

LIFECYCLE_EVENTS = InputTable(
    "lifecycle_events",
    """event_id bigint, ts timestamp, source string, detail_type string, resources array<string>,
    detail struct<event_name:string>, ingested_at timestamp""",
    required=("event_id", "ts", "source", "detail_type", "ingested_at"),
)

RESOURCE_STATES = InputTable(
    "resource_states",
    """state_id bigint, ts timestamp, cluster_id string, kind string, lookup string,
    running_count int, desired_count int, status string, error string""",
    required=("state_id", "ts", "cluster_id", "kind", "lookup"),
)

FEEDS = (METRIC_SAMPLES, LOG_EVENTS, LIFECYCLE_EVENTS, RESOURCE_STATES)

RUNS = InputTable(
    "runs",
    """run_id bigint, cluster_id string, node_type string, duration_minutes int,
    export_time timestamp, verify_time timestamp, prefix string, log_groups map<string,string>,
    retention_days int, team string, engine string, engine_version string, shards int,
    replicas int, tls boolean, task_count int, task_cpu int, thread_count int, client_count int,
    request_depth int, data_size int, set_get_ratio string, key_pattern string""",
    required=("run_id", "cluster_id", "node_type", "export_time"),
)

GROUP_MEMBERS = InputTable(
    "group_members",
    "cluster_id string, member_clusters array<string>",
    required=("cluster_id",),
)

SELECTORS = InputTable(
    "selectors",
    """selector_id bigint, run_id bigint, artefact string, namespace string,
    dimensions map<string,string>, metric_names array<string>""",
    required=("selector_id", "run_id", "artefact", "namespace"),
)

START_RULES = InputTable(
    "start_rules",
    "cluster_id string, service_arn string, duration_minutes int, verify_delay_minutes int",
    required=("cluster_id", "service_arn"),
)

EXPORT_ARCHIVE = InputTable(
    "export_archive",
    "object_key string, last_modified timestamp, body string",
    required=("object_key", "last_modified", "body"),
)

ARCHIVE_RUNS = InputTable(
    "archive_runs",
    "record_id bigint, cluster_id string, export_time timestamp, node_type string",
    required=("record_id", "cluster_id", "export_time"),
)

NODE_LIMITS = InputTable(
    "node_limits",
    "node_type string, limit_mb_per_s double, limit_gbps double",
    required=("node_type", "limit_mb_per_s", "limit_gbps"),
)

DASHBOARD_LINES = InputTable(
    "dashboard_lines",
    """line_name string, panel string, namespace string, series_level string,
    metric_names array<string>, formula string, period_s int""",
    required=("line_name", "panel", "namespace", "series_level", "formula", "period_s"),
)
