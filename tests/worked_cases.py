"""Small edge-case inputs for each job, with hand-calculated expected results.

Unless a case overrides the defaults, run 1 uses cluster ``c`` with node ``c-001``, and its window
is from 23:55 to 01:00 on 1 January 2024. All messages and files are synthetic test data.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from loadlens import conventions as names
from loadlens.conventions import (
    BYTES_IN,
    BYTES_OUT,
    CPU_UTILIZATION,
    GET_COMMANDS,
    CACHE_HITS,
    MEMORY_USAGE,
    CACHE_MISSES,
)
from tests.building import parse_utc, make_log_event, members, make_run, sample

NAN = float("nan")
START = "2023-12-31 23:55"
GROUP_DIMENSIONS = {names.GROUP_DIMENSION: "c"}
TASK_SERIES = {
    "namespace": names.TASK_NAMESPACE,
    "dimensions": {names.CLUSTER_DIMENSION: "c-loadgen"},
}
SERVICE_DIMENSIONS = {
    names.CLUSTER_DIMENSION: "c-loadgen",
    names.SERVICE_DIMENSION: "c-loadgen",
}
SERVICE_SERIES = {
    "namespace": names.SERVICE_NAMESPACE,
    "dimensions": SERVICE_DIMENSIONS,
}
MICRO = {"node_type": "cache.t4g.micro", "limit_mb_per_s": 625.0, "limit_gbps": 5.0}
TWO_NODES = [members("c", "c-001", "c-002")]
MIB = 1024**2


@dataclass(frozen=True)
class Case:
    """A test case: given input ``tables``, the result's ``columns`` must hold exactly ``rows``."""

    columns: str
    rows: list[tuple]
    tables: dict[str, list[dict]]


def make_case(columns: str, *expected_rows: tuple, **tables: list[dict]) -> Case:
    default_tables = {
        "runs": [make_run(1)],
        "group_members": [members("c", "c-001")],
        "node_limits": [MICRO],
    }
    return Case(columns, list(expected_rows), default_tables | tables)


def make_minute_samples(metric: str, *values: float | None, **overrides) -> list[dict]:
    """Build one sample per minute starting at 00:00, skipping minutes whose value is None."""
    time_value_pairs = (
        (f"00:{minute:02d}", value) for minute, value in enumerate(values)
    )
    return [
        sample(time, metric, float(v), **overrides)
        for time, v in time_value_pairs
        if v is not None
    ]


def make_single_node_runs(*run_specs: tuple[float, dict]) -> dict[str, list[dict]]:
    """Build tables for single-node runs, numbered from 0, from (throughput, settings) pairs."""
    return {
        "runs": [
            make_run(n, f"c{n}", **settings)
            for n, (_, settings) in enumerate(run_specs)
        ],
        "group_members": [members(f"c{n}", f"n{n}") for n in range(len(run_specs))],
        "metric_samples": [
            sample("00:10", GET_COMMANDS, 60.0 * rate, f"n{n}")
            for n, (rate, _) in enumerate(run_specs)
        ],
    }


def make_metric_file(cluster_id: str, *records: tuple[int, str, str, float]) -> dict:
    lines = (
        f"2024-01-01T00:{minute:02d}:00+00:00,{names.CACHE_NAMESPACE},{metric},{stat},{value},"
        "Count,CacheClusterId=n\r\n"
        for minute, metric, stat, value in records
    )
    object_key = f"20240101-010000/metrics/{cluster_id}.csv"
    return {
        "object_key": object_key,
        "last_modified": parse_utc("02:00"),
        "body": "".join(lines),
    }


def make_dashboard_line(formula: str, *metrics: str) -> dict:
    panel_fields = {
        "panel": "p",
        "namespace": names.CACHE_NAMESPACE,
        "series_level": "node",
    }
    line_fields = {
        "line_name": formula,
        "metric_names": metrics,
        "formula": formula,
        "period_s": 300,
    }
    return panel_fields | line_fields


def make_node_type_record(
    record_id: int, cluster_id: str, node_type: str | None
) -> dict:
    export_fields = {"cluster_id": cluster_id, "export_time": parse_utc("01:00")}
    return {"record_id": record_id, "node_type": node_type} | export_fields


def make_slow_log_event(
    event_id: int, duration_us: int, command="GET", key="k", time="00:10"
) -> dict:
    entry = {
        "CacheClusterId": "c-001",
        "Command": command,
        "DurationUs": duration_us,
        "Key": key,
    }
    return make_log_event(event_id, time, json.dumps(entry), "/elasticache/c")


def make_progress_event(
    event_id: int, rate: int, latency_us: int, cluster_id="c", stream="s"
) -> dict:
    message = f"progress rate={rate} latency_us={latency_us} elapsed_s=1"
    return make_log_event(
        event_id, "00:00:30", message, f"/loadgen/{cluster_id}", stream
    )


def make_usage_event(
    event_id: int, cpu_utilized: int, cpu_reserved: int, record_type="Task"
) -> dict:
    record = {
        "Type": record_type,
        "TaskId": "t",
        "CpuUtilized": cpu_utilized,
        "CpuReserved": cpu_reserved,
    }
    return make_log_event(
        event_id, "00:10", json.dumps(record), "/container_insights/c"
    )


def make_selector(
    selector_id: int, dimensions: dict | None, metrics=None, run_id=1
) -> dict:
    artefact_fields = {
        "run_id": run_id,
        "artefact": "own",
        "namespace": names.CACHE_NAMESPACE,
    }
    return {
        "selector_id": selector_id,
        "dimensions": dimensions,
        "metric_names": metrics,
    } | artefact_fields


LOG_INJECTION_MESSAGE = "a\n[2024-01-01T00:11:00] [s] b\n[2024-13-01T00:11:00] [s] c"
LOG_INJECTION_FILE = f"LogGroup: g\n[2024-01-01T00:10:00] [s] {LOG_INJECTION_MESSAGE}\n"
