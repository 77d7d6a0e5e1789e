"""Builders for small input tables. All names, addresses and messages are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.conventions import CACHE_NAMESPACE, LOG_ARTEFACTS, NODE_DIMENSION
from loadlens.sources import schemas

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.InputTable)
}


def parse_utc(time: str | datetime) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-01-01; datetimes are returned unchanged."""
    if isinstance(time, datetime):
        return time
    text = time if "-" in time else f"2024-01-01 {time}"
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_run(
    run_id: int, cluster_id: str = "c", export_time="01:00", **overrides
) -> dict:
    return {
        "run_id": run_id,
        "cluster_id": cluster_id,
        "node_type": "cache.t4g.micro",
        "duration_minutes": 60,
        "export_time": parse_utc(export_time),
        "verify_time": parse_utc(export_time) + timedelta(minutes=15),
        "log_groups": {
            artefact: f"/{artefact}/{cluster_id}" for artefact in LOG_ARTEFACTS
        },
        "team": "team",
        "engine": "redis",
        "engine_version": "7.1",
        "shards": 1,
        "replicas": 0,
        "tls": False,
        "task_count": 1,
        "task_cpu": 256,
        "thread_count": 1,
        "client_count": 1,
        "request_depth": 1,
        "data_size": 32,
        "set_get_ratio": "1:10",
        "key_pattern": "R:R",
        **overrides,
    }


def members(cluster_id: str, *nodes: str | None) -> dict:
    return {"cluster_id": cluster_id, "member_clusters": list(nodes)}


def sample(
    time, metric_name, value, node="c-001", delay_s: float = 1, **overrides
) -> dict:
    return {
        "ts": parse_utc(time),
        "namespace": CACHE_NAMESPACE,
        "metric_name": metric_name,
        "dimensions": {NODE_DIMENSION: node},
        "value": value,
        "unit": "Count",
        "ingested_at": parse_utc(time) + timedelta(seconds=delay_s),
        **overrides,
    }


def make_log_event(
    event_id: int, time, message, group="/loadgen/c", stream="s", delay_s: float = 1
) -> dict:
    timestamp_ms = round(parse_utc(time).timestamp() * 1000)
    return {
        "event_id": event_id,
        "timestamp_ms": timestamp_ms,
        "log_group": group,
        "log_stream": stream,
        "message": message,
        "ingested_ms": timestamp_ms + round(delay_s * 1000),
    }


def make_rule(
    cluster_id: str, duration: int | None = 60, verify_delay=None, service=None
) -> dict:
    return {
        "cluster_id": cluster_id,
        "service_arn": f"service/{service or cluster_id}",
        "duration_minutes": duration,
        "verify_delay_minutes": verify_delay,
    }


def make_deployment(
    event_id: int, time, cluster_id="c", delay_s: float = 1, **overrides
) -> dict:
    return {
        "event_id": event_id,
        "ts": parse_utc(time),
        "source": "aws.ecs",
        "detail_type": "ECS Deployment State Change",
        "resources": [f"service/{cluster_id}"],
        "detail": {"event_name": "SERVICE_DEPLOYMENT_COMPLETED"},
        "ingested_at": parse_utc(time) + timedelta(seconds=delay_s),
        **overrides,
    }


def make_state(
    state_id: int, time, lookup="found", kind="service", cluster_id="c", **overrides
) -> dict:
    return {
        "state_id": state_id,
        "ts": parse_utc(time),
        "cluster_id": cluster_id,
        "kind": kind,
        "lookup": lookup,
        "running_count": 1,
        "desired_count": 1,
        "status": "ACTIVE",
        **overrides,
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name].ddl))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for table_name in TABLES:
        append_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def append_file(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table, with a later modification time than existing parts."""
    _write_part_file(
        Path(data_dir, f"{table_name}.parquet"),
        lambda path: pq.write_table(to_arrow_table(table_name, rows), path),
    )


def append_json_lines(data_dir, table_name: str, lines: list[dict | str]) -> str:
    """Append a part file to a JSON Lines table. Dicts are serialised; strings are written as is."""
    text = "".join(
        f"{line if isinstance(line, str) else to_json_line(line)}\n" for line in lines
    )
    _write_part_file(
        Path(data_dir, f"{table_name}.jsonl"), lambda path: path.write_text(text)
    )
    return str(data_dir)


def to_json_line(row: dict) -> str:
    return json.dumps(row, default=datetime.isoformat)


def _write_part_file(table_dir: Path, write: Callable[[Path], object]) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    write(temp_path)
    os.utime(temp_path, (1_700_000_000 + part_number,) * 2)
    temp_path.rename(table_dir / f"part-{part_number:03d}{table_dir.suffix}")
