"""Default dashboard and node capacities, used when the data directory does not provide them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadlens.conventions import (
    CACHE_NAMESPACE,
    COMMANDS,
    SERVICE_NAMESPACE,
    TASK_NAMESPACE,
)
from loadlens.sources import schemas

# Network capacity per cache node: (node type, MB/s, Gbps).
NODE_LIMITS = (
    ("cache.t4g.micro", 625.0, 5.0),
    ("cache.t4g.small", 625.0, 5.0),
    ("cache.t4g.medium", 625.0, 5.0),
    ("cache.r7g.large", 1562.5, 12.5),
    ("cache.r7g.xlarge", 1562.5, 12.5),
)

# Panel data sources: (namespace, series level, period in seconds).
_SERVICE = (SERVICE_NAMESPACE, "service", 60)
_TASKS = (TASK_NAMESPACE, "cluster", 60)
_CACHE = (CACHE_NAMESPACE, "node", 300)


def _build_metric_lines(
    metric: str, *formulas: str
) -> dict[str, tuple[str, list[str]]]:
    return {formula: (formula, [metric]) for formula in formulas}


# The 23 default panels: panel name -> (data source, {line name: (formula, metrics)}).
PANELS = {
    "loadgen_cpu": (
        _SERVICE,
        _build_metric_lines("CPUUtilization", "average", "minimum", "maximum"),
    ),
    "loadgen_memory": (_SERVICE, _build_metric_lines("MemoryUtilization", "average")),
    "running_tasks": (_TASKS, _build_metric_lines("RunningTaskCount", "average")),
    "task_cpu": (_TASKS, _build_metric_lines("CpuUtilized", "average", "maximum")),
    "task_memory": (
        _TASKS,
        _build_metric_lines("MemoryUtilized", "average", "maximum"),
    ),
    "task_transmit": (_TASKS, _build_metric_lines("NetworkTxBytes", "mib_per_s")),
    "task_receive": (_TASKS, _build_metric_lines("NetworkRxBytes", "mib_per_s")),
    "cache_ingress": (
        _CACHE,
        _build_metric_lines("NetworkBytesIn", "sum", "mib_per_s", "limit_mb_per_s"),
    ),
    "cache_egress": (
        _CACHE,
        _build_metric_lines("NetworkBytesOut", "sum", "mib_per_s", "limit_mb_per_s"),
    ),
    "throughput": (
        _CACHE,
        {
            "in": ("gbps", ["NetworkBytesIn"]),
            "out": ("gbps", ["NetworkBytesOut"]),
            "limit": ("limit_gbps", ["NetworkBytesIn", "NetworkBytesOut"]),
        },
    ),
    "cache_cpu": (_CACHE, _build_metric_lines("CPUUtilization", "average")),
    "cache_memory": (
        _CACHE,
        _build_metric_lines("DatabaseMemoryUsagePercentage", "average"),
    ),
    "swap": (_CACHE, _build_metric_lines("SwapUsage", "average")),
    "hit_rate": (_CACHE, {"pct": ("share_pct", ["CacheHits", "CacheMisses"])}),
    "hits_misses": (
        _CACHE,
        {"hits": ("sum", ["CacheHits"]), "misses": ("sum", ["CacheMisses"])},
    ),
    "connections": (_CACHE, _build_metric_lines("CurrConnections", "average")),
    "new_connections": (_CACHE, _build_metric_lines("NewConnections", "sum")),
    "evictions": (_CACHE, _build_metric_lines("Evictions", "sum")),
    "commands": (_CACHE, {counter: ("sum", [counter]) for counter in COMMANDS}),
    "operations": (_CACHE, {"per_second": ("per_second", list(COMMANDS))}),
    "keys_stored": (_CACHE, _build_metric_lines("CurrItems", "average")),
    "fragmentation": (
        _CACHE,
        _build_metric_lines("MemoryFragmentationRatio", "average"),
    ),
    "replication_lag": (_CACHE, _build_metric_lines("ReplicationLag", "average")),
}


def node_limits(spark: SparkSession) -> DataFrame:
    """Return the default node capacities as a ``node_limits`` table."""
    return _create_local_table(spark, list(NODE_LIMITS), schemas.NODE_LIMITS)


def dashboard_lines(spark: SparkSession) -> DataFrame:
    """Return the default panels as a ``dashboard_lines`` table."""
    rows = [
        (f"{panel}.{line}", panel, namespace, level, metrics, formula, period_s)
        for panel, ((namespace, level, period_s), lines) in PANELS.items()
        for line, (formula, metrics) in lines.items()
    ]
    return _create_local_table(spark, rows, schemas.DASHBOARD_LINES)


def _create_local_table(
    spark: SparkSession, rows: list[tuple], table: schemas.InputTable
) -> DataFrame:
    # Building from Arrow gives Spark size statistics, so it can choose a broadcast join.
    schema = StructType.fromDDL(table.ddl)
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=schema.names), schema)
