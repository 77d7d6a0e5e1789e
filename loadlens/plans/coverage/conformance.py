"""Checks that test runs match their configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lit,
    nullifzero,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from loadlens.conventions import (
    CACHE_NAMESPACE,
    CONNECTIONS,
    GET_COMMANDS,
    SET_COMMANDS,
    TASK_NAMESPACE,
)
from loadlens.functions.metrics import coalesce_zero, value_for_metrics
from loadlens.operators.runs import get_run_level_samples
from loadlens.sources.telemetry import Telemetry

_RUNNING_TASKS_METRIC = "RunningTaskCount"
_SET_GET_RATIO_PATTERN = r"\A([0-9]{1,9}):([0-9]{1,9})\z"


def workload_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's planned and observed nodes, load tasks, connections and write share.

    A value is null if the setting cannot be parsed or there are no samples for it.
    """
    telemetry = Telemetry(spark, data_dir)
    level = col("series_level")
    namespace = col("namespace")
    is_node_metric = (level == "node") & (namespace == CACHE_NAMESPACE)
    is_task_metric = (level == "cluster") & (namespace == TASK_NAMESPACE)
    observed = (
        get_run_level_samples(
            telemetry.samples, telemetry.runs, telemetry.members, ["node", "cluster"]
        )
        .groupBy("run_id")
        .agg(
            count_distinct(when(is_node_metric, col("owner"))).alias("nodes"),
            F.max(when(is_task_metric, value_for_metrics(_RUNNING_TASKS_METRIC))).alias(
                "tasks"
            ),
            F.max(when(is_node_metric, value_for_metrics(CONNECTIONS))).alias(
                "connections"
            ),
            F.sum(when(is_node_metric, value_for_metrics(SET_COMMANDS))).alias("sets"),
            F.sum(
                when(is_node_metric, value_for_metrics(SET_COMMANDS, GET_COMMANDS))
            ).alias("commands"),
        )
    )
    set_weight, get_weight = (
        regexp_extract("set_get_ratio", _SET_GET_RATIO_PATTERN, group_index).try_cast(
            "long"
        )
        for group_index in (1, 2)
    )
    planned_tasks = col("task_count").cast("double")
    planned_nodes = col("shards") * (col("replicas") + 1.0)
    planned_connections = planned_tasks * col("thread_count") * col("client_count")
    settings = {
        "nodes": (planned_nodes, nullifzero("nodes").cast("double")),
        "tasks": (planned_tasks, col("tasks")),
        "connections": (planned_connections, col("connections")),
        "write_share": (
            try_divide(set_weight, set_weight + get_weight),
            try_divide(coalesce_zero("sets"), "commands"),
        ),
    }
    setting_structs = (
        struct(
            lit(name).alias("setting"),
            planned_value.alias("planned"),
            observed_value.alias("observed"),
        )
        for name, (planned_value, observed_value) in settings.items()
    )
    comparison = telemetry.runs.join(observed, "run_id", "left").select(
        "run_id", inline(array(*setting_structs))
    )
    return comparison.withColumn("ratio", try_divide("observed", "planned"))
