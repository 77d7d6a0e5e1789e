"""Validate recorded cache group membership, which can be incomplete if read during teardown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, greatest, left, lit, when

from loadlens.conventions import CACHE_NAMESPACE, CACHE_HITS, CACHE_MISSES
from loadlens.functions.times import bucket_start
from loadlens.operators.joins import WINDOW_COLUMNS, join_windows
from loadlens.operators.runs import (
    get_run_level_samples,
    join_run_members,
    with_export_window,
)
from loadlens.operators.series import (
    filter_metric_names,
    filter_node_samples,
    select_series,
)
from loadlens.sources.telemetry import Telemetry

# Node name suffixes after the cluster id, keyed by length: for unsharded and sharded groups.
_NODE_SUFFIXES = {4: r"-\d{3}\z", 9: r"-\d{4}-\d{3}\z"}


def lost_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's ``silent`` members and ``unlisted`` nodes reporting under its cluster id."""
    data = Telemetry(spark, data_dir)
    node, suffix_length = col("node"), col("cut")

    # Join each sample on its full node name, and on that name with each suffix length stripped.
    members = join_run_members(data.runs, data.members).withColumn("cut", lit(0))
    clusters = with_export_window(data.runs).withColumn(
        "cut", explode(lit([*_NODE_SUFFIXES]))
    )
    windows = members.select(
        "run_id", node.alias("stem"), "cut", *WINDOW_COLUMNS
    ).union(clusters.select("run_id", "cluster_id", "cut", *WINDOW_COLUMNS))
    keyed_samples = (
        filter_node_samples(data.samples)
        .withColumn("cut", explode(lit([0, *_NODE_SUFFIXES])))
        .withColumn("stem", left(node, F.length(node) - suffix_length))
    )
    is_valid_name = suffix_length == 0
    for length, pattern in _NODE_SUFFIXES.items():
        is_valid_name |= (suffix_length == length) & node.rlike(pattern)
    sample_counts = (
        join_windows(keyed_samples, windows, ["stem", "cut"])
        .groupBy("run_id", node, suffix_length)
        .count()
    )

    is_listed = col("listed")
    sample_count = col("samples")
    finding = when(is_listed & (sample_count == 0), "silent").when(
        ~is_listed & (sample_count > 0), "unlisted"
    )
    return (
        sample_counts.union(members.select("run_id", node, suffix_length, lit(0)))
        .groupBy("run_id", node)
        .agg(
            bool_or(suffix_length == 0).alias("listed"),
            F.max(when(is_valid_name, col("count"))).alias("samples"),
        )
        .select("run_id", node, finding.alias("finding"), sample_count)
        .dropna(subset=["finding"])
    )


def group_member_reconciliation(
    spark: SparkSession, data_dir: str, period_s: int = 300, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each group's hit and miss counters with the sums over its members."""
    data = Telemetry(spark, data_dir)
    hit_miss_samples = filter_metric_names(
        select_series(data.samples, CACHE_NAMESPACE), [CACHE_HITS, CACHE_MISSES]
    )
    level = col("series_level")
    totals = (
        get_run_level_samples(
            hit_miss_samples, data.runs, data.members, ["group", "node"]
        )
        .groupBy("run_id", "metric_name", bucket_start("ts", period_s).alias("bucket"))
        .agg(
            F.sum(when(level == "group", col("value"))).alias("group_total"),
            F.sum(when(level == "node", col("value"))).alias("member_total"),
        )
    )
    group_total = col("group_total")
    member_total = col("member_total")
    max_difference = tolerance * greatest(F.abs(group_total), F.abs(member_total))
    status = (
        when(member_total.isNull(), "group_only")
        .when(group_total.isNull(), "members_only")
        .when(F.abs(group_total - member_total) <= max_difference, "match")
        .otherwise("mismatch")
    )
    return totals.withColumn("status", status)
