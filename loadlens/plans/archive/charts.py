"""Dashboard data for runs that are only available as archived export files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from loadlens.conventions import METRIC_ARTEFACTS
from loadlens.operators.dashboard import CHARTED_LEVELS, evaluate_lines
from loadlens.operators.derived import LIMIT_COLUMNS, with_network_limit
from loadlens.operators.joins import lookup_join
from loadlens.operators.runs import SERIES_LEVELS
from loadlens.plans.shared import open_archive
from loadlens.sources.archive import FILE_COLUMNS, export_filter, read_metrics_csv
from loadlens.sources.telemetry import Telemetry


def archive_dashboard(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    cluster_ids: str | Sequence[str] | None = None,
    since: str | datetime | None = None,
    until: str | datetime | None = None,
) -> DataFrame:
    """Evaluate the dashboard's lines on each archived metric file.

    Each line uses only the minutes that have its required statistic. Averages are weighted by the
    sample count, derived as sum / average and defaulting to 1. Files have one-minute granularity,
    so lines with finer periods are skipped. Capacity lines require a node type in ``archive_runs``.
    Given ``cluster_ids`` or a range of export times, only those exports are read.
    """
    telemetry = Telemetry(spark, data_dir)
    export_predicate = export_filter(cluster_ids, since, until)
    stats = read_metrics_csv(
        open_archive(telemetry, archive_dir).lines(METRIC_ARTEFACTS, export_predicate)
    ).rows
    export_key = ["cluster_id", "export_time"]
    latest_node_type = max_by("node_type", "record_id").alias("node_type")
    node_types = telemetry.archive_runs.groupBy(export_key).agg(latest_node_type)
    limits = with_network_limit(node_types.dropna(), telemetry.node_limits)
    stats_with_limits = lookup_join(stats, limits, export_key, "bucket", "left")
    lines = telemetry.dashboard_lines.filter(col("period_s") % 60 == 0)
    group_columns = [*FILE_COLUMNS, *LIMIT_COLUMNS]
    points = evaluate_lines(
        stats_with_limits.withColumn("series_level", _series_level_from_label()),
        lines,
        group_columns,
    )
    return points.drop("artefact", *LIMIT_COLUMNS)


def _series_level_from_label() -> Column:
    level_cases = []
    for level in CHARTED_LEVELS:
        first_dim, *other_dims = sorted(SERIES_LEVELS[level])
        label_pattern = ";".join(
            [f"{first_dim}=([^;]*)", *(rf"{dim}=\1" for dim in other_dims)]
        )
        level_cases.append(
            when(col("dimensions").rlike(rf"\A{label_pattern}\z"), level)
        )
    return coalesce(*level_cases, lit(""))
