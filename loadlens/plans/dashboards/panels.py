"""Build the full dashboard and detailed breakdowns of its main charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadlens.conventions import (
    COMMANDS,
    GET_COMMANDS,
    CACHE_HITS,
    CACHE_MISSES,
    SET_COMMANDS,
    TYPED_COMMANDS,
)
from loadlens.operators.dashboard import build_dashboard
from loadlens.operators.derived import hit_rate, compute_ops_per_second
from loadlens.operators.runs import run_id_filter, get_run_node_samples
from loadlens.operators.stats import samples_to_stats
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder


def run_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    panels: Sequence[str] | None = None,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write the selected panels for the selected runs (all by default) to ``OUTPUT/dashboard``.

    Existing rows for other runs and panels are preserved.
    """
    data = Telemetry(spark, data_dir)
    runs = data.runs.filter(run_id_filter(run_ids))
    points = build_dashboard(
        data.samples, runs, data.members, data.dashboard_lines, data.node_limits, panels
    )
    panel_filter = lit(True) if panels is None else col("panel").isin(list(panels))
    path = f"{resolve_output_folder(spark, output_dir, 'run_dashboard')}/dashboard"
    return write_report(points, path, replacing=run_id_filter(run_ids) & panel_filter)


def cache_hit_rate(
    spark: SparkSession, data_dir: str, period_s: int = 300
) -> DataFrame:
    """Compute hits, misses and hit rate per run and period, across all of the run's nodes."""
    data = Telemetry(spark, data_dir)
    samples = get_run_node_samples(
        data.samples, data.runs, data.members, [CACHE_HITS, CACHE_MISSES]
    )
    return hit_rate(samples_to_stats(samples), period_s, by=["run_id"])


def node_command_rates(
    spark: SparkSession, data_dir: str, period_s: int = 300
) -> DataFrame:
    """Compute operations per second by run and node, split into get, set and data type commands."""
    data = Telemetry(spark, data_dir)
    return compute_ops_per_second(
        samples_to_stats(
            get_run_node_samples(data.samples, data.runs, data.members, COMMANDS)
        ),
        period_s,
        by=["run_id", "node"],
        gets_per_s=[GET_COMMANDS],
        sets_per_s=[SET_COMMANDS],
        typed_per_s=TYPED_COMMANDS,
    )
