"""Evaluate dashboard lines. Lines are defined as rows, so one plan serves any number of panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    struct,
    when,
)

from loadlens.functions.metrics import gbps, mib_per_s, coalesce_zero, share_pct
from loadlens.functions.times import bucket_start
from loadlens.operators.derived import LIMIT_COLUMNS, with_network_limit
from loadlens.operators.joins import lookup_join
from loadlens.operators.runs import get_run_level_samples
from loadlens.operators.series import filter_metric_names
from loadlens.operators.stats import samples_to_stats

CHARTED_LEVELS = ("node", "cluster", "service")
# Dashboard grouping key: the run and its node type's network limits.
CHART_KEY_COLUMNS = ("run_id", *LIMIT_COLUMNS)

_CAPACITY_LINES = ("limit_mb_per_s", "limit_gbps")
_MAX_PUSHDOWN_METRIC_NAMES = 100


def build_dashboard(
    samples: DataFrame,
    runs: DataFrame,
    members: DataFrame,
    lines: DataFrame,
    limits: DataFrame,
    panels: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``run_id, panel, line_name, bucket, value`` for the given panels (default: all)."""
    if panels is not None:
        lines = lines.filter(col("panel").isin(list(panels)))
        samples = _push_down_metric_filter(lines, samples)
    stats = get_chart_stats(samples, runs, members, limits)
    return evaluate_lines(stats, lines, CHART_KEY_COLUMNS).drop(*LIMIT_COLUMNS)


def get_chart_stats(
    samples: DataFrame, runs: DataFrame, members: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the chartable samples as statistics with ``CHART_KEY_COLUMNS`` and ``series_level``."""
    runs_with_limits = with_network_limit(runs, limits)
    return samples_to_stats(
        get_run_level_samples(
            samples, runs_with_limits, members, CHARTED_LEVELS, carry=CHART_KEY_COLUMNS
        )
    )


def evaluate_lines(stats: DataFrame, lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each line's ``value`` per ``by`` and bucket, aggregating across nodes and units.

    ``stats`` must have a ``series_level``. A capacity line requires its limit column in ``by``.
    Lines with an unknown formula produce no rows. Any statistic may be null: a formula ignores
    rows where its required statistic is null, and produces no data point if all of them are.
    """
    return apply_line_formulas(compute_line_partials(stats, lines, by), by)


def compute_line_partials(
    stats: DataFrame, lines: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute mergeable partial aggregates, plus ``extra_aggs``, for each line's data points."""
    lines = lines.filter(
        col("formula").isin(*_build_formulas(by)) & (col("period_s") > 0)
    )

    # Lines that differ only in formula share one aggregate, keyed by their minimum line name.
    line_groups = lines.groupBy(
        "namespace", "series_level", "metric_names", "period_s"
    ).agg(
        F.min("line_name").alias("feed"),
        collect_list(struct("panel", "line_name", "formula")).alias("lines"),
    )
    metric_lookup = line_groups.select(
        "namespace",
        "series_level",
        explode(array_distinct("metric_names")).alias("metric_name"),
        get("metric_names", 0).alias("lead_metric"),
        "feed",
        "period_s",
    )
    lead_total = F.sum(when(col("metric_name") == col("lead_metric"), col("total")))
    weight = when(col("average").isNotNull(), col("sample_count"))
    partials = (
        lookup_join(
            stats, metric_lookup, ["namespace", "series_level", "metric_name"], "bucket"
        )
        .groupBy(
            *by,
            "feed",
            "period_s",
            bucket_start("bucket", col("period_s")).alias("bucket"),
        )
        .agg(
            F.sum(col("average") * weight).alias("weighted"),
            F.sum(weight).alias("weight"),
            F.min("minimum").alias("minimum"),
            F.max("maximum").alias("maximum"),
            F.sum("total").alias("total"),
            lead_total.alias("lead_total"),
            *extra_aggs,
        )
    )
    return partials.join(line_groups.select("feed", inline("lines")), "feed").drop(
        "feed"
    )


def merge_line_partials(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the ``compute_line_partials`` results of several sets of statistics."""
    grouped = partials.groupBy(
        *by, "panel", "line_name", "formula", "period_s", "bucket"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("weighted", "weight", "total", "lead_total")
    )
    return grouped.agg(
        F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"), *sums
    )


def apply_line_formulas(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply each line's formula to its partial aggregates from ``compute_line_partials``."""
    point = coalesce(
        *(
            when((col("formula") == name) & col(required_col).isNotNull(), array(value))
            for name, (required_col, value) in _build_formulas(by).items()
        )
    )
    return partials.select(
        *by, "panel", "line_name", "bucket", explode(point).alias("value")
    )


def _push_down_metric_filter(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Push a metric filter down to the scan if the lines use few; otherwise rely on the join."""
    required_metrics = lines.select(explode("metric_names")).dropna().distinct()
    names = [name for (name,) in required_metrics.take(_MAX_PUSHDOWN_METRIC_NAMES + 1)]
    return (
        filter_metric_names(samples, names)
        if len(names) <= _MAX_PUSHDOWN_METRIC_NAMES
        else samples
    )


def _build_formulas(by: Sequence[str]) -> dict[str, tuple[str, Column]]:
    """Map each formula name to its required statistic and its value expression."""
    total = col("total")
    period_s = col("period_s")
    total_formulas = {
        "sum": total,
        "per_second": total / period_s,
        "mib_per_s": mib_per_s(total, period_s),
        "gbps": gbps(total, period_s),
        "share_pct": share_pct(coalesce_zero("lead_total"), total),
    }
    passthrough_cols = [
        "minimum",
        "maximum",
        *(limit for limit in _CAPACITY_LINES if limit in by),
    ]
    return {
        "average": ("weight", col("weighted") / col("weight")),
        **{name: (name, col(name)) for name in passthrough_cols},
        **{name: ("total", value) for name, value in total_formulas.items()},
    }
