"""Tests for series selection, statistics, rates and panels, using hand-computed examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadlens import jobs
from loadlens.conventions import (
    BYTES_IN,
    CACHE_NAMESPACE,
    COMMANDS,
    CACHE_HITS,
    CACHE_MISSES,
)
from loadlens.functions.dimensions import dims_key, dims_label
from loadlens.operators import derived, series, stats
from loadlens.operators.runs import with_export_window
from loadlens.sources import standard
from loadlens.sources.telemetry import Telemetry
from tests.building import to_arrow_table, parse_utc, members, make_run, sample
from tests.comparing import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda name, *rows: spark.createDataFrame(to_arrow_table(name, list(rows)))


@pytest.fixture
def samples(table):
    return lambda *rows: table("metric_samples", *rows)


def column(df, col) -> list:
    return df.select(col).toArrow().column(0).to_pylist()


def test_export_window_is_duration_plus_buffer(table):
    runs_df = table(
        "runs", *(make_run(1, "c", "02:00", duration_minutes=d) for d in (60, 0, None))
    )
    window_starts = column(with_export_window(runs_df), "window_start")
    assert window_starts == [parse_utc("00:55"), parse_utc("01:54"), parse_utc("00:55")]


def test_series_selection_by_dimension_subset_and_exact_match(samples):
    dimension_maps = [{"b": "2", "a": "1"}, {"a": "1"}, {"a": "2"}, None]
    df = samples(
        *(
            sample("00:00", "M", float(n), dimensions=m)
            for n, m in enumerate(dimension_maps)
        )
    )
    assert column(series.select_series(df, CACHE_NAMESPACE, {"a": "1"}), "value") == [
        0,
        1,
    ]
    assert column(series.select_series(df, CACHE_NAMESPACE), "value") == [0, 1, 2, 3]
    assert column(
        series.select_exact_series(df, CACHE_NAMESPACE, "M", dimension_maps[1]), "value"
    ) == [1]
    assert column(
        series.select_exact_series(df, CACHE_NAMESPACE, "M", {}), "value"
    ) == [3]


def test_empty_allowlist_keeps_all_named_metrics(samples):
    df = samples(*(sample("00:00", name, 1.0) for name in ("x", "y", "", None)))
    assert column(series.filter_metric_names(df), "metric_name") == ["x", "y"]
    assert column(series.filter_metric_names(df, ["y", ""]), "metric_name") == ["y"]


def test_dims_label_sorts_by_name_and_dims_key_escapes_delimiters(samples):
    dimension_maps = [{"A1": "y", "A": "x"}, {"A": "x;A1=y"}, None]
    df = samples(*(sample("00:00", "M", 1.0, dimensions=m) for m in dimension_maps))
    keyed_df = series.with_series_key(df)
    assert column(keyed_df, dims_label("dims")) == ["A=x;A1=y", "A=x;A1=y", ""]
    assert column(keyed_df, dims_key("dims")) == ["A=x;A1=y", r"A=x\;A1\=y", ""]


def test_rollup_average_is_weighted_by_sample_count(samples):
    values = {"00:00:05": 10.0, "00:00:59": 30.0, "00:01:00": 5.0}
    minute_stats_df = stats.compute_period_stats(
        samples(*(sample(t, "M", v) for t, v in values.items()))
    )
    assert sorted(column(minute_stats_df, "average")) == [5.0, 20.0]
    assert stats.rollup_period(minute_stats_df).select(*stats.MEASURES).collect() == [
        (3, 45, 15, 5, 30)
    ]


def test_unpivot_drops_null_statistics(spark):
    schema = "unit string, average double, total double, maximum double, minimum double"
    sum_only_df = spark.createDataFrame([("None", None, 4.0, None, None)], schema)
    assert stats.unpivot_stats(sum_only_df).collect() == [("None", "Sum", 4.0)]


def test_hit_rate_handles_zero_reads_and_missing_counter(samples):
    counts = [
        ("00:00", CACHE_HITS, 75),
        ("00:04", CACHE_MISSES, 25),
        ("00:05", CACHE_HITS, 0),
        ("00:10", CACHE_HITS, 10),
    ]
    stats_df = stats.samples_to_stats(
        samples(*(sample(t, name, float(n)) for t, name, n in counts))
    )
    rates_df = derived.hit_rate(stats_df, 300, by=[]).orderBy("bucket")
    assert column(rates_df, "hit_rate_pct") == [75.0, None, 100.0]


def test_operations_and_bytes_per_second(samples):
    counts = dict(zip([*COMMANDS, "Bytes"], [600, 300, 120, 90, 60, 30, 62_914_560]))
    stats_df = stats.samples_to_stats(
        samples(*(sample("00:00", m, float(n)) for m, n in counts.items()))
    )
    assert column(
        derived.compute_ops_per_second(stats_df, 300, by=[]), "ops_per_s"
    ) == [4.0]
    assert column(
        derived.compute_byte_rate(stats_df, ["Bytes"], 60, by=[]), "mib_per_s"
    ) == [1.0]


@pytest.mark.parametrize(
    ("node_type", "total_bytes", "expected"),
    [
        ("cache.t4g.micro", 187.5e9, (5.0, True, False, False)),
        ("cache.t4g.micro", 192e9, (5.12, True, False, True)),
        ("cache.other", 384e9, (10.24, False, None, True)),
    ],
)
def test_saturation_flags_at_and_above_limits(
    spark, samples, node_type, total_bytes, expected
):
    stats_df = stats.samples_to_stats(samples(sample("00:00", BYTES_IN, total_bytes)))
    stats_df = stats_df.withColumn("node_type", lit(node_type))
    with_limits_df = derived.with_network_limit(stats_df, standard.node_limits(spark))
    flagged_df = derived.flag_saturation(with_limits_df, 300, by=[])
    assert flagged_df.select(
        "gbps", "limit_known", "over_mb", "over_gbps"
    ).collect() == [expected]


def test_built_in_dashboard_and_limits_match_sample_data(spark, sample_dir, tmp_path):
    recorded = Telemetry(spark, sample_dir)
    built_in = Telemetry(spark, tmp_path)
    assert len(standard.PANELS) == 23
    assert sorted(built_in.dashboard_lines.collect()) == sorted(
        recorded.dashboard_lines.collect()
    )
    assert sorted(built_in.node_limits.collect()) == sorted(
        recorded.node_limits.collect()
    )


def test_dashboard_returns_all_panels_and_supports_filtering(spark, sample_dir):
    dashboard_df = jobs.run_dashboard(spark, sample_dir)
    assert set(column(dashboard_df, "panel")) == set(standard.PANELS)
    selected_panels = ["hit_rate", "task_cpu"]
    run_id = dashboard_df.first().run_id
    assert_same_rows(
        jobs.run_dashboard(
            spark, sample_dir, panels=selected_panels, run_ids=[run_id]
        ).toArrow(),
        dashboard_df.filter(
            F.col("panel").isin(selected_panels) & (F.col("run_id") == run_id)
        ).toArrow(),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = jobs.cache_hit_rate(session, sample_dir)._jdf.queryExecution().executedPlan()
    [scan] = [line for line in plan.toString().split("\n") if "FileScan" in line]
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert "In(metric_name" in pushed_filters and "EqualTo(namespace" in pushed_filters
    assert "GreaterThanOrEqual(ts" in pushed_filters and "LessThan(ts" in pushed_filters
    assert "unit" not in read_schema and "ingested_at" not in read_schema
