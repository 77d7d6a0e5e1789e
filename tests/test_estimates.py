"""Test jobs that have no exact SQL equivalent against brute-force results or error bounds."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from loadlens import jobs
from loadlens.plans.models.clusters import cluster_profiles
from loadlens.plans.results.phases import split_phases
from tests.building import make_log_event, make_run, sample
from tests.comparing import query_rows

PROFILES_SQL = """
    SELECT run_id, cluster_id,
           [avg(value) FILTER (metric_name = 'CPUUtilization') / 100,
            max(value) FILTER (metric_name = 'DatabaseMemoryUsagePercentage') / 100,
            sum(value) FILTER (metric_name = 'CacheHits')
                / nullif(sum(value) FILTER (metric_name IN ('CacheHits', 'CacheMisses')), 0),
            sum(value) FILTER (metric_name = 'NetworkBytesIn')
                / nullif(sum(value) FILTER (metric_name LIKE 'NetworkBytes%'), 0)] AS profile
    FROM run_node_sample GROUP BY run_id, cluster_id
    HAVING list_count(profile) = 4
       AND list_has_all(list(DISTINCT metric_name), ['CacheMisses', 'NetworkBytesOut'])
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_one_percent_of_rank(
    estimates: list[float], values: list[float]
) -> None:
    assert list(estimates) == sorted(estimates)
    for percentile, estimate in zip((50, 95, 99), estimates):
        low, high = (
            math.ceil(Fraction(percentile + d, 100) * len(values)) for d in (-1, 1)
        )
        assert values[low - 1] <= estimate <= values[high - 1]


def test_metric_percentiles(spark, data):
    query = """SELECT node_type, metric_name, list_sort(list(value)) AS v
               FROM run_node_sample GROUP BY ALL"""
    groups = {
        (row["node_type"], row["metric_name"]): row["v"]
        for row in query_rows(data, query)
    }
    for row in jobs.metric_percentiles(spark, data).collect():
        values = groups.pop(row[:2])
        assert (row.samples, row.minimum, row.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_within_one_percent_of_rank([row.p50, row.p95, row.p99], values)
    assert not groups


def test_latency_percentiles(spark, data):
    groups = {}
    query = (
        "SELECT run_id::VARCHAR, node_type, latency_us FROM run_progress WHERE rate > 0"
    )
    for run_id, node_type, latency in map(dict.values, query_rows(data, query)):
        for group in [("run", run_id), ("node_type", node_type), ("all", "")]:
            groups.setdefault(group, []).append(latency)
    for row in jobs.latency_percentiles(spark, data).collect():
        values = sorted(groups.pop(row[:2]))
        assert (row.readings, row.max_us) == (len(values), values[-1])
        assert_within_one_percent_of_rank([row.p50_us, row.p95_us, row.p99_us], values)
    assert not groups


def test_series_cardinality(spark, data):
    query = """SELECT namespace, ts::DATE AS day, list((metric_name, dims_key)::VARCHAR) AS series
               FROM any_sample WHERE metric_name <> '' GROUP BY ALL"""
    daily_series = {
        (row["namespace"], row["day"]): row["series"] for row in query_rows(data, query)
    }
    rows = jobs.series_cardinality(spark, data).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_series)
    for row in rows:
        week = [
            daily_series.get((row.namespace, row.day - timedelta(lag)), [])
            for lag in range(7)
        ]
        assert row.samples == len(week[0])
        assert row.series_day == pytest.approx(len(set(week[0])), rel=0.05, abs=2)
        assert row.series_week == pytest.approx(
            len(set().union(*week)), rel=0.05, abs=2
        )


def test_cardinality_above_sketch_size_ignores_duplicates(spark, make_data):
    rows = [sample("00:00", "M", 1.0, node=str(n)) for n in range(50_000)]
    [baseline] = jobs.series_cardinality(
        spark, make_data(metric_samples=rows)
    ).collect()
    [duplicated] = jobs.series_cardinality(
        spark, make_data(metric_samples=rows[::-1])
    ).collect()
    assert baseline.series_day == pytest.approx(50_000, rel=0.05)
    assert (duplicated.samples, *duplicated[3:]) == (100_000, *baseline[3:])


def test_log_sample_sizes_and_weights(spark, data):
    events_by_file = {}
    for row in query_rows(
        data, "SELECT run_id, artefact, event_id, message FROM run_event"
    ):
        events_by_file.setdefault((row["run_id"], row["artefact"]), {})[
            row["event_id"]
        ] = row["message"]
    sampled_ids = {}
    for row in jobs.log_preview_sample(spark, data).collect():
        events = events_by_file[row[:2]]
        assert (row.message, row.population) == (events[row.event_id], len(events))
        assert row.weight == len(events) / min(20, len(events))
        sampled_ids.setdefault(row[:2], []).append(row.event_id)
    for file, events in events_by_file.items():
        assert (
            len(sampled_ids[file])
            == len(set(sampled_ids[file]))
            == min(20, len(events))
        )


def test_log_sample_is_unbiased_and_ignores_order_and_duplicates(spark, make_data):
    events = [make_log_event(n, f"00:{n // 2:02d}", "text") for n in range(100)]
    data_dir = make_data(runs=[make_run(n) for n in range(200)], log_events=events)
    baseline = sorted(jobs.log_preview_sample(spark, data_dir).collect())
    assert np.mean([row.event_id < 50 for row in baseline]) == pytest.approx(
        0.5, abs=0.03
    )
    redelivered_dir = make_data(log_events=events[49::-1] * 5)
    assert sorted(jobs.log_preview_sample(spark, redelivered_dir).collect()) == baseline


def test_similar_runs_match_exact_nearest_neighbors(spark, data):
    runs = query_rows(data, PROFILES_SQL)
    actual = jobs.similar_runs(spark, data).orderBy("run_id", "place").collect()
    expected = []
    for run in sorted(runs, key=lambda row: row["run_id"]):
        candidates = [
            other for other in runs if other["cluster_id"] != run["cluster_id"]
        ]
        expected += sorted(
            math.dist(run["profile"], other["profile"]) for other in candidates
        )[:5]
    assert [row.distance for row in actual] == pytest.approx(expected)


def test_profile_clusters_are_compact_and_deterministic(spark, spread_out, data):
    profiles = {row["run_id"]: row["profile"] for row in query_rows(data, PROFILES_SQL)}
    rows = sorted(jobs.run_profile_clusters(spark, data).collect())
    assert [row.run_id for row in rows] == sorted(profiles)

    points = np.array([profiles[row.run_id] for row in rows])
    labels = np.array([row.group_no for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2

    rerun_rows = sorted(jobs.run_profile_clusters(spread_out, data).collect())
    assert [row.group_no for row in rerun_rows] == list(labels)


@pytest.mark.parametrize(
    "levels", [[0.5], [0.1, 0.2, 0.9], [0.0, 1e-12, 1e-9, 1e-6, 1e-3, 1.0]]
)
def test_few_or_near_duplicate_profiles_leave_no_empty_clusters(spark, levels):
    rows = [
        (n, [level, 0.0, 0.0, 0.0]) for n, level in enumerate(levels + levels[:1] * 200)
    ]
    result_df = cluster_profiles(
        spark.createDataFrame(rows, "run_id long, profile array<double>"), 5
    )
    assignments = {
        (rows[row.run_id][1][0], row.group_no) for row in result_df.collect()
    }
    assert len(assignments) == len(levels)
    assert {label for _, label in assignments} == set(range(min(5, len(levels))))


def find_phases_brute_force(rates: list[Fraction]) -> list[list[Fraction]]:
    def sse(segment: list[Fraction]) -> Fraction:
        return sum(rate * rate for rate in segment) - sum(segment) ** 2 / len(segment)

    if len(rates) >= 6:
        split_index = min(
            range(3, len(rates) - 2), key=lambda n: sse(rates[:n]) + sse(rates[n:])
        )
        segments = [rates[:split_index], rates[split_index:]]
        low, high = sorted(sum(segment) / len(segment) for segment in segments)
        if low < Fraction(4, 5) * high:
            return [
                phase
                for segment in segments
                for phase in find_phases_brute_force(segment)
            ]
    return [rates]


def test_change_points(spark, data):
    query = """SELECT run_id, list(round(rate * 60)::BIGINT ORDER BY minute) AS commands,
                      list(minute ORDER BY minute) AS minutes FROM minute_rate GROUP BY 1"""
    expected, means = [], []
    for run_id, commands, minutes in sorted(
        tuple(row.values()) for row in query_rows(data, query)
    ):
        phases = find_phases_brute_force([Fraction(count, 60) for count in commands])
        for phase_no, phase in enumerate(phases, start=1):
            expected.append(
                (run_id, phase_no, minutes[0], minutes[len(phase) - 1], len(phase))
            )
            means.append(float(sum(phase) / len(phase)))
            minutes = minutes[len(phase) :]

    result_df = jobs.throughput_change_points(spark, data)
    ntz_columns = {
        name: result_df[name].cast("timestamp_ntz")
        for name in ("first_minute", "last_minute")
    }
    rows = sorted(result_df.withColumns(ntz_columns).collect())
    assert [row[:5] for row in rows] == expected
    assert [row.mean_ops for row in rows] == pytest.approx(means)


def test_split_phases_breaks_ties_by_earliest_split():
    rng = random.Random(0)
    for _ in range(300):
        half = [Fraction(rng.choice([10, 70]), 60) for _ in range(rng.randrange(1, 8))]
        rates = half + half[::-1]
        lengths = [
            end - start for start, end in split_phases(np.array(rates, dtype=float))
        ]
        assert lengths == [len(phase) for phase in find_phases_brute_force(rates)]


def test_speed_factors_match_closed_form_ridge_regression(spark, data):
    query = """SELECT [node_type, engine, engine_version] AS setup, workload::VARCHAR AS workload,
                      ln(throughput) AS y FROM measured_run"""
    runs = [
        (tuple(row["setup"]), row["workload"], row["y"])
        for row in query_rows(data, query)
    ]
    setups = sorted({setup for setup, _, _ in runs})
    features = setups + sorted({workload for _, workload, _ in runs})
    design = np.array(
        [[name in run[:2] for name in features] for run in runs], dtype=float
    )
    y = np.array([run[2] for run in runs])
    coefficients = np.linalg.solve(
        design.T @ design + np.eye(len(features)), design.T @ (y - y.mean())
    )

    rows = sorted(jobs.setup_speed_ranking(spark, data).collect())
    assert [row[:3] for row in rows] == setups
    assert [row.speed_factor for row in rows] == pytest.approx(
        np.exp(coefficients[: len(setups)])
    )
    for row in rows:
        workloads = [workload for setup, workload, _ in runs if setup == row[:3]]
        assert (row.run_count, row.workloads) == (len(workloads), len(set(workloads)))
