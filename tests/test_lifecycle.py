"""Tests for the admission and teardown rules, using hand-computed examples."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from loadlens import jobs
from loadlens.operators.admission import apply_deadlines
from tests.building import parse_utc, make_deployment, make_rule, make_run, make_state


@pytest.fixture
def one_day(make_data) -> str:
    times = ["09:00", "09:58", "09:59", "10:00:30", "10:58:59", "10:59", "13:00"]
    return make_data(
        start_rules=[make_rule("c", 60)],
        lifecycle_events=[make_deployment(n, time) for n, time in enumerate(times)],
        resource_states=[
            make_state(1, "09:30", "not_found"),
            make_state(2, "09:59", running_count=0),
            make_state(3, "10:00"),
            make_state(4, "12:00", "not_found", "cache"),
            make_state(5, "14:15", running_count=None),
        ],
    )


def test_only_admitted_starts_update_deadline(spark, one_day, output):
    decisions = (
        jobs.start_admission(spark, one_day, output).orderBy("ts").toArrow().to_pydict()
    )
    assert decisions["outcome"] == [
        "lookup_failed",
        "service_not_found",
        "not_running",
        "scheduled",
        "already_scheduled",
        "scheduled",
        "scheduled",
    ]
    assert decisions["shutdown_time"][3:5] == [parse_utc("11:00:30"), None]
    assert decisions["verify_time"][3:5] == [parse_utc("11:15:30"), None]
    assert spark.read.parquet(f"{output}/deadlines").toArrow().to_pylist() == [
        {
            "cluster_id": "c",
            "shutdown_deadline": parse_utc("14:00"),
            "verify_deadline": parse_utc("14:15"),
        }
    ]


def test_start_in_last_minute_extends_run(spark, one_day):
    columns = [
        "started_at",
        "starts",
        "export_time",
        "verify_time",
        "service_live",
        "cache_live",
    ]
    runs = (
        jobs.run_lifecycle(spark, one_day)
        .orderBy("started_at")
        .select(columns)
        .toArrow()
    )
    assert [tuple(row.values()) for row in runs.to_pylist()] == [
        (parse_utc("10:00:30"), 2, parse_utc("11:59"), parse_utc("12:14"), True, False),
        (parse_utc("13:00"), 1, parse_utc("14:00"), parse_utc("14:15"), False, False),
    ]


@pytest.mark.parametrize("duration", [1, 4])
def test_admission_matches_sequential_reference_for_100k_starts_in_one_cluster(
    spark, duration
):
    starts_df = spark.range(100_000).select(
        lit("c").alias("cluster_id"),
        col("id").alias("event_id"),
        timestamp_seconds(col("id") * 70).alias("ts"),
        *(
            lit(duration).cast("long").alias(name)
            for name in ("duration", "verify_delay")
        ),
        lit(None).cast("string").alias("refusal"),
    )
    expected_ids, deadline_s = [], 0
    for event_id in range(100_000):
        if deadline_s <= event_id * 70 + 60:
            expected_ids.append(event_id)
            deadline_s = (event_id * 70 // 60 + duration) * 60
    admitted_df = (
        apply_deadlines(starts_df).filter("outcome = 'scheduled'").select("event_id")
    )
    assert sorted(admitted_df.toArrow()["event_id"].to_pylist()) == expected_ids


def test_routed_event_names_are_configurable(spark, make_data):
    events = [
        make_deployment(1, "00:00"),
        make_deployment(2, "00:00", detail={"event_name": "FAILED"}),
    ]
    data_dir = make_data(start_rules=[make_rule("c")], lifecycle_events=events)
    routed_df = jobs.start_event_routing(
        spark, data_dir, event_names=["FAILED", "STALLED"]
    )
    assert [row.event_id for row in routed_df.collect()] == [2]


def test_resource_is_live_until_snapshot_confirms_teardown(spark, make_data):
    data_dir = make_data(
        runs=[
            make_run(1, "failing"),
            make_run(2, "gone"),
            make_run(3, "unseen"),
            make_run(4, verify_time=None),
        ],
        resource_states=[
            make_state(1, "01:10", "error", "service", "failing", error="timeout"),
            make_state(2, "01:10", "found", "cache", "failing", status="deleting"),
            make_state(3, "01:15", "found", "service", "gone", running_count=0),
            make_state(4, "01:15", "found", "cache", "gone"),
            make_state(5, "01:15", "not_found", "cache", "gone"),
            make_state(6, "01:10", "not_found", "service", "unseen"),
            make_state(7, "01:15:01", "not_found", "cache", "unseen"),
        ],
    )
    assert sorted(jobs.teardown_audit(spark, data_dir).collect()) == [
        (1, "cache_running", "describe_failed: timeout", "status=deleting"),
        (1, "service_running", "describe_failed: timeout", "status=deleting"),
        (2, "ok", "running=0 desired=1 status=ACTIVE", "not_found"),
        (3, "cache_running", "service_not_found", "describe_failed: no_snapshot"),
    ]
