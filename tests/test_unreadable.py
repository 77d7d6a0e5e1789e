"""Tests that no JSON input line is silently dropped. The malformed records are synthetic."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from loadlens import cli, jobs
from loadlens.session import overriding
from loadlens.sources import schemas
from loadlens.sources.readers import CHECK_PARQUET_SETTING
from loadlens.sources.telemetry import Telemetry
from loadlens.sources.unreadable import UnreadableRecords
from tests.building import (
    to_arrow_table,
    to_json_line,
    append_json_lines,
    make_deployment,
    make_log_event,
    members,
    make_rule,
    make_run,
    sample,
    make_state,
)
from tests.comparing import assert_matches_expected_sql
from tests.crashing import crash_at_rename

pytestmark = pytest.mark.filterwarnings(
    "ignore::loadlens.sources.unreadable.UnreadableRecords"
)

TRUNCATED_LINE = '{"ts": "2024-01-01T00:'
MALFORMED_LINES = [TRUNCATED_LINE, '{"message": "lost", "unit": "Count"}']
VALID_SAMPLE = sample("00:01", "CacheHits", 2.5)
MIXED_VALIDITY_SAMPLES = [VALID_SAMPLE, VALID_SAMPLE | {"value": "n/a"}, TRUNCATED_LINE]


@pytest.fixture
def json_data(make_data):
    """Return a factory for a single-run data directory with the given tables as JSON Lines."""

    def write_tables(**tables: list[dict | str]) -> str:
        default_tables = {
            "group_members": [members("c", "c-001")],
            "start_rules": [make_rule("c")],
        }
        data_dir = make_data(runs=[make_run(1)], **default_tables)
        for table_name, lines in tables.items():
            shutil.rmtree(f"{data_dir}/{table_name}.parquet")
            append_json_lines(data_dir, table_name, lines)
        return data_dir

    return write_tables


@pytest.fixture
def stored(spark, output):
    """Return a function that reads the given columns of an output table as sorted rows."""

    def read_sorted_rows(table_name: str, *columns: str) -> list[tuple]:
        return sorted(
            spark.read.parquet(f"{output}/{table_name}").select(*columns).collect()
        )

    return read_sorted_rows


def test_every_line_is_parsed_or_rejected_with_file_and_reason(spark, json_data):
    valid_line = to_json_line(VALID_SAMPLE)
    reason_by_line = {
        "": "blank_line",
        TRUNCATED_LINE: "malformed_json",
        valid_line[:-1]: "malformed_json",
        valid_line + valid_line: "malformed_json",
        f"{valid_line},{valid_line}": "malformed_json",
        f"{valid_line}]}}": "malformed_json",
        f"[{valid_line}]": "malformed_json",
        "7": "malformed_json",
        to_json_line(VALID_SAMPLE | {"value": "n/a"}): "wrong_type",
        to_json_line(VALID_SAMPLE | {"ts": "yesterday"}): "wrong_type",
        to_json_line(VALID_SAMPLE | {"dimensions": [1]}): "wrong_type",
        to_json_line(VALID_SAMPLE | {"namespace": None}): "missing_namespace",
    }
    readable_lines = [
        valid_line,
        f" {valid_line}\t\r",
        VALID_SAMPLE | {"value": float("nan"), "extra": 1},
    ]
    telemetry = Telemetry(
        spark, json_data(metric_samples=[*readable_lines, *reason_by_line])
    )
    with pytest.warns(UnreadableRecords, match="12 of 15 lines of metric_samples"):
        assert telemetry.samples.select("namespace").count() == 3
    rejected_rows = telemetry.unreadable(schemas.METRIC_SAMPLES).collect()
    assert {row.raw_record: row.reason for row in rejected_rows} == reason_by_line
    assert all(
        row.file.endswith("metric_samples.jsonl/part-000.jsonl")
        for row in rejected_rows
    )


def test_invalid_timestamps_and_duplicate_map_keys_do_not_block_stream(
    spark, json_data, output, stored
):
    duplicate_key_line = to_json_line(VALID_SAMPLE).replace(
        '"dimensions": {', '"dimensions": {"CacheClusterId": "x", '
    )
    invalid_samples = [
        VALID_SAMPLE | {"ts": 1_704_067_260_000},
        VALID_SAMPLE | {"ingested_at": "0001-01-01T00:00:00Z"},
        duplicate_key_line,
    ]
    stats_df = jobs.stream_minute_stats(
        spark, json_data(metric_samples=[VALID_SAMPLE, *invalid_samples]), output
    )
    assert [row.sample_count for row in stats_df.collect()] == [1]
    expected_reasons = [
        "impossible_ingested_at",
        "impossible_ts",
        "repeated_key_in_dimensions",
    ]
    assert stored("uncounted_samples", "reason") == list(zip(expected_reasons))


def test_parquet_rows_with_missing_or_invalid_timestamps_are_reported(
    spark, make_data, output, stored
):
    nanosecond_event = make_log_event(2, "00:02", "b") | {
        "timestamp_ms": 1_704_067_320 * 10**9
    }
    data_dir = make_data(
        runs=[make_run(1)],
        log_events=[make_log_event(1, "00:01", "a"), nanosecond_event],
    )
    table_without_ts = to_arrow_table(
        "metric_samples", [VALID_SAMPLE] * 2
    ).rename_columns({"ts": "time"})
    pq.write_table(
        table_without_ts, f"{data_dir}/metric_samples.parquet/renamed.parquet"
    )

    with pytest.warns(UnreadableRecords, match="of 2 rows"):
        jobs.read_failure_report(spark, data_dir, output)
    assert stored("read_counts", "unreadable_lines", "readable_lines", "feed")[2:] == [
        (1, 1, "log_events"),
        (2, 0, "metric_samples"),
    ]
    reason, file_path, raw_record = stored(
        "unreadable_records", "reason", "file", "raw_record"
    )[-1]
    assert (
        reason == "missing_ts"
        and file_path.endswith("/renamed.parquet")
        and "CacheHits" in raw_record
    )

    assert [
        row.event_id for row in jobs.log_ingest(spark, data_dir, output).collect()
    ] == [1]
    assert stored("quarantined_logs", "reason") == [("impossible_timestamp_ms",)]
    verdicts_df = jobs.metric_ingest(spark, data_dir, output).select(
        "verdict", "samples"
    )
    assert verdicts_df.collect() == [("unreadable", 2)]


def test_json_reader_preserves_partition_columns(spark, make_data, tmp_path):
    samples_df = Telemetry(spark, make_data(metric_samples=[VALID_SAMPLE])).samples
    samples_df.write.partitionBy("namespace").json(
        f"{tmp_path}/raw/metric_samples.jsonl"
    )
    assert Telemetry(spark, f"{tmp_path}/raw").samples.collect() == samples_df.collect()


@pytest.mark.parametrize(
    ("job", "rejects"),
    [
        (jobs.stream_minute_stats, "uncounted_samples"),
        (jobs.stream_slow_command_load, "node_minutes_unreadable"),
    ],
)
def test_unreadable_samples_are_written_to_rejects_table(
    spark, json_data, output, stored, job, rejects
):
    job(spark, json_data(metric_samples=MIXED_VALIDITY_SAMPLES), output)
    assert stored(rejects, "reason", "raw_record") == [
        ("malformed_json", TRUNCATED_LINE),
        ("wrong_type", to_json_line(MIXED_VALIDITY_SAMPLES[1])),
    ]


def test_log_stream_writes_malformed_lines_exactly_once_after_crash(
    spark, json_data, output, stored
):
    data_dir = json_data(
        log_events=[make_log_event(1, "00:01", "a"), MALFORMED_LINES[0]]
    )
    jobs.stream_log_export(spark, data_dir, output)
    append_json_lines(
        data_dir, "log_events", [MALFORMED_LINES[1], make_log_event(2, "00:02", "b")]
    )
    with crash_at_rename(f"{output}/log_lines/*"), pytest.raises(
        Exception, match="PowerCut"
    ):
        jobs.stream_log_export(spark, data_dir, output)
    assert jobs.stream_log_export(spark, data_dir, output).count() == 2
    assert stored("log_lines_unreadable", "batch", "raw_record") == list(
        enumerate(MALFORMED_LINES)
    )


def test_admission_reports_malformed_event(spark, json_data, output, stored):
    events = [make_deployment(7, "00:01"), TRUNCATED_LINE]
    data_dir = json_data(
        lifecycle_events=events, resource_states=[make_state(1, "00:00")]
    )
    with pytest.warns(UnreadableRecords, match="1 of 2 lines of lifecycle_events"):
        decisions_df = jobs.start_admission(spark, data_dir, output)
    assert decisions_df.select("event_id", "outcome").collect() == [(7, "scheduled")]
    assert stored("unreadable_records", "feed", "raw_record") == [
        ("lifecycle_events", TRUNCATED_LINE)
    ]
    assert stored("read_counts", "*") == [
        (1, 0, "resource_states"),
        (1, 1, "lifecycle_events"),
    ]


def test_audit_warns_on_unreadable_snapshot_and_fails_in_strict_mode(
    spark, json_data, output, stored
):
    snapshots = [
        make_state(1, "00:00", status=None),
        make_state(2, "01:10", running_count="many"),
    ]
    data_dir = json_data(resource_states=snapshots)
    with pytest.raises(UnreadableRecords):
        cli.main(["teardown_audit", data_dir, "--output", output, "--strict"])
    with pytest.warns(UnreadableRecords, match="1 of 2 lines of resource_states"):
        report_df = jobs.teardown_audit(spark, data_dir, output)
    assert report_df.first().service_detail == "running=1 desired=1 status=unknown"
    assert stored("unreadable_records", "feed", "reason") == [
        ("resource_states", "wrong_type")
    ]


def test_job_without_output_dir_warns_on_unreadable_lines(spark, json_data):
    rules = [make_rule("c"), *MALFORMED_LINES]
    data_dir = json_data(
        lifecycle_events=[make_deployment(7, "00:01")], start_rules=rules
    )
    with pytest.warns(UnreadableRecords, match="2 of 3 lines of start_rules"):
        assert [
            row.event_id for row in jobs.start_event_routing(spark, data_dir).collect()
        ] == [7]


def test_ingest_quarantines_unreadable_lines(spark, json_data, output, stored):
    samples = [
        *MIXED_VALIDITY_SAMPLES,
        MALFORMED_LINES[1],
        VALID_SAMPLE | {"value": None},
    ]
    data_dir = json_data(
        metric_samples=samples,
        log_events=[make_log_event(1, "00:01", "é\n"), *MALFORMED_LINES],
    )
    report_df = (
        jobs.metric_ingest(spark, data_dir, output).groupBy("verdict").sum("samples")
    )
    assert dict(report_df.collect()) == {
        "accepted": 1,
        "null_value": 1,
        "unreadable": 3,
    }
    assert stored("metric_samples", "value", "dimensions") == [
        (2.5, {"CacheClusterId": "c-001"})
    ]
    quarantined_by_reason = dict(stored("quarantined_samples", "reason", "raw_record"))
    assert (
        len(quarantined_by_reason) == 4
        and quarantined_by_reason["malformed_json"] == TRUNCATED_LINE
    )

    assert [
        row.message for row in jobs.log_ingest(spark, data_dir, output).collect()
    ] == ["é\n"]
    assert stored("quarantined_logs", "reason") == [
        ("malformed_json",),
        ("missing_event_id",),
    ]


def test_failure_report_covers_all_four_feeds(spark, json_data, output, stored):
    data_dir = json_data(
        metric_samples=[
            *MIXED_VALIDITY_SAMPLES,
            *[VALID_SAMPLE | {"metric_name": ""}] * 2,
        ],
        log_events=[make_log_event(1, "00:01", '{"cut": ', "/elasticache/c")] * 2,
        resource_states=[make_state(1, "00:00", "error", error="denied"), ""],
    )
    jobs.read_failure_report(spark, data_dir, output)
    assert stored("read_counts", "feed", "readable_lines", "unreadable_lines") == [
        ("lifecycle_events", 0, 0),
        ("log_events", 2, 0),
        ("metric_samples", 3, 2),
        ("resource_states", 1, 1),
    ]
    assert len(stored("unreadable_records", "feed", "file", "reason")) == 3
    assert stored("failed_records", "run_id", "source", "reason", "copies") == [
        (1, "cache_metrics", "missing_name", 2),
        (1, "elasticache", "malformed_json", 1),
        (1, "service", "lookup_failed", 1),
    ]
    assert len(stored("read_failures", "source")) == 7


def test_notice_stream_tolerates_unreadable_lines_in_both_feeds(
    spark, json_data, output, stored
):
    data_dir = json_data(
        lifecycle_events=[make_deployment(7, "00:01"), TRUNCATED_LINE],
        resource_states=[make_state(1, "00:00"), "{"],
    )
    assert jobs.stream_run_notices(spark, data_dir, output).count() == 4
    assert stored("notices_unreadable", "feed") == [
        ("lifecycle_events",),
        ("resource_states",),
    ]


@pytest.fixture
def checking(spark):
    with overriding(spark, {CHECK_PARQUET_SETTING: "true"}):
        yield spark


def test_strict_mode_fails_on_parquet_row_with_null_timestamp(spark, make_data, output):
    data_dir = make_data(
        runs=[make_run(1)],
        resource_states=[make_state(1, "00:00"), make_state(2, "01:10", ts=None)],
    )
    with pytest.raises(UnreadableRecords, match="1 of 2 rows of resource_states"):
        cli.main(["teardown_audit", data_dir, "--output", output, "--strict"])
    assert spark.conf.get(CHECK_PARQUET_SETTING, None) is None


def test_parquet_validation_quarantines_invalid_stream_samples(
    checking, make_data, output, stored
):
    data_dir = make_data(
        metric_samples=[
            VALID_SAMPLE,
            VALID_SAMPLE | {"ts": None},
            VALID_SAMPLE | {"namespace": None},
        ]
    )
    for _ in range(2):
        stats_df = jobs.stream_minute_stats(checking, data_dir, output)
        assert stats_df.select("sample_count", "total").collect() == [(1, 2.5)]
    assert stored("uncounted_samples", "reason") == [
        ("missing_namespace",),
        ("missing_ts",),
    ]


def test_parquet_validation_records_feed_and_file_in_two_feed_stream(
    checking, make_data, output, stored
):
    data_dir = make_data(
        start_rules=[make_rule("c")],
        lifecycle_events=[make_deployment(7, "00:01"), make_deployment(None, "00:02")],
        resource_states=[make_state(1, "00:00"), make_state(2, "00:03", lookup=None)],
    )
    assert jobs.stream_run_notices(checking, data_dir, output).count() == 4
    rejected_rows = stored("notices_unreadable", "feed", "reason", "file")
    assert [row.reason for row in rejected_rows] == [
        "missing_event_id",
        "missing_lookup",
    ]
    assert all(
        row.file.endswith(f"{row.feed}.parquet/part-000.parquet")
        for row in rejected_rows
    )


@pytest.mark.parametrize("job", [jobs.archive_dashboard, jobs.stream_slow_command_load])
def test_parquet_validation_does_not_change_results_for_valid_input(
    checking, awkward_dir, job
):
    assert_matches_expected_sql(job(checking, awkward_dir), job, awkward_dir)
