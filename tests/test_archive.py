"""Test loading archived exports: round trips, folder sources, quarantine and idempotency."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from loadlens import cli, jobs
from loadlens.plans.archive.history import merge_metric_files
from loadlens.sources import archive as archive_source
from loadlens.sources.archive import Archive
from loadlens.sources.telemetry import Telemetry
from loadlens.sources.unreadable import UnreadableRecords
from tests.awkward import generate_edge_case_tables
from tests.building import (
    to_arrow_table,
    parse_utc,
    make_log_event,
    members,
    make_run,
    sample,
)
from tests.comparing import assert_matches_expected_sql
from tests.crashing import PowerCut, crash_at_rename


def make_archive_row(key: str, body: str, modified: str = "2024-02-01") -> dict:
    return {"object_key": key, "last_modified": parse_utc(modified), "body": body}


def sums(**values: float) -> str:
    """Return CSV text with one ``Sum`` record per metric, all for the same minute."""
    return "".join(
        f"2024-02-05T10:07:00+00:00,N,{m},Sum,{v},Count,\r\n" for m, v in values.items()
    )


def write_archive_files(files: list[dict], folder: Path) -> str:
    for file in files:
        path = folder / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["body"].encode())
    return str(folder)


def test_empty_folder_returns_no_rows_and_missing_folder_raises(
    spark, make_data, tmp_path
):
    data_dir = make_data()
    assert jobs.archive_logs_load(spark, data_dir, archive_dir=data_dir).collect() == []
    with pytest.raises(Exception, match="nowhere"):
        jobs.archive_metrics_load(spark, data_dir, archive_dir=f"{tmp_path}/nowhere")


@pytest.mark.parametrize(
    "job",
    [
        jobs.archive_metrics_load,
        jobs.archive_logs_load,
        jobs.archive_metrics_merge,
        jobs.archive_audit,
        jobs.hit_rate_history,
    ],
)
def test_folder_load_matches_table_load_across_file_splits(
    spark, awkward_dir, tmp_path, job
):
    folder = write_archive_files(
        generate_edge_case_tables()["export_archive"], tmp_path
    )
    session = spark.newSession()
    max_partition_bytes = 40 if job is jobs.archive_logs_load else 2000
    session.conf.set("spark.sql.files.maxPartitionBytes", str(max_partition_bytes))
    assert_matches_expected_sql(
        job(session, awkward_dir, archive_dir=folder), job, awkward_dir
    )


@pytest.mark.parametrize("as_folder", [False, True])
def test_malformed_input_is_quarantined_with_key_and_reason(
    spark, make_data, output, as_folder
):
    # These files are synthetic and intentionally malformed.
    valid = "2024-02-05T10:07:00+00:00,N,M,Sum,1.0,Count,"
    records = [
        valid,
        valid + ",x",
        valid.replace("02-05", "02-30"),
        valid.replace("Sum", "p99"),
    ]
    records.append(valid.replace("1.0", "nan"))
    lines = "LogGroup: g\nearly\n[2024-02-05T10:07:09] [s] fine\nError fetching logs from g: x\n"
    files = [
        make_archive_row(
            "20240205-110000/metrics/c.csv", "\r\n".join(records) + "\r\n"
        ),
        make_archive_row("20240205-110000/logs/c.txt", lines),
        make_archive_row("20240205-110000/logs/d.txt", ""),
        make_archive_row("notes.md", "hello"),
    ]
    data_dir = make_data(export_archive=[] if as_folder else files)
    folder = (
        write_archive_files(files, Path(data_dir, "archive")) if as_folder else None
    )
    for job in (jobs.archive_metrics_load, jobs.archive_logs_load, jobs.archive_audit):
        job(spark, data_dir, output, folder)

    def read_output(table: str, *columns) -> list:
        return sorted(
            spark.read.parquet(f"{output}/{table}").select(*columns).collect()
        )

    file_name = substring_index("object_key", "/", -1)
    assert read_output("quarantined_records", file_name, "reason") == [
        ("c.csv", reason)
        for reason in ("bad_stat", "bad_time", "bad_value", "not_seven_fields")
    ]
    assert read_output("quarantined_lines", file_name, "reason") == [
        ("c.txt", "before_first_event"),
        ("c.txt", "export_error"),
        ("d.txt", "no_header"),
    ]
    assert read_output("stray_objects", "object_key") == [("notes.md",)]


def test_merge_is_crash_safe_idempotent_and_order_independent(
    spark, awkward_dir, output
):
    archive_df = Telemetry(spark, awkward_dir).archive
    merge_metric_files(
        Archive.of_table(archive_df.filter("last_modified >= '2024-02-15'")), output
    )

    with crash_at_rename(f"{output}/loaded_files/*"), pytest.raises(PowerCut):
        merge_metric_files(Archive.of_table(archive_df), output)

    job = jobs.archive_metrics_merge
    assert_matches_expected_sql(job(spark, awkward_dir, output), job, awkward_dir)


def test_rewritten_file_replaces_all_its_merged_records(spark, output):
    def merge_files(*files: dict) -> dict:
        archive_df = spark.createDataFrame(
            to_arrow_table("export_archive", list(files))
        )
        history = merge_metric_files(Archive.of_table(archive_df), output).collect()
        return {row.metric_name: (row.value, row.files) for row in history}

    earlier = make_archive_row("20240205-110000/metrics/c.csv", sums(A=1, B=1))
    prefix = "20240205-120000"
    original = make_archive_row(f"{prefix}/metrics/c.csv", sums(A=9, B=9, C=9))
    rewritten = make_archive_row(
        f"{prefix}/metrics/c.csv", sums(A=2, D=2), "2024-02-02"
    )
    assert merge_files(earlier, original) == {"A": (9, 2), "B": (9, 2), "C": (9, 1)}

    with crash_at_rename(f"{output}/loaded_files/*"), pytest.raises(PowerCut):
        merge_files(earlier, rewritten)
    expected = {"A": (2, 2), "B": (1, 1), "D": (2, 1)}
    assert merge_files(earlier, rewritten) == expected
    assert merge_files(earlier, original) == expected


def test_filtered_load_reads_only_matching_files_and_preserves_other_output(
    spark, make_data, tmp_path, output, monkeypatch
):
    keys = [
        f"2024020{day}-000000/metrics/{name}.csv" for day in (4, 5, 6) for name in "cd"
    ]
    data_dir = make_data()
    original_read = archive_source.read_text_files
    opened_paths = []

    def load(value: int, **filters) -> list:
        # Each file ends with a synthetic malformed line.
        files = [
            make_archive_row(key, f"{sums(A=value)}broken {value}") for key in keys
        ]
        folder = write_archive_files(files, tmp_path / "archive")
        return jobs.archive_metrics_load(
            spark, data_dir, output, folder, **filters
        ).collect()

    def read_output(table: str, column: str) -> list:
        df = spark.read.parquet(f"{output}/{table}")
        return sorted(df.select("object_key", column).collect())

    def spy_read_text_files(folder, paths):
        opened_paths.extend(paths)
        return original_read(folder, paths)

    load(1)
    monkeypatch.setattr(archive_source, "read_text_files", spy_read_text_files)
    loaded = load(2, cluster_ids="c", since="2024-02-05", until="2024-02-06")
    assert opened_paths == [row.object_key for row in loaded] == [keys[2]]
    expected = list(zip(keys, [1, 1, 2, 1, 1, 1]))
    assert read_output("archived_stats", "total") == expected
    assert read_output("quarantined_records", "line") == [
        (key, f"broken {v}") for key, v in expected
    ]


@pytest.mark.parametrize("job", [jobs.archive_logs_load, jobs.archive_dashboard])
def test_cluster_filter_returns_matching_subset_of_full_result(spark, awkward_dir, job):
    all_rows = job(spark, awkward_dir).select("cluster_id", "object_key").collect()
    cluster_id = min(all_rows).cluster_id
    filtered_df = job(spark, awkward_dir, cluster_ids=(cluster_id, "unknown")).select(
        "cluster_id", "object_key"
    )
    assert sorted(filtered_df.collect()) == sorted(
        row for row in all_rows if row.cluster_id == cluster_id
    )
    assert job(spark, awkward_dir, cluster_ids=[]).collect() == []


def test_deleted_file_fails_load_even_with_ignore_missing_files(spark, tmp_path):
    session = spark.newSession()
    key = "20240205-110000/metrics/c.csv"
    session.conf.set("spark.sql.files.ignoreMissingFiles", "true")
    archive = Archive.of_folder(
        session, write_archive_files([make_archive_row(key, sums(A=1))], tmp_path)
    )
    lines_df = archive.lines(["cache_metrics"])
    (tmp_path / key).unlink()
    with pytest.raises(Exception, match="c.csv"):
        lines_df.collect()


def test_folder_search_matches_table_search_across_file_splits(
    spark, make_data, tmp_path
):
    lines = [f"line {n}{' Warn' * (n % 7 == 0 or n % 11 == 0)}\n" for n in range(120)]
    file = make_archive_row("_old/20240205-110000/logs/c.txt", "".join(lines))
    live_events = [make_log_event(n, "00:00", line) for n, line in enumerate(lines)]
    data_dir = make_data(export_archive=[file], log_events=live_events)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = jobs.log_search(
        session, data_dir, archive_dir=write_archive_files([file], tmp_path / "archive")
    )
    assert_matches_expected_sql(result_df, jobs.log_search, data_dir)


def test_search_terms_are_literal_and_ignore_only_ascii_case(spark, make_data):
    messages = ["A.C (1)", "abc 1", "É", "é", "\u212aey", "KEY"]
    data_dir = make_data(
        log_events=[make_log_event(n, "00:00", text) for n, text in enumerate(messages)]
    )
    result_df = jobs.log_search(spark, data_dir, ["a.c (1)", "é", "key"], context=0)
    assert sorted(result_df.select("excerpt_no", "entry").collect()) == [
        (1, "A.C (1)"),
        (2, "é"),
        (3, "KEY"),
    ]


def make_malformed_export() -> list[dict]:
    """Return archive rows for a metrics file and a log file with synthetic malformed lines."""
    hits_template = "2024-02-05T10:07:00+00:00,AWS/ElastiCache,CacheHits,Sum,{},Count,CacheClusterId=n\r\n"
    records = hits_template.format(3) + hits_template.format("n/a") + "cut off\r\n" * 2
    events = "LogGroup: g\nstray\n[2024-02-05T10:07:09] [s] fine\n"
    return [
        make_archive_row("20240205-110000/metrics/c.csv", records),
        make_archive_row("20240205-110000/logs/c.txt", events),
    ]


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("archive_metrics_load", "3 lines .* 20240205-110000/metrics/c.csv"),
        ("archive_metrics_merge", "3 lines .* 20240205-110000/metrics/c.csv"),
        ("hit_rate_history", "3 lines .* 20240205-110000/metrics/c.csv"),
        ("archive_dashboard", "3 lines .* 20240205-110000/metrics/c.csv"),
        ("archive_logs_load", "1 lines .* 20240205-110000/logs/c.txt"),
    ],
)
def test_strict_mode_fails_on_malformed_records_before_writing(
    make_data, output, name, complaint
):
    data_dir = make_data(export_archive=make_malformed_export())
    with pytest.raises(UnreadableRecords, match=complaint):
        cli.main([name, data_dir, "--output", output, "--strict"])
    assert not Path(output).exists()


def test_hit_rate_history_warns_and_skips_malformed_records(spark, make_data):
    with pytest.warns(UnreadableRecords, match="3 lines"):
        history_df = jobs.hit_rate_history(
            spark, make_data(export_archive=make_malformed_export())
        )
    assert history_df.select("origin", "hits").collect() == [("archive", 3)]


def test_merge_quarantines_malformed_lines_exactly_once_after_crash(
    spark, make_data, output
):
    archive = Archive.of_table(
        Telemetry(spark, make_data(export_archive=make_malformed_export())).archive
    )
    with crash_at_rename(f"{output}/loaded_files*"), pytest.raises(PowerCut):
        merge_metric_files(archive, output)
    for _ in range(2):
        assert merge_metric_files(archive, output).select("value").collect() == [(3,)]
    reject_counts_df = (
        spark.read.parquet(f"{output}/unmerged_records")
        .groupBy("batch", "reason")
        .count()
    )
    assert sorted(reject_counts_df.collect()) == [
        (1, "bad_value", 1),
        (1, "not_seven_fields", 2),
    ]


def test_valid_and_rejected_rows_come_from_same_file_snapshot(spark, tmp_path):
    archive = Archive.of_folder(
        spark, write_archive_files(make_malformed_export(), tmp_path)
    )
    stats_df, rejects_df = archive_source.read_metrics_csv(
        archive.lines(["cache_metrics"])
    )
    write_archive_files(
        [make_archive_row("20240205-110000/metrics/c.csv", sums(A=1))], tmp_path
    )
    assert (stats_df.select("total").collect(), rejects_df.count()) == ([(3,)], 3)
