"""Tests for stored tables, input formats, and repeated or interrupted loads."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, to_date

from loadlens import jobs, storage
from loadlens.functions.times import instant
from loadlens.plans.ingest import upserts
from loadlens.plans.ingest.feeds import InputChangedError
from loadlens.plans.ingest.retention import deduplicate_events
from loadlens.plans.ingest.upserts import upsert_minute_stats
from loadlens.sources.reports import write_report
from loadlens.sources.tables import upsert, write_batch
from loadlens.sources.telemetry import Telemetry
from tests.building import (
    to_arrow_table,
    append_file,
    make_log_event,
    sample,
    make_state,
)
from tests.comparing import assert_matches_expected_sql
from tests.crashing import PowerCut, crash_at_rename


def replace_file(
    folder: str, table_name: str, part_number: int, rows: list[dict]
) -> None:
    pq.write_table(
        to_arrow_table(table_name, rows),
        f"{folder}/{table_name}.parquet/part-{part_number:03d}.parquet",
    )


def test_upsert_rewrites_only_affected_partitions_and_is_atomic(spark, output):
    def make_df(*rows):
        raw_df = spark.createDataFrame(rows, "day string, n long")
        return raw_df.withColumn("day", to_date("day"))

    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    upsert(make_df(("2024-01-01", 1), ("2024-01-02", 2)), output, 1, sum_by_day)
    files_before = spark.read.parquet(output).inputFiles()
    upsert(make_df(("2024-01-02", 9), ("2024-01-04", 9)), output, 2, sum_by_day)
    upsert(make_df(("2024-01-02", 5), ("2024-01-03", 3)), output, 2, sum_by_day)
    [unchanged_file] = set(files_before) & set(spark.read.parquet(output).inputFiles())
    assert "day=2024-01-01" in unchanged_file

    failing_df = make_df(("2024-01-01", 0)).withColumn(
        "n", raise_error("lost executor").cast("long")
    )
    with pytest.raises(Exception, match="lost executor"):
        upsert(failing_df, output, 3, sum_by_day)
    assert [row.n for row in spark.read.parquet(output).orderBy("day").collect()] == [
        1,
        7,
        3,
    ]
    assert sorted(pq.read_table(output)["n"].to_pylist()) == [1, 3, 7]


def test_write_batch_supports_empty_tables_and_rejects_non_table_folders(spark, output):
    write_batch(spark.range(0), output, 1, partition_by=())
    assert spark.read.parquet(output).collect() == []
    write_batch(spark.range(5, 6), output, 2, partition_by=())
    assert spark.read.parquet(output).collect() == [(5, 2)]
    with pytest.raises(FileExistsError, match="not a table"):
        write_batch(spark.range(1), str(Path(output).parent), 1, partition_by=())


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (jobs.metric_ingest, "loaded_sample_files/batch=2"),
        (jobs.log_ingest, "log_events/day=2024-01-01"),
        (jobs.minute_stats_upsert, "minute_stats/day=2024-01-01"),
        (jobs.current_state_upsert, "current_state"),
    ],
)
def test_load_recovers_from_crash_between_renames(
    spark, make_data, output, job, target
):
    def make_feeds(n: int) -> dict[str, list[dict]]:
        return {
            "metric_samples": [sample("00:01", "M", float(n))],
            "log_events": [
                make_log_event(0, "00:01", "again"),
                make_log_event(n, "00:02", "text"),
            ],
            "resource_states": [make_state(n, "00:03", cluster_id=f"c{n}")],
        }

    data_dir = make_data(**make_feeds(1))
    job(spark, data_dir, output)
    for name, rows in make_feeds(2).items():
        append_file(data_dir, name, rows)
    with crash_at_rename(f"{output}/{target}"), pytest.raises(PowerCut):
        job(spark, data_dir, output)
    assert_matches_expected_sql(job(spark, data_dir, output), job, data_dir)


def test_file_backlog_is_loaded_in_bounded_batches(spark, make_data, output):
    data_dir = make_data(metric_samples=[sample("00:01", "M", 0.0)])
    for value in (1.0, 2.0):
        append_file(data_dir, "metric_samples", [sample("00:01", "M", value)])
    jobs.metric_ingest(spark, data_dir, output, files_per_batch=2)
    stored_df = spark.read.parquet(f"{output}/metric_samples").select("value", "batch")
    assert sorted(stored_df.collect()) == [(0, 1), (1, 1), (2, 2)]


def test_default_output_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.resolve_output_folder(spark, None, "job").startswith(
        f"{checkpoint_dir}/job-"
    )
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    storage.checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before


def test_shared_folder_falls_back_to_local_disk_only_in_local_mode(spark):
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        jvm_attrs = {"_jvm": spark._jvm, "_jsparkSession": spark._jsparkSession}
        return SimpleNamespace(conf={}, sparkContext=context, **jvm_attrs)

    assert Path(storage.get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.get_shared_folder(make_stub_session("yarn"))


def test_metric_ingest_accounts_for_every_row_once(spark, awkward_dir, output):
    jobs.metric_ingest(spark, awkward_dir, output)
    report_df = jobs.metric_ingest(spark, awkward_dir, output).drop("late_samples")

    accepted_df = Telemetry(spark, output).samples.withColumn("reason", lit("accepted"))
    stored_df = accepted_df.unionByName(
        spark.read.parquet(f"{output}/quarantined_samples"), True
    )
    counts_df = stored_df.groupBy("day", "namespace", "reason").count()
    assert sorted(counts_df.collect()) == sorted(report_df.collect())
    assert stored_df.count() == Telemetry(spark, awkward_dir).samples.count()


def test_ingest_preserves_partition_columns(spark, make_data, tmp_path, output):
    samples_df = Telemetry(
        spark, make_data(metric_samples=[sample("00:01", "M", 1.0)])
    ).samples
    samples_df.write.partitionBy("namespace").parquet(
        f"{tmp_path}/raw data/metric_samples.parquet"
    )
    jobs.metric_ingest(spark, f"{tmp_path}/raw data", output)
    assert (
        Telemetry(spark, output).samples.select(samples_df.columns).collect()
        == samples_df.collect()
    )


def test_ingested_tables_can_be_used_as_job_input(spark, awkward_dir, output):
    ignore_feeds = shutil.ignore_patterns("metric_samples*", "log_events*")
    shutil.copytree(awkward_dir, output, ignore=ignore_feeds)
    jobs.metric_ingest(spark, awkward_dir, output)
    jobs.log_ingest(spark, awkward_dir, output)
    for job in (jobs.export_late_loss, jobs.unexported_samples, jobs.log_retention):
        assert_matches_expected_sql(job(spark, output), job, awkward_dir)


def test_log_ingest_adds_only_new_files_and_counts_redeliveries(
    spark, make_data, output
):
    data_dir = make_data(
        log_events=[
            make_log_event(1, "00:01", "a"),
            make_log_event(2, "2024-01-02 00:00", None),
        ]
    )
    jobs.log_ingest(spark, data_dir, output)
    append_file(
        data_dir,
        "log_events",
        [make_log_event(1, "00:01", "a"), make_log_event(3, "00:01", "a")],
    )
    for _ in range(2):
        events_df = jobs.log_ingest(spark, data_dir, output).select(
            "event_id", "message", "deliveries"
        )
        assert sorted(events_df.collect()) == [(1, "a", 2), (2, "", 1), (3, "a", 1)]


def test_minute_stats_resume_after_partial_load_and_feed_rollup(
    spark, awkward_dir, output
):
    samples_df = Telemetry(spark, awkward_dir).samples
    upsert_minute_stats(
        f"{output}/minute_stats", samples_df.filter("ingested_at >= '2024-04-01'"), 3
    )

    for _ in range(2):
        result_df = jobs.minute_stats_upsert(spark, awkward_dir, output)
        assert_matches_expected_sql(result_df, jobs.minute_stats_upsert, awkward_dir)
    rollup_df = jobs.stats_rollup(
        spark, "no samples needed", minute_stats=f"{output}/minute_stats"
    )
    assert_matches_expected_sql(rollup_df, jobs.stats_rollup, awkward_dir)


def test_minute_stats_reflect_changed_files_and_batch_boundaries(
    spark, make_data, output
):
    def upsert_and_collect(*batch_ends: str) -> list[tuple]:
        result_df = jobs.minute_stats_upsert(spark, data_dir, output, batch_ends)
        return sorted(result_df.select("total", "sample_count", "last_batch").collect())

    next_day_sample = sample("2024-01-02 00:00", "M", 100.0)
    data_dir = make_data(metric_samples=[sample("00:00:01", "M", 1.0), next_day_sample])
    assert upsert_and_collect() == [(1, 1, 1), (100, 1, 1)]
    files_before = spark.read.parquet(f"{output}/minute_stats").inputFiles()
    append_file(data_dir, "metric_samples", [sample("00:00:30", "M", 2.0)])
    assert upsert_and_collect() == [(3, 2, 1), (100, 1, 1)]
    assert set(files_before) & set(
        spark.read.parquet(f"{output}/minute_stats").inputFiles()
    )
    assert upsert_and_collect("2024-01-01 00:00:10") == [(3, 2, 2), (100, 1, 2)]
    replace_file(data_dir, "metric_samples", 1, [sample("00:00:30", "M", 5.0)])
    assert upsert_and_collect("2024-01-01 00:00:10") == [(6, 2, 2), (100, 1, 2)]
    replace_file(data_dir, "metric_samples", 0, [sample("00:00:01", "M", 1.0)])
    assert upsert_and_collect("2024-01-01 00:00:10") == [(6, 2, 2)]

    with pytest.raises(ValueError, match="other samples"):
        upsert_minute_stats(
            f"{output}/minute_stats", Telemetry(spark, data_dir).samples, batch=1
        )


def test_minute_stats_upsert_reads_new_batch_once(spark, make_data, samples_read):
    data_dir = make_data(metric_samples=[sample("00:00", "M", 1.0)] * 3)
    assert (
        jobs.minute_stats_upsert(spark, data_dir, batch_ends=()).first().sample_count
        == 3
    )
    assert samples_read.value == 3


def test_minute_stats_handle_edge_cases_and_merge_only_overlapping_days(
    spark, make_data, output, monkeypatch
):
    def spy_spread_stats(stats_df, **kwargs):
        merged_days.extend(str(row.day) for row in stats_df.select("day").collect())
        return original_spread_stats(stats_df, **kwargs)

    merged_days = []
    original_spread_stats = upserts.spread_stats
    monkeypatch.setattr(upserts, "spread_stats", spy_spread_stats)
    rows = [
        *[sample("00:00", "M", 1.0)] * 2,
        sample("00:00", "M", 4.0, delay_s=9 * 86_400),
        *(
            sample("2024-01-02 00:00", "M", 8.0, unit=None, dimensions=d)
            for d in (None, {})
        ),
        sample(
            "2024-01-09 00:00",
            "M",
            32.0,
            namespace=None,
            dimensions={"b": None, "a": "1"},
        ),
        *(
            sample("00:00", "M", 64.0) | {name: None}
            for name in ("ts", "ingested_at", "value")
        ),
    ]
    data_dir = make_data(metric_samples=rows)
    for _ in range(2):
        result_df = jobs.minute_stats_upsert(
            spark, data_dir, output, ["2024-01-05", "2024-02-01"]
        )
        stats_df = result_df.select(
            "total", "sample_count", "dims_key", "unit", "last_batch"
        )
        assert sorted(stats_df.collect()) == [
            (6, 3, "CacheClusterId=c-001", "Count", 2),
            (16, 2, "", "None", 1),
            (32, 1, "a=1;b=", "Count", 2),
        ]
    assert merged_days == ["2024-01-01"] * 2


@pytest.mark.parametrize(
    ("job", "feed", "row"),
    [
        (jobs.metric_ingest, "metric_samples", sample("00:00", "M", 1.0)),
        (jobs.log_ingest, "log_events", make_log_event(1, "00:00", "text")),
    ],
)
def test_ingest_rejects_file_modified_after_loading(
    spark, make_data, output, job, feed, row
):
    data_dir = make_data(**{feed: [row]})
    job(spark, data_dir, output)
    replace_file(data_dir, feed, 0, [row] * 3)
    with pytest.raises(InputChangedError, match="part-000"):
        job(spark, data_dir, output)
    assert spark.read.parquet(f"{output}/{feed}").count() == 1


def test_report_is_readable_as_parquet_after_reruns_and_failures(spark, output):
    write_report(spark.range(5), output)
    write_report(spark.range(3), output)
    assert write_report(
        spark.range(7, 8), output, replacing=col("id") > 1
    ).collect() == [(7,)]
    with pytest.raises(Exception, match="lost executor"):
        write_report(
            spark.range(1).withColumn("id", raise_error("lost executor").cast("long")),
            output,
        )
    assert sorted(spark.read.parquet(output).collect()) == [(0,), (1,), (7,)]
    with crash_at_rename(output), pytest.raises(PowerCut):
        write_report(spark.range(8, 9), output, replacing=col("id") == 8)
    write_report(spark.range(9, 10), output, replacing=col("id") == 9)
    assert sorted(spark.read.parquet(output).collect()) == [
        (0,),
        (1,),
        (7,),
        (8,),
        (9,),
    ]
    with pytest.raises(FileExistsError, match="not a report"):
        write_report(spark.range(1), str(Path(output).parent))


def test_partial_dashboard_refresh_preserves_other_runs_and_panels(
    spark, awkward_dir, output
):
    jobs.run_dashboard(spark, awkward_dir, output)
    subset_df = jobs.run_dashboard(
        spark, awkward_dir, output, panels=["panel1"], run_ids=[2]
    )
    assert set(subset_df.select("run_id", "panel").collect()) <= {(2, "panel1")}
    assert_matches_expected_sql(
        spark.read.parquet(f"{output}/dashboard"), jobs.run_dashboard, awkward_dir
    )


def test_current_state_upsert_is_idempotent(spark, awkward_dir, output):
    job = jobs.current_state_upsert
    job(spark, awkward_dir, output)
    assert_matches_expected_sql(
        job(spark, awkward_dir, output, "2024-03-20"), job, awkward_dir
    )


def test_retention_shuffles_once_and_writes_few_files_per_day(
    spread_out, make_data, output
):
    events = [
        make_log_event(n, f"2024-04-{10 + n % 2} 00:00", "text") for n in range(200)
    ]
    telemetry = Telemetry(spread_out, make_data(log_events=events * 2))
    logs_df = telemetry.logs.withColumn("retention_days", lit(7))
    deduplicated_df = deduplicate_events(logs_df, instant("2024-04-12"))
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    jobs.log_retention(spread_out, telemetry.folder, output)
    retained_df = Telemetry(spread_out, output).logs
    assert retained_df.count() == 200 and len(retained_df.inputFiles()) <= 4
