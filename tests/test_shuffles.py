"""Tests for shuffle volume and per-task data size. All names and messages are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from loadlens import jobs, storage
from loadlens.operators import shuffles
from tests.building import (
    parse_utc,
    make_log_event,
    members,
    make_run,
    sample,
    write_tables,
)
from tests.comparing import assert_matches_expected_sql

SERIES, MINUTES, LABEL_BYTES = 40, 60, 2000
# Size of a single shuffle in which every sample carries its series label.
PER_SAMPLE_LABEL_BYTES = SERIES * MINUTES * LABEL_BYTES


@pytest.fixture(scope="module")
def long_labels(spark, tmp_path_factory) -> str:
    """Write an hour of samples with labels too long and far apart for compression to deduplicate."""
    rng = random.Random(0)
    labels = [rng.randbytes(LABEL_BYTES // 2).hex() for _ in range(SERIES)]
    series = [{"CacheClusterId": "c-001", "Label": label} for label in labels]
    times = [
        parse_utc("00:00") + timedelta(minutes=minute) for minute in range(MINUTES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_labels"),
        runs=[make_run(1, export_time="00:58")],
        group_members=[members("c", "c-001")],
        selectors=[
            dict(selector_id=1, run_id=1, artefact="all", namespace="AWS/ElastiCache")
        ],
        metric_samples=[
            sample(t, "M", t.minute / 2, dimensions=d) for t in times for d in series
        ],
    )


@pytest.fixture
def long_log(make_data) -> str:
    """Write a run with 1,000 log events, each delivered twice."""
    events = [make_log_event(n, "00:10", "text " * 200) for n in range(1000)]
    return make_data(runs=[make_run(1)], log_events=events * 2)


@pytest.fixture
def small_tasks(spark):
    """Return a session with one shuffle partition and a small target task size."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(shuffles.TASK_BYTES_SETTING, "200000")
    return session


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Return the size of the shuffle files ``action`` writes, polled before Spark deletes them."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    sizes = {}
    done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not done:
            done = wait([future], timeout=0.05).done
            for file in list_shuffle_files() - files_before:
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
    future.result()
    return sum(sizes.values())


def measure_job_shuffle_bytes(job, spark, data_dir: str) -> int:
    """Run a job, assert that it produces the expected rows, and return its shuffle size in bytes."""
    return measure_shuffle_bytes(
        spark, lambda: assert_matches_expected_sql(job(spark, data_dir), job, data_dir)
    )


def count_rows_per_file(table_path: str) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for file in Path(table_path).rglob("part-*.parquet")
    ]


def test_pack_unpack_round_trip_preserves_rows(spark, monkeypatch):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    monkeypatch.setattr(shuffles, "_BUFFER_BYTES", 100_000)
    choices = [
        [None, "", "a"],
        [
            None,
            {},
            {"a": None},
            {"a": ""},
            {"a": "b"},
            {"ab": ""},
            {"a": "b", "c": "d"},
        ],
        [None, (None, None), (None, []), (math.nan, [None]), (0.0, [""]), (-0.0, [""])],
        [None, math.nan, -0.0, 0.0, 1.5],
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(5000)] + [
        ("a", {}, None, 1.0)
    ] * 999
    schema = "name string, tags map<string,string>, note struct<x:double,y:array<string>>, v double"
    df = session.createDataFrame(rows, schema).coalesce(1)
    packed_df = shuffles.pack(df, ["v"])
    pack_count, max_pack_size = packed_df.agg(count("*"), F.max(size("v"))).first()
    assert pack_count < len(rows) / 5 and max_pack_size == 128
    unpacked_rows = shuffles.unpack(packed_df, ["v"]).collect()
    assert Counter(map(repr, unpacked_rows)) == Counter(map(repr, df.collect()))


def test_pack_partition_consumes_all_input_before_yielding(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "_BUFFER_BYTES", 1000)
    batches = iter(
        spark.range(999).withColumn("key", lit("k")).toArrow().to_batches(50)
    )
    packed_batches = shuffles._pack_partition(batches, ["id"])
    first_batch = next(packed_batches)
    assert next(batches, None) is None
    assert [
        n
        for batch in (first_batch, *packed_batches)
        for n in batch["id"].flatten().to_pylist()
    ] == [*range(999)]


def test_scratch_space_removes_only_its_own_checkpoints_on_failure(spark):
    def list_checkpoints() -> set[Path]:
        return set(
            Path(urlparse(storage.get_shared_folder(spark)).path).glob("*/rdd-*")
        )

    persistent_df = storage.checkpoint(spark.range(9).repartition(2))
    checkpoints_before = list_checkpoints()
    with pytest.raises(ConnectionError), storage.scratch_space(
        spark
    ) as temp_checkpoint:
        temp_df = temp_checkpoint(persistent_df.repartition(3))
        assert (
            temp_df.count() == 9 and len(list_checkpoints() - checkpoints_before) == 1
        )
        raise ConnectionError("executor lost")
    assert list_checkpoints() <= checkpoints_before
    assert persistent_df.count() == 9


def test_unexported_samples_avoids_shuffling_labels_per_sample(spread_out, long_labels):
    assert (
        measure_job_shuffle_bytes(jobs.unexported_samples, spread_out, long_labels)
        < PER_SAMPLE_LABEL_BYTES / 4
    )


def test_minute_stats_upsert_avoids_shuffling_labels_per_sample(
    spread_out, long_labels
):
    assert (
        measure_job_shuffle_bytes(jobs.minute_stats_upsert, spread_out, long_labels)
        < PER_SAMPLE_LABEL_BYTES / 4
    )


def test_stream_minute_stats_avoids_shuffling_labels_per_sample(
    spread_out, long_labels
):
    assert (
        measure_job_shuffle_bytes(jobs.stream_minute_stats, spread_out, long_labels)
        < PER_SAMPLE_LABEL_BYTES / 4
    )


def test_read_failure_report_avoids_shuffling_labels_per_sample(
    spread_out, long_labels
):
    assert (
        measure_job_shuffle_bytes(jobs.read_failure_report, spread_out, long_labels)
        < PER_SAMPLE_LABEL_BYTES / 4
    )


def test_metric_ingest_splits_single_input_file_into_bounded_tasks(
    small_tasks, long_labels, output
):
    job = jobs.metric_ingest
    assert_matches_expected_sql(job(small_tasks, long_labels, output), job, long_labels)
    assert max(count_rows_per_file(f"{output}/metric_samples")) < SERIES * MINUTES / 8


def test_log_ingest_splits_single_input_file_into_bounded_tasks(
    small_tasks, long_log, output
):
    assert_matches_expected_sql(
        jobs.log_ingest(small_tasks, long_log, output), jobs.log_ingest, long_log
    )
    assert max(count_rows_per_file(f"{output}/log_events_parts")) < 400
    assert max(count_rows_per_file(f"{output}/log_events")) < 200


def test_correlation_shuffle_size_grows_sublinearly_with_partition_count(
    spark, make_data
):
    rng = random.Random(2)
    job = jobs.metric_correlations
    rows = [
        sample(f"00:{m:02d}", f"M{n}", rng.random())
        for m in range(60)
        for n in range(40)
    ]
    data_dir = make_data(
        runs=[make_run(1)], group_members=[members("c", "c-001")], metric_samples=rows
    )

    def measure_with_partitions(num_partitions: int) -> int:
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return measure_job_shuffle_bytes(job, session, data_dir)

    assert measure_with_partitions(32) < 3 * measure_with_partitions(2)
