"""Tests for the export loss jobs: edge-case rows, hot keys and I/O cost. All names are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from loadlens import jobs
from loadlens.conventions import GROUP_DIMENSION, NODE_DIMENSION
from loadlens.operators.artefacts import get_artefact_records
from loadlens.sources.telemetry import Telemetry
from tests.building import make_log_event, members, make_run, sample, write_tables
from tests.comparing import assert_matches_expected_sql
from tests.test_shuffles import measure_job_shuffle_bytes


@pytest.fixture(params=["spark", "spread_out"])
def session(request):
    """Return a session that joins samples to run windows by either broadcast or shuffle."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def odd_rows(spark, tmp_path_factory) -> str:
    late_sample = sample("00:10", "M", 1.0, delay_s=3600)
    return write_tables(
        tmp_path_factory.mktemp("odd_rows"),
        runs=[make_run(1), make_run(2, "d", export_time="03:00"), make_run(3, None)],
        group_members=[members("c", "c-001", None), members("c", "c-001")],
        log_events=[make_log_event(1, "00:10", None, delay_s=3600)] * 2
        + [make_log_event(2, "00:10", "a", group=None)],
        metric_samples=[
            late_sample,
            late_sample,
            sample("00:10", "M", 1.0, ingested_at=None),
            sample(
                "00:10",
                "M",
                1.0,
                dimensions={GROUP_DIMENSION: "c", NODE_DIMENSION: "c-001"},
            ),
            *(
                sample(
                    time,
                    "M",
                    1.0,
                    dimensions={GROUP_DIMENSION: "d", NODE_DIMENSION: "c-001"},
                )
                for time in ("00:10", "01:30", "02:30")
            ),
            sample(
                "01:30",
                "N",
                1.0,
                dimensions={NODE_DIMENSION: "c-001", GROUP_DIMENSION: "d"},
            ),
            sample(
                "01:30",
                "M",
                1.0,
                dimensions={GROUP_DIMENSION: None, NODE_DIMENSION: "c-001"},
            ),
            *[sample("01:00", "M", 1.0)] * 2,
            *(late_sample | {"metric_name": name} for name in (None, "")),
            *(late_sample | {"value": value} for value in (None, math.nan, math.inf)),
            *(
                late_sample | {"dimensions": dimensions}
                for dimensions in (None, {}, {NODE_DIMENSION: None})
            ),
            late_sample | {"namespace": None},
            late_sample | {"ts": None},
        ],
    )


def test_late_loss_handles_null_duplicate_and_invalid_rows(session, odd_rows):
    assert sorted(
        jobs.export_late_loss(session, odd_rows, waits=[0, 10]).collect()
    ) == [
        ("cache_metrics", 0, 6, 2, 2, 1),
        ("cache_metrics", 10, 6, 0, 2, 0),
        ("loadgen", 0, 1, 1, 1, 1),
        ("loadgen", 10, 1, 0, 1, 0),
    ]


def test_late_loss_does_not_shuffle_values_or_metric_names(spread_out, make_data):
    rng, sample_count = random.Random(0), 20_000
    samples = [
        sample("00:10", rng.randbytes(8).hex(), rng.random())
        for _ in range(sample_count)
    ]
    data_dir = make_data(
        runs=[make_run(1)],
        group_members=[members("c", "c-001")],
        metric_samples=samples,
    )
    # Neither the random names nor the random values can be compressed below six bytes each.
    assert (
        measure_job_shuffle_bytes(jobs.export_late_loss, spread_out, data_dir)
        < 4 * sample_count
    )


def test_samples_with_same_node_and_timestamp_do_not_skew_partitions(
    spread_out, make_data
):
    samples = [sample("00:10", f"M{n}", 1.0) for n in range(20_000)]
    data_dir = make_data(
        runs=[make_run(1)],
        group_members=[members("c", "c-001")],
        metric_samples=samples,
    )
    telemetry = Telemetry(spread_out, data_dir)
    records_df = get_artefact_records(
        telemetry.samples, telemetry.logs, telemetry.runs, telemetry.members
    )
    rows_per_partition = Counter(records_df.select(spark_partition_id()).collect())
    assert (
        rows_per_partition.total() == len(samples)
        and max(rows_per_partition.values()) < len(samples) / 2
    )


def test_unexported_samples_handles_null_duplicate_and_invalid_rows(session, odd_rows):
    result_df = jobs.unexported_samples(session, odd_rows)
    has_namespace_and_day = col("namespace").isNotNull() & col("day").isNotNull()
    actual_df = result_df.select(
        "dims_key", "reason", "samples", "metric_count", has_namespace_and_day
    )
    assert sorted(actual_df.collect()) == [
        ("", "no_run", 2, 1, True),
        (f"{NODE_DIMENSION}=", "no_run", 1, 1, True),
        (f"{NODE_DIMENSION}=c-001", "no_run", 1, 1, False),
        (f"{NODE_DIMENSION}=c-001", "outside_window", 1, 1, False),
        (f"{NODE_DIMENSION}=c-001", "outside_window", 2, 1, True),
        (f"{NODE_DIMENSION}=c-001;{GROUP_DIMENSION}=", "outside_window", 1, 1, True),
        (f"{NODE_DIMENSION}=c-001;{GROUP_DIMENSION}=d", "outside_window", 2, 2, True),
    ]


@pytest.mark.parametrize("job", [jobs.export_late_loss, jobs.unexported_samples])
def test_each_sample_is_read_once(spread_out, make_data, samples_read, job):
    samples = [sample("00:10", "M", 1.0), sample("00:20", "M", 1.0, node="unknown")]
    data_dir = make_data(
        runs=[make_run(1)],
        group_members=[members("c", "c-001")],
        metric_samples=samples,
    )
    assert_matches_expected_sql(job(spread_out, data_dir), job, data_dir)
    assert samples_read.value == len(samples)
