"""Tests that input files are never silently skipped, regardless of their location or age."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadlens import jobs
from loadlens.sources.input_files import MixedLayoutError
from loadlens.sources.telemetry import Telemetry
from tests.building import to_arrow_table, to_json_line, make_run, sample


@pytest.fixture(params=["parquet", "jsonl"])
def feed(request, tmp_path) -> Path:
    """Return a samples folder whose parent looks like a partition directory but is not one."""
    return tmp_path / "unit=tests" / f"metric_samples.{request.param}"


def write_feed_file(
    feed_dir: Path, relative_path: str, value: float, without: tuple[str, ...] = ()
) -> Path:
    path = feed_dir / relative_path
    row = sample("00:01", "CacheHits", float(value))
    path.parent.mkdir(parents=True, exist_ok=True)
    if feed_dir.suffix == ".parquet":
        pq.write_table(
            to_arrow_table("metric_samples", [row]).drop_columns(list(without)), path
        )
    else:
        path.write_text(
            to_json_line({name: row[name] for name in row if name not in without})
            + "\n"
        )
    return path


def test_batch_streaming_and_ingest_read_files_at_any_depth(spark, feed, output):
    relative_paths = [
        "loose",
        "2024/01/01/deep",
        "hour=7/partitioned",
        "_unfinished/part",
        ".draft",
    ]
    for exponent, relative_path in enumerate(relative_paths):
        write_feed_file(feed, relative_path, 10**exponent)
    data_dir = str(feed.parent)
    jobs.metric_ingest(spark, data_dir, output)
    for folder in (data_dir, output):
        assert (
            sum(row.value for row in Telemetry(spark, folder).samples.collect()) == 111
        )
    assert [
        row.total for row in jobs.stream_minute_stats(spark, data_dir).collect()
    ] == [111]


def test_partition_columns_are_read_and_mixed_layouts_are_rejected(spark, feed, output):
    for namespace in "AB":
        write_feed_file(
            feed, f"hour=7/namespace={namespace}/part", 1, without=("namespace",)
        )
    data_dir = str(feed.parent)
    for job in (jobs.series_catalog, jobs.metric_ingest, jobs.stream_minute_stats):
        assert sorted(row.namespace for row in job(spark, data_dir).collect()) == [
            "A",
            "B",
        ]

    write_feed_file(feed, "loose", 1)
    with pytest.raises(MixedLayoutError, match="loose"):
        jobs.series_catalog(spark, data_dir)


def test_stream_reads_file_with_old_modification_time(spark, feed, output):
    write_feed_file(feed, "recent", 1)
    jobs.stream_minute_stats(spark, str(feed.parent), output)
    os.utime(write_feed_file(feed, "restored/old", 10), (1_000_000_000,) * 2)
    assert jobs.stream_minute_stats(spark, str(feed.parent), output).first().total == 11


def test_corrupt_file_fails_job_even_with_ignore_corrupt_files_enabled(spark, feed):
    session = spark.newSession()
    content = write_feed_file(feed, "whole", 1).read_bytes()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    # Truncate the file to simulate an interrupted upload.
    if feed.suffix == ".parquet":
        (feed / "cut-off").write_bytes(content[:-30])
    else:
        (feed / "cut-off.gz").write_bytes(gzip.compress(content * 50)[:-30])
    with pytest.raises(Exception, match="cut-off"):
        jobs.series_catalog(session, str(feed.parent)).collect()
