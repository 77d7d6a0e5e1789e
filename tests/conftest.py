"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from loadlens.session import build_session
from loadlens.sources.telemetry import Telemetry
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "loadlens-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # On data this small, the JVM's optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def make_data(spark, tmp_path):
    """Return a factory that writes the given tables (others empty) and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def samples_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read across all scans of the samples table."""
    row_count = spark.sparkContext.accumulator(0)
    read_samples = Telemetry.samples.func

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    def read_and_count_samples(telemetry: Telemetry):
        df = read_samples(telemetry)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(Telemetry, "samples", property(read_and_count_samples))
    return row_count
