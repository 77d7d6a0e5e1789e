"""Test the exact contents of exported files, including after reruns and failures."""

from __future__ import annotations

import csv
import hashlib
import random
import threading
from contextlib import nullcontext
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, format_string, lit, when
from loadlens.functions.formats import CSV_COLUMNS, format_csv_number
from loadlens.storage import Folder, checkpoint
from tests.building import make_log_event, members, make_run, sample

HEADER = "Timestamp,Namespace,MetricName,Stat,Value,Unit,Dimensions\r\n"


def read_files(folder, pattern: str = "*") -> dict[str, str]:
    paths = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in paths}


@pytest.fixture
def remote(spark, tmp_path):
    """Return a session, a folder URI on a fake remote filesystem, and its backing local directory.

    The URI scheme is registered only in the returned session.
    """
    session = spark.newSession()
    bucket = uuid4().hex
    local_dir = tmp_path / "mounted"
    local_dir.mkdir()
    session.conf.set(
        "fs.vault.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    session.conf.set(f"fs.viewfs.mounttable.{bucket}.link./out", local_dir.as_uri())
    return session, f"vault://{bucket}/out", local_dir


@pytest.fixture(params=["disk", "remote"])
def store(request, spark, tmp_path):
    """Return a session, an output folder, and a function that reads that folder or a subfolder."""
    if request.param == "disk":
        session, folder, local_dir = (
            spark.newSession(),
            f"{tmp_path}/disk",
            tmp_path / "disk",
        )
    else:
        session, folder, local_dir = request.getfixturevalue("remote")
    # Skip the hidden checksum file that the fake remote filesystem writes next to each file.
    pattern = "*" if request.param == "disk" else "[!.]*"
    return (
        session,
        folder,
        lambda subfolder="": read_files(local_dir / subfolder, pattern),
    )


def test_csv_number_format_matches_python_repr(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        1e-4,
        9.5e-5,
        1e-3,
        1e7,
        9999999.5,
        12345678.25,
        1e15,
        1e16,
        -2.5e-300,
    ]
    eighths = (rng.randint(-(10**9), 10**9) / 8 for _ in range(300))
    values += [number * 10.0 ** rng.randint(0, 5) for number in eighths]
    inexact_values = [
        rng.uniform(-1, 1) * 10.0 ** rng.randint(-9, 20) for _ in range(1000)
    ]
    df = spark.createDataFrame(
        [(value,) for value in values + inexact_values], "value double"
    )
    formatted = [row[0] for row in df.select(format_csv_number(col("value"))).collect()]
    assert formatted[: len(values)] == [repr(value) for value in values]
    assert [float(text) for text in formatted[len(values) :]] == inexact_values


def make_numbered_lines_df(spark, count: int):
    return spark.range(count, numPartitions=6).select(
        lit("only").alias("file"),
        when(col("id") == 0, "big.txt").alias("path"),
        format_string("%04d\n", "id").alias("text"),
        lit(1).cast("long").alias("records"),
        lit(2).cast("long").alias("sources"),
    )


def expected_big_file(count: int) -> dict[str, str]:
    return {"files/big.txt": "".join(f"{n:04d}\n" for n in range(count))}


@pytest.mark.parametrize("failing_rename", [None, 2, 3])
def test_put_leaves_complete_file_when_rename_cannot_overwrite(
    spark, tmp_path, monkeypatch, failing_rename
):
    (tmp_path / "draft").write_text("new")
    (tmp_path / "file").write_text("earlier")
    original_move, renames = Folder._move, []

    def move_without_overwrite(folder, source, target):
        renames.append(target)
        if len(renames) == failing_rename or Path(target.toUri().getPath()).exists():
            raise OSError("refused")
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "_move", move_without_overwrite)
    with pytest.raises(OSError, match="refused") if failing_rename else nullcontext():
        Folder(spark, str(tmp_path)).put(
            f"{tmp_path}/draft", "file", f"{tmp_path}/aside"
        )
    unchanged = {"draft": "new", "file": "earlier"}
    replaced = {"file": "new", "aside": "earlier"}
    assert read_files(tmp_path) == (unchanged if failing_rename else replaced)


def test_put_raises_and_preserves_target_when_staged_file_is_missing(spark, tmp_path):
    (tmp_path / "file.txt").write_text("earlier")
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        folder.put(f"{tmp_path}/lost", "file.txt", f"{tmp_path}/aside")
    assert read_files(tmp_path) == {"file.txt": "earlier"}
