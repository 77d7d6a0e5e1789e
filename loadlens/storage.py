"""Hadoop file system helpers and the cluster's shared working directory.

All access uses the session's Hadoop configuration, so any store Spark can write to is supported.
This module only handles paths and listings; file contents stay on the executors.
"""

from __future__ import annotations

import atexit
import functools
import re
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlparse
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Eagerly materializes a DataFrame: ``checkpoint``, or the function yielded by ``scratch_space``.
PersistFn = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Hadoop settings that disable the hidden checksum sidecar files on local disks.
NO_CHECKSUM_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Reader options that fail the job on corrupt or missing files, regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Storage requests are I/O-bound, so run this many concurrently.
_PARALLEL_REQUESTS = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which every executor can access."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _get_local_shared_folder()
    default_dir = qualify_path(spark, "loadlens-work")
    if urlparse(default_dir).scheme == "file":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return default_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/{job}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a ``checkpoint`` function whose files are deleted when the block exits.

    Spark normally retains checkpoint and shuffle files until garbage collection triggers cleanup.
    Here, upstream shuffle files are removed as soon as the checkpoint is written.
    """
    checkpoint_paths = []

    def persist(rows: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(rows)
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        # Traverse the lineage first: Spark only cleans dependencies it has already resolved.
        rows.rdd.toDebugString()
        rows.rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed_df

    try:
        yield persist
    finally:
        for checkpoint_path in checkpoint_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_path)
            fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_files(rows: DataFrame) -> list[str]:
    """Return ``rows.inputFiles()`` without a Py4J round trip per file."""
    return _java_array_to_strings(rows.sparkSession, rows._jdf.inputFiles())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with the scheme of the file system Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def new_backup_path(spark: SparkSession, path: str) -> str:
    """Return a unique backup path next to ``path``. Replaced output is never deleted."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/_replaced/{name}-{uuid4().hex}"


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique, hidden staging path next to ``path`` and delete it on exit."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    staging_path = f"{parent}/_{name}-{uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply an I/O-bound function to each item in a thread pool, preserving order."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return list(pool.map(func, items))


class StoredFile(NamedTuple):
    """A file's relative path, size, and modification time in epoch milliseconds."""

    name: str
    size: int
    modified_ms: int


class Folder:
    """A directory whose files are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._file_system, hadoop_path = _resolve_hadoop_path(
            spark, path, NO_CHECKSUM_SETTINGS
        )
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._file_system.makeQualified(hadoop_path).toString().rstrip("/")

    def all_files(self) -> list[StoredFile]:
        """List all files recursively, including the ``_`` and ``.`` prefixed ones Spark skips."""
        files = []

        def scan_directory(prefix: str) -> list[str]:
            subdirs = []
            for status in self._file_system.listStatus(self._at(prefix)):
                name = prefix + status.getPath().getName()
                if status.isDirectory():
                    subdirs.append(f"{name}/")
                else:
                    files.append(
                        StoredFile(name, status.getLen(), status.getModificationTime())
                    )
            return subdirs

        pending_dirs = [""]
        while pending_dirs:
            pending_dirs = [
                prefix
                for subdirs in parallel_map(scan_directory, pending_dirs)
                for prefix in subdirs
            ]
        return sorted(files)

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths matching a Hadoop glob, or ``[]`` if the folder is missing."""
        statuses = self._file_system.globStatus(
            self._new_path(f"{literal(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return sorted(
            path[len(self.path) + 1 :]
            for path in _java_array_to_strings(self.spark, paths)
        )

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` is an existing file in this folder."""
        return self._file_system.isFile(self._at(name))

    def uri(self, name: str) -> str:
        """Return a file's URI, with special characters percent-encoded."""
        return self._at(name).toUri().toString()

    def put(self, draft: str, name: str, fallback: str) -> None:
        """Rename the staged file ``draft`` to ``name``, replacing any existing file.

        Where rename cannot overwrite, as on HDFS and object stores, the existing file is first
        moved to the backup path ``fallback``. It is restored if the retried rename fails.
        """
        source = self._new_path(draft)
        target = self._at(name)
        if self._file_system.isDirectory(target):
            # Hadoop would move the staged file into the directory and report success.
            raise IsADirectoryError(f"{self.path}/{name}")
        try:
            self._move(source, target)
        except (OSError, Py4JJavaError):
            if not (self.has_file(name) and self._file_system.exists(source)):
                raise
            backup = self._new_path(fallback)
            self._move(target, backup)
            try:
                self._move(source, target)
            except BaseException:
                self._move(backup, target)
                raise

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _move(self, source, target) -> None:
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(source, target):
            raise OSError(f"Could not rename {source} to {target}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
):
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in (settings or {}).items():
        hadoop_conf.set(name, value)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


@functools.cache
def _get_local_shared_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="loadlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
