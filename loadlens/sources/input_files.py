"""Input file discovery that includes the files Spark's defaults would silently skip.

By default, Spark skips files in non-partition subdirectories, files next to partition directories
and, when streaming, files more than a week older than the newest one. A cluster may also be
configured to ignore corrupt files. Here every file is read, or the job fails. Names starting with
``_`` or a dot are still ignored, because writers use those prefixes for incomplete output.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadlens import storage
from loadlens.sources.schemas import InputTable

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a crash.
_BATCH_BYTES_PER_CORE = 512 * 1024**2
# A file moved into a feed keeps its original modification time, which can be arbitrarily old.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


class MixedLayoutError(ValueError):
    """Raised when an input's files have inconsistent partition columns in their paths."""


class FileScan(NamedTuple):
    """An input's DataFrame (``rows``) and the reader options for its directory ``layout``."""

    rows: DataFrame
    layout: dict[str, str]


def scan_files(
    spark: SparkSession,
    table: InputTable,
    path: str | Sequence[str],
    source: str,
    **options: str,
) -> FileScan:
    """Recursively read the files under ``path`` using the given Spark file source.

    Partition directories such as ``namespace=X`` populate the matching table column; other
    directory names are ignored. Layout detection is skipped for a list of paths or when
    ``basePath`` is set, in which case ``options`` control file discovery.
    """

    def scan(layout_options: dict[str, str]) -> FileScan:
        reader = spark.read.options(
            **storage.STRICT_READ_OPTIONS | layout_options | options
        )
        return FileScan(
            reader.load(path, source, _get_read_schema(table, source)), layout_options
        )

    if not isinstance(path, str) or "basePath" in options:
        return scan({})
    recursive_scan = scan(_RECURSIVE_LOOKUP_OPTIONS)
    return (
        scan({})
        if _has_partition_columns(recursive_scan.rows, table, path)
        else recursive_scan
    )


def stream_files(
    spark: SparkSession, table: InputTable, path: str, source: str, **options: str
) -> DataFrame:
    """Stream existing and new files under ``path``, detecting the layout from existing files."""
    defaults = storage.STRICT_READ_OPTIONS | _MAX_FILE_AGE_OPTIONS
    if not options.keys() & {"maxBytesPerTrigger", "maxFilesPerTrigger"}:
        cores = spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(_BATCH_BYTES_PER_CORE * cores)
    if storage.is_file(spark, path):
        # File streams accept only directories and globs, so express the single file as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    elif storage.exists(spark, path):
        defaults |= scan_files(spark, table, path, source).layout
    reader = spark.readStream.options(**defaults | options)
    return reader.load(path, source, _get_read_schema(table, source))


def _get_read_schema(table: InputTable, source: str) -> str | None:
    return table.ddl if source == "parquet" else None


def _has_partition_columns(df: DataFrame, table: InputTable, path: str) -> bool:
    partition_re = re.compile(rf"/({'|'.join(table.fields.names)})=[^/]*(?=/)")
    layouts = {
        tuple(partition_re.findall(file)): file for file in storage.list_input_files(df)
    }
    if len(layouts) > 1:
        examples = " and ".join(sorted(layouts.values()))
        raise MixedLayoutError(
            f"The folders of {examples} name different columns of {table.name}"
        )
    if not any(layouts):
        return False
    base_path_cols = partition_re.findall(
        storage.qualify_path(df.sparkSession, path) + "/"
    )
    return tuple(base_path_cols) not in layouts
