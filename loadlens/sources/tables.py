"""Partitioned Parquet tables with incremental batch appends and updates.

A table consists only of partition directories such as ``day=2024-03-05/batch=7``, so any reader can
open it. New partitions are staged next to the table and renamed into place. This works like Spark's
dynamic partition overwrite, except that it can also clear a partition, and it moves replaced data
to ``_replaced`` instead of deleting it.

All writes are idempotent, so a failed job recovers by rerunning its last batch. Concurrent writers
to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros
from pyspark.sql.types import StructType

from loadlens import storage
from loadlens.functions.times import from_micros
from loadlens.storage import Folder

DAY, BATCH = "day", "batch"

_MARKER_FILE = "_TABLE"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Read a table, optionally pruned to ``days`` (ISO dates) without listing other days' files.

    If ``schema`` is given, the result has those columns and is empty if the table does not exist
    yet. ``days`` only applies when ``schema`` is given.
    """
    reader = spark.read.options(basePath=path, **storage.STRICT_READ_OPTIONS)
    paths = [path]
    if schema is None:
        return reader.parquet(storage.literal(path))
    if days is not None or not storage.exists(spark, path):
        paths = [
            f"{path}/{DAY}={day}"
            for day in list_stored_days(spark, path)
            if day in days
        ]
    if not paths:
        return spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    return (
        reader.schema(schema).parquet(*map(storage.literal, paths)).select(schema.names)
    )


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether this module created ``path``. It never writes to other existing paths."""
    return storage.exists(spark, f"{path}/{_MARKER_FILE}")


def list_stored_days(spark: SparkSession, path: str) -> list[str]:
    """Return the table's ``day`` partition values in ascending order."""
    return _top_level_partition_values(Folder(spark, path).matching(f"{DAY}=*"))


def get_next_batch_id(spark: SparkSession, path: str) -> int:
    """Return the next batch ID for a table partitioned only by batch."""
    return 1 + max(
        map(
            int, _top_level_partition_values(Folder(spark, path).matching(f"{BATCH}=*"))
        ),
        default=0,
    )


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (DAY,),
    rebalance: bool = True,
) -> list[str]:
    """Write or overwrite batch ``batch_id``, using ``batch`` as the last partition column."""
    scope = "/".join([*(f"{name}=*" for name in partition_by), f"{BATCH}={batch_id}"])
    batch_df = df.withColumn(BATCH, lit(batch_id))
    return replace_partitions(
        batch_df, path, [*partition_by, BATCH], [scope], rebalance
    )


def append_new_rows(
    df: DataFrame, path: str, batch_id: int, key_cols: Sequence[str], time_col: str
) -> None:
    """Deduplicate ``df`` and write the rows whose key is not in an earlier batch.

    A given key must always have the same ``day`` and ``time_col`` values. The lookup scans only the
    day partitions present in ``df``, and skips files that end before its earliest timestamp.
    """
    deduped_df = storage.checkpoint(df.distinct().withColumn(BATCH, lit(batch_id)))
    bounds_df = deduped_df.agg(
        collect_set(col(DAY).cast("string")), unix_micros(F.min(time_col))
    )
    days, min_micros = bounds_df.first()
    existing_df = read_table(df.sparkSession, path, deduped_df.schema, days)
    prior_df = existing_df.filter(
        (col(BATCH) < batch_id) & (col(time_col) >= from_micros(min_micros))
    )
    write_batch(deduped_df.join(prior_df, list(key_cols), "left_anti"), path, batch_id)


def upsert(
    partials_df: DataFrame,
    path: str,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
    days: Collection[str] = ("*",),
    rebalance: bool = True,
) -> None:
    """Write a batch of partial results to ``PATH_parts`` and rebuild the affected days in ``path``.

    ``merge_fn`` reduces a day's partial results from all batches to the final rows, so a row's key
    must determine its ``day``. An existing batch with the same ID is replaced for the given
    ``days`` (all days by default).
    """
    spark = partials_df.sparkSession
    batch_df = partials_df.withColumn(BATCH, lit(batch_id))
    scope = [f"{DAY}={day}/{BATCH}={batch_id}" for day in days]
    affected_days = replace_partitions(
        batch_df, f"{path}_parts", [DAY, BATCH], scope, rebalance
    )
    merged_df = merge_fn(
        read_table(spark, f"{path}_parts", batch_df.schema, affected_days)
    )
    replace_partitions(
        merged_df, path, [DAY], [f"{DAY}={day}" for day in affected_days], rebalance
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    scope: Collection[str] = (),
    rebalance: bool = True,
) -> list[str]:
    """Overwrite the partitions present in ``df`` and clear any others that match ``scope``.

    ``scope`` holds glob patterns such as ``day=*/batch=7``. With ``rebalance``, rows are shuffled
    so that small partitions get a single file and large ones get several. Returns the affected
    values of the first partition column.
    """
    spark = df.sparkSession
    partition_glob = "/".join(f"{name}=*" for name in partition_by)
    is_new = not storage.exists(spark, path)
    if not (is_new or is_table(spark, path)):
        raise FileExistsError(f"{path} exists and is not a table")

    with storage.draft_of(spark, path) as temp_dir:
        output_df = df.hint("rebalance", *partition_by) if rebalance else df
        output_df.write.partitionBy(*partition_by).parquet(temp_dir)
        written = Folder(spark, temp_dir).matching(partition_glob)
        if is_new:
            if not written:
                _write_schema_metadata(df, temp_dir)
            storage.touch(spark, f"{temp_dir}/{_MARKER_FILE}")
            storage.rename(spark, temp_dir, path)
            return _top_level_partition_values(written)

        existing = Folder(spark, path).matching(partition_glob)
        staged = set(written)
        in_scope = {
            name for pattern in scope for name in existing if fnmatchcase(name, pattern)
        }
        stale = in_scope | staged.intersection(existing)
        backup_dir = storage.new_backup_path(spark, path)

        def swap_partition(partition: str) -> None:
            if partition in stale:
                storage.rename(
                    spark, f"{path}/{partition}", f"{backup_dir}/{partition}"
                )
            if partition in staged:
                storage.rename(spark, f"{temp_dir}/{partition}", f"{path}/{partition}")

        if not written and stale == set(existing):
            _write_schema_metadata(df, path)
        storage.parallel_map(swap_partition, sorted(stale | staged))
    return _top_level_partition_values(stale | staged)


def _write_schema_metadata(df: DataFrame, table_dir: str) -> None:
    """Write a Parquet summary file so that readers can infer the schema of an empty table."""
    spark = df.sparkSession
    metadata_path = f"{table_dir}/_common_metadata"
    if not storage.exists(spark, metadata_path):
        with storage.draft_of(spark, table_dir) as temp_dir:
            df.limit(0).write.parquet(temp_dir)
            storage.rename(
                spark,
                f"{temp_dir}/{Folder(spark, temp_dir).matching('part-*')[0]}",
                metadata_path,
            )


def _top_level_partition_values(partitions: Collection[str]) -> list[str]:
    return sorted({name.partition("/")[0].partition("=")[2] for name in partitions})
