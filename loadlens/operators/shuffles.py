"""Shuffle helpers that limit shuffle size on disk and partition size in memory.

Telemetry is highly repetitive. A sample takes a few bytes in Parquet but a few hundred as a row,
nearly all of it series identifiers. Rows that differ only in their ``varying`` columns are therefore
shuffled as one packed row (a "pack"), in which those columns are arrays. Spark sizes partitions by
compressed bytes, a poor estimate for such rows, so task counts here use the uncompressed row size.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from loadlens.session import register_pickle_by_value
from loadlens.storage import PersistFn, checkpoint

register_pickle_by_value(__name__)

TASK_BYTES_SETTING = "spark.loadlens.taskBytes"

_DEFAULT_TASK_BYTES = 96 * 1024**2
# A task packs this many bytes at a time, regardless of its input size.
_BUFFER_BYTES = 32 * 1024**2
# Range partitions hold about equal numbers of packs, so pack size is capped to avoid skew.
_ROWS_PER_PACK = 128
_FIELD_BYTES = 8


def range_partition(rows: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Range-partition by ``order`` so each partition fits a task. ``size`` is total in-memory bytes."""
    num_tasks = estimate_task_count(rows.sparkSession, size)
    return (
        rows.repartitionByRange(num_tasks, *order)
        if num_tasks > 1
        else rows.repartitionByRange(*order)
    )


def range_partition_packed(
    rows: DataFrame,
    order: Sequence[str],
    varying: Collection[str],
    keep: PersistFn = checkpoint,
) -> DataFrame:
    """Apply ``range_partition``, packing rows for the shuffle. The input is computed eagerly, once.

    No ``order`` column may be in ``varying``. Grouping by all of ``order`` needs no further shuffle.
    """
    packed_df = keep(pack(rows, varying))
    array_cols = _existing_columns(rows, varying)
    unpacked_bytes = F.size(array_cols[0]) * (
        estimate_row_bytes(packed_df.drop(*array_cols)) + _FIELD_BYTES * len(array_cols)
    )
    return unpack(
        range_partition(packed_df, order, total_bytes(packed_df, unpacked_bytes)),
        varying,
    )


def checkpoint_packed(
    rows: DataFrame, varying: Collection[str], keep: PersistFn = checkpoint
) -> DataFrame:
    """Checkpoint the rows in packed form and return them unpacked."""
    return unpack(keep(pack(rows, varying)), varying)


def pack(rows: DataFrame, varying: Collection[str]) -> DataFrame:
    """Collect ``varying`` columns into arrays for nearby rows of a partition that are otherwise equal.

    This works like ``collect_list``, but avoids sorting the task's entire input.
    """
    columns = (
        array(name).alias(name) if name in varying else name for name in rows.columns
    )
    return rows.mapInArrow(
        partial(_pack_partition, varying=set(varying)), rows.select(*columns).schema
    )


def unpack(packed_df: DataFrame, varying: Collection[str]) -> DataFrame:
    """Explode the output of ``pack`` back into the original rows, preserving its partitioning."""
    array_cols = _existing_columns(packed_df, varying)
    shared_cols = [name for name in packed_df.columns if name not in array_cols]
    return packed_df.select(*shared_cols, inline(arrays_zip(*array_cols))).select(
        packed_df.columns
    )


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` bytes: 1 if that is enough, otherwise at least one per core."""
    min_tasks = math.ceil(
        size / int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    )
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


def total_bytes(rows: DataFrame, row_bytes: Column | None = None) -> int:
    """Return the sum of ``row_bytes`` over all rows, using ``estimate_row_bytes`` by default."""
    return (
        rows.agg(
            F.sum(estimate_row_bytes(rows) if row_bytes is None else row_bytes)
        ).first()[0]
        or 0
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in bytes in Spark's binary row format."""
    field_sizes = (
        _estimate_field_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return sum(field_sizes, lit(_FIELD_BYTES).cast("long"))


def _estimate_field_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_field_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        data_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_field_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_field_bytes(map_keys(value), ArrayType(kind.keyType))
        data_bytes = key_bytes + _estimate_field_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    else:
        return lit(_FIELD_BYTES)
    return _FIELD_BYTES + coalesce(data_bytes, lit(0))


def _existing_columns(rows: DataFrame, names: Collection[str]) -> list[str]:
    return [name for name in rows.columns if name in names]


def _pack_partition(
    batches: Iterable[pa.RecordBatch], varying: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition, buffering the output until the input is exhausted.

    The connection to a Python worker can stall while it is full in both directions. Large
    outputs spill to a temporary file.
    """
    packed_batches = _pack_batches(batches, varying)
    if (first_batch := next(packed_batches, None)) is None:
        return
    with SpooledTemporaryFile(_BUFFER_BYTES) as spool:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with pa.ipc.new_stream(spool, first_batch.schema, options=options) as writer:
            writer.write_batch(first_batch)
            for batch in packed_batches:
                writer.write_batch(batch)
        spool.seek(0)
        yield from pa.ipc.open_stream(
            spool, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], varying: Collection[str]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        names = batch.schema.names
        group_ids = _dictionary_encode(
            batch.select([n for n in names if n not in varying]).to_struct_array()
        )
        sort_indices, counts = np.argsort(group_ids, kind="stable"), np.bincount(
            group_ids
        )
        index_in_group = np.arange(len(batch)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        pack_starts = np.flatnonzero(index_in_group % _ROWS_PER_PACK == 0)
        offsets = pa.array(np.append(pack_starts, len(batch)), pa.int32())
        columns = [
            (
                pa.ListArray.from_arrays(offsets, batch[name].take(sort_indices))
                if name in varying
                else batch[name].take(sort_indices[pack_starts])
            )
            for name in names
        ]
        yield pa.record_batch(columns, names)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield from table.to_batches()
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode each distinct value as a unique integer up to ``len(values)``, using 0 for null."""
    if pa.types.is_struct(values.type):
        codes = np.zeros(len(values), np.int64)
        for field in values.flatten():
            codes = _dictionary_encode(
                pa.array(codes * (len(values) + 1) + _dictionary_encode(field))
            )
    elif isinstance(values, pa.ListArray):
        # This also covers maps (lists of pairs). Each list's item codes are compared as one byte string.
        item_codes = _dictionary_encode(values.values)
        offsets = values.offsets.to_numpy().astype(np.int64) * item_codes.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(item_codes)]
        codes = _dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(values), buffers)
        )
    else:
        return (
            values.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )
    return codes * values.is_valid().to_numpy(zero_copy_only=False)
