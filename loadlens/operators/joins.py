"""Joins of a large table with a lookup table whose size is not known in advance.

The lookup table is measured first. If it fits Spark's broadcast threshold, it is broadcast and the
large table is never shuffled. Otherwise the large table's join keys are counted, and only hot keys
are salted, in proportion to their row counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_date,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from loadlens.functions.times import from_micros, inclusive_end, period_index
from loadlens.operators.shuffles import pack, estimate_row_bytes, unpack
from loadlens.storage import checkpoint

DEFAULT_SLOT_SECONDS = 3600
SLOT_MODULUS = 1024
WINDOW_COLUMNS = ("window_start", "window_end")

# A hash join cannot spill, so it is used only while the build side per task stays below this size.
_HASH_JOIN_BYTES_PER_TASK = 64 * 1024**2
_MIN_ROWS_PER_SALT = 32
_FIELD_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join with skew handling. ``spread_by`` is a ``df`` column that varies within a hot key."""
    lookup_df = checkpoint(lookup_df)
    lookup_bytes = lookup_df.agg(_total_bytes(lookup_df)).first()[0]
    return _skew_aware_join(df, lookup_df, lookup_bytes, on, lit(True), how, spread_by)


def join_windows(
    df: DataFrame,
    windows: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    slot_s: int = DEFAULT_SLOT_SECONDS,
    varying: Collection[str] = (),
    store_packs: bool = False,
) -> DataFrame:
    """Range-join each row to the windows that match its join key and contain its ``ts``.

    Windows are half-open, from ``window_start`` to ``window_end``. Time is bucketed into slots of
    ``slot_s`` seconds, ideally about the typical window length, and the slot is added to the join
    key. A row is therefore compared only with nearby windows, however often its key is reused, and
    a hot key is split over time. Slot numbers wrap around, which limits the replication of a very
    long window; every match is still checked against the exact bounds.

    If many rows differ only in a few columns, pass those as ``varying`` to pack the rows for the
    shuffle. This reads every column of ``df``, so drop unneeded columns first. With
    ``store_packs``, hot keys are counted from a checkpoint of the packed rows, so ``df`` is
    computed once instead of twice. The checkpoint takes about as much extra disk as the shuffle.
    """
    first_slot = period_index("window_start", slot_s)
    last_slot = least(
        period_index(inclusive_end("window_end"), slot_s), first_slot + SLOT_MODULUS - 1
    )
    slots_df = checkpoint(
        windows.filter(col("window_start") < col("window_end"))
        .withColumn("_slot", explode(sequence(first_slot, last_slot)))
        .withColumn("_slot", pmod("_slot", lit(SLOT_MODULUS)))
    )
    size_bytes, start, end = slots_df.agg(
        _total_bytes(slots_df), *_overall_bounds()
    ).first()

    if how in ("inner", "left_semi"):
        # A join condition does not prune files, so also filter on the overall time bounds.
        df = filter_time_range(df, from_micros(start), from_micros(end))
    df = df.withColumn("_slot", pmod(period_index("ts", slot_s), lit(SLOT_MODULUS)))
    in_window = (col("ts") >= col("window_start")) & (col("ts") < col("window_end"))
    joined_df = _skew_aware_join(
        df,
        slots_df,
        size_bytes,
        [*on, "_slot"],
        in_window,
        how,
        "ts",
        varying,
        store_packs,
    )
    return joined_df.drop("_slot")


def filter_to_span(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the rows from the start of the first window to the end of the last."""
    return filter_time_range(
        df, *map(from_micros, windows.agg(*_overall_bounds()).first())
    )


def filter_time_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Filter to ``start <= ts < end`` using predicates that can be pushed down to the scan.

    The bounds are also applied to the stored columns that correspond to ``ts``: ``timestamp_ms``
    in logs, and the ``day`` partition column of ingested tables.
    """
    df = df.filter((col("ts") >= start) & (col("ts") < end))
    for column, convert in {"timestamp_ms": unix_millis, "day": to_date}.items():
        if column in df.columns:
            df = df.filter(col(column).between(convert(start), convert(end)))
    return df


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _overall_bounds() -> list[Column]:
    return [unix_micros(F.min("window_start")), unix_micros(F.max("window_end"))]


def _total_bytes(df: DataFrame) -> Column:
    return coalesce(F.sum(estimate_row_bytes(df)), lit(0))


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, casting integers to long so both sides match even if their widths differ."""
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return xxhash64(
        *(col(name).cast("long") if name in integer_cols else name for name in on)
    )


def _find_hot_keys(
    df: DataFrame, key: Column, num_partitions: int
) -> dict[int, list[int]]:
    """Return the ``key`` values with over half an average partition's rows, grouped by salt count.

    There are fewer than ``2 * num_partitions`` hot keys. Salt counts are powers of two.
    """
    counts_df = df.select(key.alias("key")).rollup("key").count()
    key_counts = dict(
        counts_df.orderBy(desc("count")).limit(2 * num_partitions + 1).collect()
    )
    rows_per_salt = max(
        key_counts.pop(None, 0) // (2 * num_partitions), _MIN_ROWS_PER_SALT
    )
    hot_keys = defaultdict(list)
    for value, count in key_counts.items():
        if count > rows_per_salt:
            hot_keys[2 ** ((count - 1) // rows_per_salt).bit_length()].append(value)
    return hot_keys


def _salt_count(key: Column, hot_keys: Mapping[int, list[int]]) -> Column:
    return coalesce(
        *(when(key.isin(keys), num_salts) for num_salts, keys in hot_keys.items()),
        lit(1),
    )


def _skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    on: Sequence[str],
    condition: Column,
    how: str,
    spread_by: str,
    varying: Collection[str] = (),
    store_packs: bool = False,
) -> DataFrame:
    spark = lookup_df.sparkSession
    if lookup_bytes <= get_broadcast_threshold(spark):
        lookup_df = broadcast(lookup_df)
    else:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if varying and how in ("inner", "left_semi"):
            # Drop null join keys early; Spark would only drop them after they have been packed.
            df = df.filter(reduce(and_, map(isnotnull, on)))
        key = _key_hash(df, on)
        unpacked_df, salt_source = df, col(spread_by)
        if varying and store_packs:
            # Checkpointed packs have stable row IDs, so even identical packs can get different salts.
            df, salt_source = (
                checkpoint(pack(df, varying)),
                monotonically_increasing_id(),
            )
            unpacked_df = unpack(df, varying)
        elif varying:
            # Salt each pack by its shared columns, cast to string so that maps can be hashed too.
            shared_struct = struct(
                *(name for name in df.columns if name not in varying)
            )
            df, salt_source = pack(df, varying), shared_struct.cast("string")
        if hot_keys := _find_hot_keys(unpacked_df, key, num_partitions):
            # Use a hash rather than a random salt so that task retries partition rows identically.
            df = df.withColumn(
                "_salt", pmod(F.hash(salt_source), _salt_count(key, hot_keys))
            )
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), _salt_count(key, hot_keys) - 1))
            )
            on = [*on, "_salt"]
        if varying:
            df = unpack(df.repartition(num_partitions, *on), varying)
        # Spark's own size estimate ignores exploded rows, so without a hint it could still broadcast.
        fits_in_memory = lookup_bytes <= num_partitions * _HASH_JOIN_BYTES_PER_TASK
        lookup_df = lookup_df.hint("shuffle_hash" if fits_in_memory else "merge")
    key_aliases = {name: f"_side_{name}" for name in on}
    keys_match = reduce(
        and_, (col(name) == col(alias) for name, alias in key_aliases.items())
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), keys_match & condition, how
    )
    return joined_df.drop("_salt", *key_aliases.values())
