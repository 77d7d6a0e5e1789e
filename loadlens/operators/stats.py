"""Statistics per series and period.

A statistics table has a ``bucket`` and the measures ``sample_count``, ``total``, ``minimum`` and
``maximum``. These merge without loss, and a raw sample is just the statistics of one value, so
the same aggregation works for raw samples, stored tiers and upserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_entries,
    map_from_entries,
    struct,
    when,
)

from loadlens.conventions import NO_UNIT, STATISTICS
from loadlens.functions.dimensions import dims_key, dims_level, sorted_dims
from loadlens.functions.times import bucket_start, period_index
from loadlens.operators.series import (
    PER_SAMPLE_COLUMNS,
    SAMPLE_COLUMNS,
    SERIES_KEY,
    filter_valid_samples,
    with_series_key,
)
from loadlens.operators.shuffles import checkpoint_packed, range_partition_packed
from loadlens.storage import PersistFn, checkpoint

MEASURES = ("sample_count", "total", "average", "minimum", "maximum")
# Key columns of a time chunk: a range of consecutive periods of one series.
TIME_CHUNK_COLUMNS = ("_stretch", "_series")

_PERIODS_PER_TIME_CHUNK = 60


def samples_to_stats(samples: DataFrame) -> DataFrame:
    """Convert each valid sample to a single-sample statistics row."""
    return _with_measures(filter_valid_samples(samples))


def measure_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge statistics rows; apply ``with_average`` afterwards."""
    return [
        F.sum("sample_count").alias("sample_count"),
        F.sum("total").alias("total"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    ]


def with_average(stats: DataFrame) -> DataFrame:
    """Add ``average`` as total over sample count, since averaging averages would be incorrect."""
    return stats.withColumn("average", col("total") / col("sample_count"))


def merge_stats(
    stats: DataFrame, by: Sequence[str | Column], *others: Column
) -> DataFrame:
    """Merge the statistics rows of each group and compute the extra aggregates in ``others``."""
    return with_average(stats.groupBy(*by).agg(*measure_merge_aggregates(), *others))


def compute_period_stats(
    samples: DataFrame, period_s: int = 60, by: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics of the valid samples per ``by``, series, unit and period."""
    return rollup_period(samples_to_stats(samples), period_s, by)


def repartition_samples(
    samples: DataFrame,
    period_s: int = 60,
    by: Sequence[str] = (),
    keep: PersistFn = checkpoint,
) -> DataFrame:
    """Add ``TIME_CHUNK_COLUMNS`` and range-partition by ``by`` and time to bound partition size.

    With few samples per period, map-side aggregation saves nothing and fills the task's memory.
    Samples are instead packed for the shuffle, so a later aggregation whose keys include ``by`` and
    ``TIME_CHUNK_COLUMNS`` needs no further shuffle. The samples are read eagerly, once.
    """
    chunked = _with_time_chunk(samples, "ts", period_s, sorted_dims(col("dimensions")))
    return range_partition_packed(
        chunked, [*by, *TIME_CHUNK_COLUMNS], PER_SAMPLE_COLUMNS, keep
    )


def spread_stats(
    stats: DataFrame, period_s: int = 60, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition statistics before merging them, as ``repartition_samples`` does for samples."""
    chunked = _with_time_chunk(stats, "bucket", period_s, col("dims"))
    return range_partition_packed(
        chunked, [*by, *TIME_CHUNK_COLUMNS], _per_period_columns(stats, by)
    )


def time_chunk_index(time_column: str, period_s: int = 60) -> Column:
    """Return a chunk index that increases with ``time_column`` and is constant within a period."""
    return period_index(time_column, period_s * _PERIODS_PER_TIME_CHUNK)


def compute_stats_and_rejects(
    samples: DataFrame,
    reject_reason: Column,
    period_s: int = 60,
    by: Sequence[str] = (),
    others: Sequence[Column] = (),
    keep: PersistFn = checkpoint,
) -> tuple[DataFrame, DataFrame]:
    """``period_stats`` of the samples without a ``fault``, and the other samples, from one pass.

    A rejected sample is a group of its own in the same aggregate. It comes back with ``by``, its
    fault as ``reason``, and its number of ``copies``. Both results last as long as what ``keep``
    stores.
    """
    reject_struct = struct(reject_reason.alias("reason"), *SAMPLE_COLUMNS)
    reject_key = reject_struct.withField("dimensions", map_entries("dimensions"))
    flagged = samples.withColumn(
        "rejected", when(reject_reason.isNotNull(), reject_key)
    )
    if not others:
        required_columns = {
            *by,
            "rejected",
            "ts",
            "namespace",
            "metric_name",
            "dimensions",
            "value",
            "unit",
        }
        flagged = flagged.drop(*set(flagged.columns) - required_columns)
    sample_stats = _with_measures(repartition_samples(flagged, period_s, by, keep))
    merged = rollup_period(
        sample_stats, period_s, [*by, "rejected", *TIME_CHUNK_COLUMNS], others
    ).drop(*TIME_CHUNK_COLUMNS)
    merged = checkpoint_packed(
        merged, _per_period_columns(merged, [*by, "rejected"]), keep
    )
    is_accepted = col("rejected").isNull()
    copies = col("sample_count").alias("copies")
    rejects = merged.filter(~is_accepted).select(*by, "rejected.*", copies)
    return (
        merged.filter(is_accepted).drop("rejected"),
        rejects.withColumn("dimensions", map_from_entries("dimensions")),
    )


def rollup_period(
    stats: DataFrame,
    period_s: int = 300,
    by: Sequence[str] = (),
    others: Sequence[Column] = (),
) -> DataFrame:
    """Roll statistics up to a multiple of their current period, keeping units separate."""
    bucket = bucket_start("bucket", period_s).alias("bucket")
    return merge_stats(stats, [*by, *SERIES_KEY, "unit", bucket], *others)


def aggregate_across_series(
    stats: DataFrame, period_s: int = 300, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each metric across series and units, per period and dimension level."""
    bucket = bucket_start("bucket", period_s).alias("bucket")
    level = dims_level(col("dims")).alias("dim_level")
    return merge_stats(
        merge_stats(stats, [*by, *SERIES_KEY, bucket]),
        [*by, "namespace", "metric_name", level, "bucket"],
        count("*").alias("series_count"),
    )


def unpivot_stats(stats: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null statistic, with ``stat`` and ``value`` columns."""
    id_columns = [name for name in stats.columns if name not in STATISTICS.values()]
    value_columns = [col(column).alias(stat) for stat, column in STATISTICS.items()]
    return stats.unpivot(id_columns, value_columns, "stat", "value").filter(
        col("value").isNotNull()
    )


def datapoint_columns() -> list[str | Column]:
    """Return the key columns of a datapoint in reports, with dimensions flattened to a string."""
    return [
        "namespace",
        "metric_name",
        dims_key("dims").alias("dims_key"),
        "unit",
        "bucket",
    ]


def _with_time_chunk(
    df: DataFrame, time_column: str, period_s: int, dims: Column
) -> DataFrame:
    # The hash is only used for partitioning. Series that collide are still grouped separately.
    series_hash = F.hash("namespace", "metric_name", dims)
    return df.withColumns(
        dict(
            zip(
                TIME_CHUNK_COLUMNS,
                (time_chunk_index(time_column, period_s), series_hash),
            )
        )
    )


def _per_period_columns(stats: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in stats.columns if name not in (*by, *SERIES_KEY, "unit")]


def _with_measures(samples: DataFrame) -> DataFrame:
    return with_series_key(samples).withColumns(
        {
            "unit": coalesce("unit", lit(NO_UNIT)),
            "bucket": col("ts"),
            "sample_count": lit(1).cast("long"),
            **dict.fromkeys(STATISTICS.values(), col("value")),
        }
    )
