"""Filter samples by validity and series, and list the series they belong to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, size

from loadlens.conventions import CACHE_NAMESPACE, NODE_DIMENSION
from loadlens.functions.dimensions import (
    get_dimension,
    get_first_dimension,
    has_only_dimensions,
    sorted_dims,
)
from loadlens.functions.metrics import has_metric_name, is_finite

SERIES_KEY = ("namespace", "metric_name", "dims")
SAMPLE_COLUMNS = (
    "ts",
    "namespace",
    "metric_name",
    "dimensions",
    "value",
    "unit",
    "ingested_at",
)
# Columns that vary between samples of the same series.
PER_SAMPLE_COLUMNS = ("ts", "value", "ingested_at")


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep the samples that have a metric name and a finite value."""
    return samples.filter(has_metric_name() & is_finite(col("value")))


def select_sample_times(samples: DataFrame) -> DataFrame:
    """Return valid samples for count-only work, with ``value`` set to 0 and ``ingested_at`` to null.

    Values compress poorly, so they would otherwise dominate the shuffle size of packed rows.
    """
    placeholders = {"value": lit(0.0), "ingested_at": lit(None).cast("timestamp")}
    return filter_valid_samples(samples).withColumns(placeholders)


def with_series_key(samples: DataFrame) -> DataFrame:
    """Add ``dims``, which together with the namespace and metric name identifies a row's series."""
    return samples.withColumn("dims", sorted_dims(col("dimensions")))


def filter_metric_names(
    samples: DataFrame, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Keep the named metrics. An empty list keeps every metric that has a name."""
    samples = samples.filter(has_metric_name())
    return (
        samples.filter(col("metric_name").isin(*metric_names))
        if metric_names
        else samples
    )


def select_series(
    samples: DataFrame, namespace: str, dimensions: Mapping[str, str] | None = None
) -> DataFrame:
    """Keep the series in a namespace whose dimensions contain the given key-value pairs."""
    condition = col("namespace") == namespace
    for name, value in (dimensions or {}).items():
        condition &= get_dimension(name) == value
    return samples.filter(condition)


def select_exact_series(
    samples: DataFrame, namespace: str, metric_name: str, dimensions: Mapping[str, str]
) -> DataFrame:
    """Keep the single series whose dimensions exactly match the given key-value pairs."""
    metric_samples = filter_metric_names(
        select_series(samples, namespace, dimensions), [metric_name]
    )
    return metric_samples.filter(
        greatest(size("dimensions"), lit(0)) == len(dimensions)
    )


def filter_node_samples(
    samples: DataFrame, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Keep valid cache samples whose only dimension is the node, and add it as ``node``.

    Metrics are also reported per group, per process and overall. Filtering to the node level
    prevents double counting in sums.
    """
    cache_samples = select_series(
        filter_valid_samples(filter_metric_names(samples, metric_names)),
        CACHE_NAMESPACE,
    )
    return cache_samples.filter(has_only_dimensions(NODE_DIMENSION)).withColumn(
        "node", get_first_dimension()
    )


def list_series(samples: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Return the first and last timestamps and the sample counts per series and ``by`` group."""
    return (
        with_series_key(filter_metric_names(samples))
        .groupBy(*by, *SERIES_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("samples"),
            count_if(is_finite(col("value"))).alias("valid_samples"),
        )
    )
