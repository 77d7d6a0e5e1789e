"""Metric series catalog and cardinality estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from loadlens.functions.dimensions import dims_key, dims_label, dims_level
from loadlens.operators.series import filter_metric_names, list_series, with_series_key
from loadlens.sources.telemetry import Telemetry

# A sketch of 2^14 entries is exact up to that count, with a standard error of 0.8% beyond it.
_SKETCH_BITS = 14


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct series, ignoring dimension order, with their time ranges and sample counts."""
    return list_series(Telemetry(spark, data_dir).samples).select(
        "namespace",
        "metric_name",
        dims_key("dims").alias("dims_key"),
        dims_label("dims").alias("label"),
        dims_level(col("dims")).alias("dim_level"),
        "first_ts",
        "last_ts",
        "samples",
        "valid_samples",
    )


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active series per namespace for each day and its trailing week.

    Samples are scanned once to build daily theta sketches; each week is the union of seven of them.
    """
    sketch = theta_sketch_agg(xxhash64("metric_name", "dims"), _SKETCH_BITS)
    daily_sketches = (
        with_series_key(filter_metric_names(Telemetry(spark, data_dir).samples))
        .groupBy("namespace", to_date("ts").alias("day"))
        .agg(count("*").alias("samples"), sketch.alias("sketch"))
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("namespace", date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(is_same_day, col("samples"))).alias("samples"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias(
                "series_day"
            ),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "series_week"
            ),
        )
        .dropna(subset=["samples"])
    )
