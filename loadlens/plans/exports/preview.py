"""Preview the standard metric export's selectors and matching series without writing output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loadlens.functions.dimensions import dims_key, sorted_dims
from loadlens.operators.artefacts import build_standard_selectors
from loadlens.operators.joins import WINDOW_COLUMNS
from loadlens.operators.runs import with_export_window
from loadlens.operators.selectors import active_series, match_selectors
from loadlens.sources.telemetry import Telemetry


def run_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectors for each run's two metric files, with the run's export window."""
    data = Telemetry(spark, data_dir)
    dims_key_column = dims_key(sorted_dims(col("dimensions"))).alias("dims_key")
    return (
        build_standard_selectors(data.runs, data.members)
        .join(with_export_window(data.runs), "run_id")
        .select("run_id", "artefact", "namespace", dims_key_column, *WINDOW_COLUMNS)
    )


def run_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in each run's two metric files, with the number of matching selectors."""
    data = Telemetry(spark, data_dir)
    selectors = build_standard_selectors(data.runs, data.members)
    series_key = ["namespace", "metric_name", dims_key("dims").alias("dims_key")]
    return (
        match_selectors(active_series(data.samples, data.runs), selectors, data.runs)
        .groupBy("run_id", "artefact", *series_key)
        .agg(count("*").alias("selectors"))
    )
