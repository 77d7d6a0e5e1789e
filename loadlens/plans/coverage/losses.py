"""Find telemetry missing from exports: late arrivals, unmatched samples and reporting gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from loadlens.functions.dimensions import dims_key
from loadlens.functions.times import bucket_start, minutes_between, add_minutes
from loadlens.operators.artefacts import (
    get_artefact_records,
    get_run_match_keys,
    series_match_keys,
    build_standard_selectors,
)
from loadlens.operators.columns import compute_once
from loadlens.operators.joins import WINDOW_COLUMNS, join_windows
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.series import list_series, select_sample_times
from loadlens.operators.shuffles import checkpoint_packed
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint


def export_late_loss(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = (0, 1, 5, 15, 60, 1440)
) -> DataFrame:
    """Count the late rows and incomplete runs per artefact for each export delay, in minutes."""
    data = Telemetry(spark, data_dir)
    missed_by_wait = [
        struct(
            lit(wait).alias("wait_minutes"),
            count_if(col("ingested_at") > add_minutes("window_end", wait)).alias(
                "missed"
            ),
        )
        for wait in waits
    ]
    return (
        get_artefact_records(data.samples, data.logs, data.runs, data.members)
        .groupBy("run_id", "artefact")
        .agg(count("*").alias("held"), array(*missed_by_wait).alias("waits"))
        .select("artefact", "held", inline("waits"))
        .groupBy("artefact", "wait_minutes")
        .agg(
            F.sum("held").alias("source_rows"),
            F.sum("missed").alias("missed_rows"),
            count("*").alias("runs_with_data"),
            count_if(col("missed") > 0).alias("runs_incomplete"),
        )
    )


def unexported_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise valid samples absent from all standard artefacts, by namespace, dimensions and day.

    The ``reason`` is ``no_run`` if no run selects the series, and otherwise ``outside_window``.
    """
    data = Telemetry(spark, data_dir)
    selectors = build_standard_selectors(data.runs, data.members)
    run_keys = checkpoint(
        get_run_match_keys(data.runs, selectors).select("claim", *WINDOW_COLUMNS)
    )
    # A series has at most two match keys; a sample is unexported only if neither matches.
    first_key, second_key = (get("claims", index) for index in (0, 1))
    join_keys = {
        "claim": coalesce(first_key, second_key),
        "other_claim": when(first_key.isNotNull(), second_key),
    }

    def anti_join_windows(df: DataFrame, join_key: str) -> DataFrame:
        windows = run_keys.withColumnRenamed("claim", join_key)
        return join_windows(
            df, windows, [join_key], "left_anti", varying=["ts"], store_packs=True
        )

    sample_times = select_sample_times(data.samples).drop("unit", "ingested_at")
    keyed_samples = (
        compute_once(sample_times, "claims", series_match_keys())
        .withColumns(join_keys)
        .drop("claims")
    )
    unmatched = checkpoint_packed(anti_join_windows(keyed_samples, "claim"), ["ts"])
    has_second_key = col("other_claim").isNotNull()
    unexported = unmatched.filter(~has_second_key).union(
        anti_join_windows(unmatched.filter(has_second_key), "other_claim")
    )
    summary = (
        list_series(unexported, by=[*join_keys, to_date("ts").alias("day")])
        .groupBy("namespace", "dims", *join_keys, "day")
        .agg(
            F.sum("samples").alias("samples"),
            count("*").alias("metric_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            lit("no_run").alias("reason"),
        )
    )

    known_keys = run_keys.select(
        "claim", lit("outside_window").alias("found")
    ).distinct()
    for join_key in join_keys:
        summary = summary.join(
            known_keys.withColumnRenamed("claim", join_key), join_key, "left"
        )
        summary = summary.withColumn("reason", coalesce("found", "reason")).drop(
            "found"
        )
    measures = ["samples", "metric_count", "first_ts", "last_ts"]
    dims_key_column = dims_key("dims").alias("dims_key")
    return summary.select("namespace", dims_key_column, "day", "reason", *measures)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each run's node metrics, with the values before and after each gap."""
    data = Telemetry(spark, data_dir)
    series_key = ["run_id", "node", "metric_name"]
    series_window = Window.partitionBy(series_key).orderBy("bucket")
    gap_start = add_minutes(lag("bucket").over(series_window), 1)
    return (
        get_run_node_samples(data.samples, data.runs, data.members)
        .groupBy(*series_key, bucket_start("ts").alias("bucket"))
        .agg(avg("value").alias("value"))
        .select(
            *series_key,
            gap_start.alias("gap_start"),
            col("bucket").alias("gap_end"),
            minutes_between(gap_start, "bucket").alias("missing_minutes"),
            lag("value").over(series_window).alias("value_before"),
            col("value").alias("value_after"),
        )
        .filter(col("missing_minutes") > 0)
    )
