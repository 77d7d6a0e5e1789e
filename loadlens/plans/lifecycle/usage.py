"""Attribution of cache node and load task usage to teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from loadlens.functions.liveness import RESOURCE_KINDS, is_live, state_snapshot
from loadlens.functions.times import (
    MINUTES_PER_DAY,
    inclusive_end,
    add_minutes,
    seconds_between,
)
from loadlens.operators.ordered import OrderedSlices, as_of_join
from loadlens.operators.resources import RESOURCE_KEY, deduplicate_snapshots
from loadlens.operators.runs import with_export_window
from loadlens.sources.telemetry import Telemetry


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cache node hours and load task hours by team, day and test phase.

    A live snapshot counts until the resource's next successful lookup. The interval is attributed
    to the cluster's run with the nearest export time, as "setup" before that run's window, "test"
    inside it and "overrun" after it. Without a run, the team is empty and the phase is "no_run".
    """
    telemetry = Telemetry(spark, data_dir)
    run_struct = struct("ts", "team", "nodes", "window_start", "window_end")
    attributed = as_of_join(
        _get_live_intervals(telemetry.states),
        _assign_attribution_starts(telemetry.runs),
        ["cluster_id"],
        "ts",
        run=run_struct,
    )
    run = col("run")
    day_start = col("day").cast("timestamp")

    def clip_to_phase(name: str, start: Column | str, end: Column | str) -> Column:
        bounds = greatest("ts", start).alias("start"), least("until", end).alias("end")
        return struct(lit(name).alias("phase"), *bounds)

    phases = when(
        run.isNull(), array(clip_to_phase("no_run", "ts", "until"))
    ).otherwise(
        array(
            clip_to_phase("setup", "ts", run.window_start),
            clip_to_phase("test", run.window_start, run.window_end),
            clip_to_phase("overrun", run.window_end, "until"),
        )
    )
    day_end = add_minutes(day_start, MINUTES_PER_DAY)
    hours = seconds_between(greatest("start", day_start), least("end", day_end)) / 3600
    node_count = coalesce(run.nodes, lit(1))
    units = when(col("kind") == "service", col("running_count")).otherwise(node_count)
    return (
        attributed.select("*", inline(phases))
        .filter(col("start") < col("end"))
        .withColumn(
            "day", explode(sequence(to_date("start"), to_date(inclusive_end("end"))))
        )
        .groupBy(coalesce(run.team, lit("")).alias("team"), "day", "kind", "phase")
        .agg(F.sum(hours).alias("live_hours"), F.sum(hours * units).alias("unit_hours"))
    )


def _get_live_intervals(states: DataFrame) -> DataFrame:
    """Return live snapshots with ``until``, the timestamp of the resource's next snapshot."""
    is_valid = col("lookup").isin("found", "not_found") & col("kind").isin(
        *RESOURCE_KINDS
    )
    snapshots = deduplicate_snapshots(states.filter(is_valid))
    descending = OrderedSlices.by_range(snapshots, RESOURCE_KEY, [desc("ts")])
    intervals = descending.running(inclusive=False, until=(F.min, col("ts"))).rows
    live_intervals = intervals.filter(
        is_live(col("kind"), state_snapshot()) & col("until").isNotNull()
    )
    return live_intervals.select(*RESOURCE_KEY, "ts", "until", "running_count")


def _assign_attribution_starts(runs: DataFrame) -> DataFrame:
    """Add ``ts``, from which a run's export is the cluster's nearest; ties go to the lowest id."""
    node_count = (col("shards") * (col("replicas").cast("long") + 1)).alias("nodes")
    exports = (
        with_export_window(runs)
        .groupBy("cluster_id", "window_end")
        .agg(F.min(struct("run_id", "team", node_count, "window_start")).alias("run"))
        .select("cluster_id", "window_end", "run.*")
    )
    with_previous = OrderedSlices.by_range(
        exports, ["cluster_id"], ["window_end"]
    ).running(inclusive=False, previous=(F.max, struct("window_end", "run_id")))
    end_sum_us = unix_micros("previous.window_end") + unix_micros("window_end")
    tie_break_offset = (col("previous.run_id") < col("run_id")).cast("long")
    attribution_start = timestamp_micros(
        shiftright(end_sum_us + 1 + tie_break_offset, 1)
    )
    # A cluster's first run gets a null ts. Nulls sort first, so it also covers all earlier usage.
    return with_previous.rows.withColumn("ts", attribution_start)
