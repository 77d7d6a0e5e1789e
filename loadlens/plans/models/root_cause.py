"""Root cause analysis for throughput regressions.

A *factor* is a setting, a cache metric or a log message pattern. Each run's factors are compared
with a baseline of earlier runs of the same test. Most factors decrease along with throughput, so a
factor is a candidate cause only if it increased, or if it decreased and is one of the few that are
independent of load. Noise is estimated per factor from the non-regressed runs, and all runs are
used to estimate how often a change in the factor coincides with a regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from loadlens.conventions import (
    BYTES_IN,
    BYTES_OUT,
    COMMANDS,
    CONNECTIONS,
    CPU_UTILIZATION,
    CACHE_HITS,
    CACHE_MISSES,
)
from loadlens.functions.messages import normalize_message, mask_numbers
from loadlens.functions.metrics import coalesce_zero, value_for_metrics
from loadlens.functions.times import seconds_between
from loadlens.operators.artefacts import join_logs_to_runs
from loadlens.operators.ordered import top_n_per_group
from loadlens.operators.runs import get_run_node_samples
from loadlens.plans.comparisons.history import compare_with_baseline
from loadlens.plans.shared import get_measured_runs
from loadlens.session import run_concurrently
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint

# These metrics scale with load, so normalize them per command to compare cost, size and mix.
PER_COMMAND_METRICS = (
    CPU_UTILIZATION,
    "EngineCPUUtilization",
    BYTES_IN,
    BYTES_OUT,
    CACHE_HITS,
    CACHE_MISSES,
    *COMMANDS,
)
# A drop in these is a cause rather than a symptom: fewer clients, less memory or fewer CPU credits.
HARMFUL_WHEN_LOW = (CONNECTIONS, "FreeableMemory", "CPUCreditBalance")
# All other settings except duration are identical across runs of the same test. Duration alone does
# not affect rates, and the effect of a longer run on the cache is captured by the metrics.
NON_BASELINE_SETTINGS = ("engine_version",)

_FACTOR_KEY = ("kind", "factor")
_MIN_NOISE = 0.01
# Pseudo-count of healthy runs per factor, so a single coincidence does not outrank a recurring one.
_PRIOR_RUNS = 5


def regression_root_cause(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` candidate causes per regressed run, or a null row if it has none.

    ``slowdown_share`` is how often runs regressed when the factor increased. ``score``, from 0 to
    1, discounts that share when the increase is small relative to the factor's noise.
    """
    telemetry = Telemetry(spark, data_dir)
    comparisons, metric_factors, log_factors = run_concurrently(
        spark,
        lambda: checkpoint(compare_with_baseline(get_measured_runs(telemetry))),
        lambda: _extract_metric_factors(
            get_run_node_samples(telemetry.samples, telemetry.runs, telemetry.members)
        ),
        lambda: _extract_log_factors(join_logs_to_runs(telemetry.logs, telemetry.runs)),
    )
    factors = (
        _extract_setting_factors(telemetry.runs)
        .unionByName(metric_factors)
        .unionByName(log_factors, True)
    )
    return rank_causes(comparisons, factors, count)


def rank_causes(comparisons: DataFrame, factors: DataFrame, count: int) -> DataFrame:
    """Rank factors for the regressed runs in the output of ``compare_with_baseline``.

    ``factors`` has ``run_id, kind, factor, value``, plus ``events`` if the value is an event rate.
    """
    changes = _with_harmful_decreases(
        checkpoint(_compute_factor_changes(comparisons, factors))
    )
    change = col("change")
    regressed = col("regressed")
    noise = col("noise")

    healthy_variance = avg(when(~regressed, change * change)).alias("healthy_variance")
    # A rate based on few events is noisy, even if that message's rate is usually stable.
    variance = greatest("healthy_variance", 1 / col("events"), lit(_MIN_NOISE**2))
    increases = (
        changes.join(
            changes.groupBy(*_FACTOR_KEY).agg(healthy_variance), list(_FACTOR_KEY)
        )
        .withColumn("noise", sqrt(variance))
        .filter(change > when(col("kind") == "setting", 0).otherwise(noise))
    )
    slowdown_shares = increases.groupBy(*_FACTOR_KEY).agg(
        (count_if(regressed) / (F.count("*") + _PRIOR_RUNS)).alias("slowdown_share")
    )
    score = F.round(col("slowdown_share") * change / (change + noise), 9)
    candidates = (
        increases.filter(regressed)
        .join(slowdown_shares, list(_FACTOR_KEY))
        .withColumn("score", score)
    )
    ranked = top_n_per_group(
        candidates, ["run_id"], [desc("score"), *_FACTOR_KEY], count
    ).select(
        "run_id",
        "place",
        *_FACTOR_KEY,
        "value",
        "baseline_value",
        "slowdown_share",
        "score",
    )
    return (
        comparisons.filter(regressed)
        .select("run_id", "ratio")
        .join(ranked, "run_id", "left")
    )


def _with_harmful_decreases(changes: DataFrame) -> DataFrame:
    """Add a negated factor per ``HARMFUL_WHEN_LOW`` metric, so decreases rank as increases."""
    harmful_when_low = changes.filter(
        (col("kind") == "metric") & col("factor").isin(*HARMFUL_WHEN_LOW)
    )
    negated_columns = {
        "factor": concat(lit("lower "), "factor"),
        "change": -col("change"),
    }
    return changes.union(harmful_when_low.withColumns(negated_columns))


def _extract_setting_factors(runs: DataFrame) -> DataFrame:
    settings = [
        concat(lit(f"{name}="), col(name).cast("string"))
        for name in NON_BASELINE_SETTINGS
    ]
    return runs.select(
        "run_id",
        lit("setting").alias("kind"),
        explode(array(*settings)).alias("factor"),
        lit(1.0).alias("value"),
    )


def _extract_metric_factors(samples: DataFrame) -> DataFrame:
    means = samples.groupBy("run_id", "metric_name").agg(avg("value").alias("value"))
    commands = F.sum(value_for_metrics(*COMMANDS)).over(Window.partitionBy("run_id"))
    is_per_command = col("metric_name").isin(*PER_COMMAND_METRICS)
    return means.select(
        "run_id",
        lit("metric").alias("kind"),
        concat_ws(" ", "metric_name", when(is_per_command, "per command")).alias(
            "factor"
        ),
        try_divide("value", when(is_per_command, commands).otherwise(1)).alias("value"),
    ).dropna()


def _extract_log_factors(logs: DataFrame) -> DataFrame:
    pattern = normalize_message(mask_numbers(col("message"))).alias("factor")
    event_count = count_distinct("event_id")
    duration_minutes = F.max(seconds_between("window_start", "window_end")) / 60
    return logs.groupBy("run_id", lit("log").alias("kind"), pattern).agg(
        (event_count / duration_minutes).alias("value"), event_count.alias("events")
    )


def _compute_factor_changes(comparisons: DataFrame, factors: DataFrame) -> DataFrame:
    """Compare each run's factors with their baseline means, giving a ``change`` from -1 to 1."""
    source_runs = comparisons.filter(size("baseline_ids") > 0).select(
        "run_id",
        "regressed",
        size("baseline_ids").alias("baseline_runs"),
        explode(array_append("baseline_ids", col("run_id"))).alias("source"),
    )
    is_current_run = col("source") == col("run_id")
    value = F.max(when(is_current_run, col("value")))
    prior_value = when(~is_current_run, col("value"))
    # A missing metric is unknown, but a missing setting or message counts as zero.
    baseline = when(col("kind") == "metric", avg(prior_value)).otherwise(
        coalesce_zero(F.sum(prior_value)) / col("baseline_runs")
    )
    return (
        source_runs.join(factors.withColumnRenamed("run_id", "source"), "source")
        .groupBy("run_id", "regressed", "baseline_runs", *_FACTOR_KEY)
        .agg(
            value.alias("value"),
            F.max(when(is_current_run, col("events"))).alias("events"),
            baseline.alias("baseline_value"),
            coalesce_zero(
                try_divide(value - baseline, F.abs(value) + F.abs(baseline))
            ).alias("change"),
        )
        .dropna(subset=["value", "baseline_value"])
    )
