"""K-means clustering of runs by behaviour profile."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from loadlens.functions.vectors import distance
from loadlens.operators.ordered import repartition_deterministically
from loadlens.operators.summaries import PROFILE_SIZE
from loadlens.plans.shared import get_profiled_runs
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint


def run_profile_clusters(
    spark: SparkSession, data_dir: str, groups: int = 5
) -> DataFrame:
    """Return each run's group, numbered by ascending CPU, and its distance to the group centroid."""
    return cluster_profiles(get_profiled_runs(Telemetry(spark, data_dir)), groups)


def cluster_profiles(runs: DataFrame, num_groups: int) -> DataFrame:
    """Run k-means on ``profile``. No group is empty unless there are too few distinct profiles."""
    runs = checkpoint(runs.select("run_id", "profile"))
    num_runs, num_profiles = runs.agg(count("*"), count_distinct("profile")).first()
    num_groups = min(num_groups, num_profiles)

    assignments = runs.withColumn("label", lit(0))
    if num_groups > 1:
        features_df = runs.withColumn("features", array_to_vector(col("profile")))
        k_means = KMeans(k=num_groups, predictionCol="label", maxIter=100, seed=0)
        assignments = k_means.fit(
            repartition_deterministically(features_df, "run_id", num_runs)
        ).transform(features_df)

    # K-means can leave a group empty. If so, move the profile farthest from its centroid to a new one.
    summaries = _summarise_groups(assignments)
    while len(summaries) < num_groups:
        centroid_distance = _lookup_by_group(
            summaries,
            lambda _, group: when(lit(group.mixed), _distance_to_centroid(group)),
        )
        outlier = assignments.agg(
            max_by("profile", struct(centroid_distance, "run_id"))
        ).first()[0]
        label = when(col("profile") == lit(outlier), -len(summaries)).otherwise(
            col("label")
        )
        assignments = assignments.withColumn("label", label)
        summaries = _summarise_groups(assignments)

    return assignments.select(
        "run_id",
        _lookup_by_group(summaries, lambda group_no, _: lit(group_no))
        .cast("int")
        .alias("group_no"),
        _lookup_by_group(summaries, lambda _, group: _distance_to_centroid(group))
        .cast("double")
        .alias("distance"),
    )


def _summarise_groups(assignments: DataFrame) -> list[Row]:
    """Collect each group's label, its centroid, and whether it has multiple distinct profiles."""
    profile = col("profile")
    summaries = assignments.groupBy("label").agg(
        array(*(avg(profile[i]) for i in range(PROFILE_SIZE))).alias("mean"),
        (F.min(profile) != F.max(profile)).alias("mixed"),
    )
    return sorted(summaries.collect(), key=lambda group: group.mean)


def _distance_to_centroid(group: Row) -> Column:
    return distance(col("profile"), lit(group.mean), PROFILE_SIZE)


def _lookup_by_group(
    groups: list[Row], value_fn: Callable[[int, Row], Column]
) -> Column:
    cases = (
        when(col("label") == row.label, value_fn(i, row))
        for i, row in enumerate(groups)
    )
    return coalesce(*cases, lit(None))
