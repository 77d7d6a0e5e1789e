"""Models that predict a planned test's throughput and eviction risk from its settings alone.

Both models are random forests. They capture interactions between CPU, network and load generator
bottlenecks, and they never extrapolate beyond the range of the training labels, so unseen settings
still get a plausible prediction. Each job saves its model to ``OUTPUT/models/ID``, scores the later
runs with the saved model, and writes its path and evaluation metrics to ``OUTPUT/quality``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    substring_index,
    try_divide,
)

from loadlens.conventions import (
    DEFAULT_DURATION_MINUTES,
    EVICTIONS,
    SETUP_COLUMNS,
    WORKLOAD_COLUMNS,
)
from loadlens.functions.times import time_range_conditions
from loadlens.operators.ordered import repartition_deterministically
from loadlens.operators.runs import get_run_node_samples
from loadlens.plans.shared import get_measured_runs
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint, resolve_output_folder

_CATEGORICAL_FEATURES = (*SETUP_COLUMNS, "tls", "set_get_ratio", "key_pattern")
_NUMERIC_FEATURES = tuple(
    setting for setting in WORKLOAD_COLUMNS if setting not in _CATEGORICAL_FEATURES
)
_DERIVED_FEATURES = (
    "requests_in_flight",
    "loadgen_cpu",
    "write_share",
    "write_bytes_per_shard",
)


def throughput_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str | datetime = "2024-04-01",
) -> DataFrame:
    """Return the actual and predicted throughput of each run on or after ``train_before``."""
    output_path = resolve_output_folder(spark, output_dir, "throughput_model")
    runs = get_measured_runs(Telemetry(spark, data_dir)).withColumn(
        "label", log("throughput")
    )
    train_df, test_df = _train_test_split(runs, train_before)
    model_path = train_model(train_df, f"{output_path}/models")
    scored = checkpoint(
        score_runs(test_df, model_path).select("run_id", "throughput", "prediction")
    )

    median_baseline = train_df.agg(percentile_approx("label", 0.5)).scalar()
    metrics = scored.withColumn("usual", median_baseline).agg(
        count("*").alias("later_runs"),
        avg(F.abs(col("prediction") - log("throughput"))).alias("mean_log_error"),
        avg(F.abs(col("usual") - log("throughput"))).alias("mean_log_error_of_median"),
    )
    _write_quality_report(metrics, model_path, output_path)
    return scored.select(
        "run_id",
        col("throughput").alias("actual_ops"),
        exp("prediction").alias("predicted_ops"),
    )


def eviction_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str | datetime = "2024-04-01",
) -> DataFrame:
    """Return whether each run on or after ``train_before`` evicted keys, and its predicted risk."""
    telemetry = Telemetry(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "eviction_risk_model")
    runs = (
        get_run_node_samples(
            telemetry.samples, telemetry.runs, telemetry.members, [EVICTIONS]
        )
        .groupBy("run_id")
        .agg((F.sum("value") > 0).cast("double").alias("label"))
        .join(telemetry.runs, "run_id")
    )
    train_df, test_df = _train_test_split(runs, train_before)
    model_path = train_model(
        train_df, f"{output_path}/models", also=["duration_minutes"]
    )
    risk = coalesce("prediction", lit(0.5)).alias("risk")
    scored = checkpoint(score_runs(test_df, model_path).select("run_id", "label", risk))

    auc = None
    if scored.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(scored)
    metrics = scored.agg(
        count("*").alias("later_runs"),
        lit(auc).cast("double").alias("area_under_roc"),
        avg((col("risk") - col("label")) ** 2).alias("brier_score"),
    )
    _write_quality_report(metrics, model_path, output_path)
    return scored.select("run_id", (col("label") > 0).alias("evicted"), "risk")


def train_model(
    runs: DataFrame, models_dir: str, also: Sequence[str] = ()
) -> str | None:
    """Train and save a model that predicts ``label`` from the setup, workload and ``also`` columns.

    Returns the model path, or None if the training set is empty.
    """
    num_runs = runs.count()
    if not num_runs:
        return None
    feature_cols = [*_NUMERIC_FEATURES, *_DERIVED_FEATURES, *also, "categories"]
    stages = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCol="categories",
            numFeatures=128,
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestRegressor(numTrees=50, maxDepth=8, seed=0),
    ]
    model = Pipeline(stages=stages).fit(
        repartition_deterministically(_with_features(runs), "run_id", num_runs)
    )
    model_path = f"{models_dir}/{uuid4().hex}"
    model.save(model_path)
    return model_path


def score_runs(runs: DataFrame, model_path: str | None) -> DataFrame:
    """Add a saved model's ``prediction`` to recorded or planned runs, or null if there is no model."""
    if model_path is None:
        return runs.withColumn("prediction", lit(None).cast("double"))
    scored = PipelineModel.load(model_path).transform(_with_features(runs))
    return scored.select(*runs.columns, "prediction")


def _with_features(runs: DataFrame) -> DataFrame:
    tasks = col("task_count").cast("double")
    sets, gets = (
        substring_index("set_get_ratio", ":", side).try_cast("int") for side in (1, -1)
    )
    write_share = coalesce(try_divide(sets, sets.cast("long") + gets), lit(0.0))
    connections = tasks * col("thread_count") * col("client_count")
    shards = greatest("shards", lit(1))
    features_df = runs.withColumns(
        {
            "requests_in_flight": connections * col("request_depth"),
            "loadgen_cpu": tasks * col("task_cpu"),
            "write_share": write_share,
            "write_bytes_per_shard": write_share * col("data_size") / shards,
        }
    )
    return features_df.fillna({"duration_minutes": DEFAULT_DURATION_MINUTES})


def _train_test_split(runs: DataFrame, train_before: str | datetime) -> list[DataFrame]:
    runs = checkpoint(runs)
    return [
        runs.filter(condition)
        for condition in time_range_conditions("export_time", [train_before])
    ]


def _write_quality_report(
    metrics: DataFrame, model_path: str | None, output_dir: str
) -> None:
    write_report(
        metrics.withColumn("model", lit(model_path).cast("string")),
        f"{output_dir}/quality",
    )
