"""Log template mining and detection of new templates per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from loadlens.operators.artefacts import join_logs_to_runs
from loadlens.operators.templates import mine_templates
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import checkpoint


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log events per run, artefact and mined template, and flag new templates.

    Templates are mined across all log groups. ``is_new`` marks the first run to export a template.
    """
    telemetry = Telemetry(spark, data_dir)
    events = telemetry.logs.select("event_id", "ts", "log_group", "message").distinct()
    labelled_events, templates = mine_templates(events)
    template_counts = checkpoint(
        join_logs_to_runs(labelled_events, telemetry.runs)
        .groupBy("run_id", "window_end", "artefact", "template_id")
        .agg(count("*").alias("events"), F.min("ts").alias("first_ts"))
    )
    first_seen = template_counts.groupBy("template_id").agg(
        F.min(struct("window_end", "run_id"))["run_id"].alias("first_run_id")
    )
    is_new = (col("run_id") == col("first_run_id")).alias("is_new")
    return template_counts.join(
        first_seen.join(templates, "template_id"), "template_id"
    ).select(
        "run_id", "artefact", "template_id", "template", "events", "first_ts", is_new
    )
