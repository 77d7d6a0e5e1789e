"""Inputs shared by several groups of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadlens.conventions import COMMANDS
from loadlens.operators.runs import get_run_node_samples
from loadlens.operators.summaries import (
    PROFILE_METRICS,
    compute_run_profiles,
    compute_run_throughput,
)
from loadlens.sources.archive import Archive
from loadlens.sources.telemetry import Telemetry


def get_measured_runs(telemetry: Telemetry) -> DataFrame:
    """Return the runs that put load on their cache, with their settings and ``throughput``."""
    command_samples = get_run_node_samples(
        telemetry.samples, telemetry.runs, telemetry.members, COMMANDS
    )
    return compute_run_throughput(command_samples).join(telemetry.runs, "run_id")


def get_profiled_runs(telemetry: Telemetry) -> DataFrame:
    """Return ``run_id, cluster_id, profile`` for the runs that have a behaviour profile."""
    run_key = ["run_id", "cluster_id"]
    samples = get_run_node_samples(
        telemetry.samples,
        telemetry.runs,
        telemetry.members,
        PROFILE_METRICS,
        carry=run_key,
    )
    return compute_run_profiles(samples, by=run_key)


def open_archive(telemetry: Telemetry, folder: str | None) -> Archive:
    """Open the export archive under ``folder``, defaulting to the ``export_archive`` table."""
    if folder is not None:
        return Archive.of_folder(telemetry.spark, folder)
    return Archive.of_table(telemetry.archive)
