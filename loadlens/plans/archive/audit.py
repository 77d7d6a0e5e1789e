"""Completeness checks for archived exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, count_if, when

from loadlens.conventions import ARTEFACT_KEYS, LOG_ARTEFACTS
from loadlens.functions.formats import LOG_ERROR_PREFIX
from loadlens.plans.shared import open_archive
from loadlens.sources.archive import split_objects
from loadlens.sources.reports import write_report
from loadlens.sources.telemetry import Telemetry
from loadlens.storage import resolve_output_folder


def archive_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Report each archived export's files that are missing, empty or truncated by a read error.

    Objects that match no export are listed in ``OUTPUT/stray_objects``.
    """
    archive = open_archive(Telemetry(spark, data_dir), archive_dir)
    files, unmatched_objects = split_objects(archive.objects.drop("body"))
    write_report(
        unmatched_objects,
        f"{resolve_output_folder(spark, output_dir, 'archive_audit')}/stray_objects",
    )

    artefact = col("artefact")
    is_error = artefact.isin(*LOG_ARTEFACTS) & col("line").startswith(LOG_ERROR_PREFIX)
    file_checks = (
        archive.lines(list(ARTEFACT_KEYS))
        .groupBy("object_key")
        .agg((count("*") == 1).alias("is_empty"), bool_or(is_error).alias("has_error"))
    )
    missing_artefacts = [
        when(~bool_or(artefact == name), name) for name in sorted(ARTEFACT_KEYS)
    ]
    return (
        files.join(file_checks, "object_key", "left")
        .groupBy("prefix", "export_time", "cluster_id")
        .agg(
            count("*").cast("int").alias("files"),
            concat_ws(",", *missing_artefacts).alias("missing"),
            count_if("is_empty").cast("int").alias("empty_files"),
            count_if("has_error").cast("int").alias("error_files"),
            F.sum("size").alias("total_bytes"),
        )
        .withColumn("is_complete", (col("missing") == "") & (col("error_files") == 0))
    )
