"""Job results stored in a single write as plain Parquet directories that any reader can open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadlens import storage

_MARKER_FILE = "_REPORT"


def write_report(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replacing: Column | None = None,
) -> DataFrame:
    """Overwrite the report at ``path`` with ``df`` and return the rows read back from storage.

    If ``replacing`` is given, only existing rows matching that predicate are replaced. The report
    is staged next to ``path`` and then renamed, so a failed write changes nothing and ``df`` may be
    derived from the previous report. The previous report is moved to a sibling ``_replaced``
    directory. Raises ``FileExistsError`` if ``path`` exists and is not a report.
    """
    spark = df.sparkSession

    def read_report() -> DataFrame:
        return (
            spark.read.schema(df.schema)
            .parquet(storage.literal(path))
            .select(df.columns)
        )

    in_scope = lit(True) if replacing is None else replacing.eqNullSafe(True)
    output_df = (
        df.union(read_report().filter(~in_scope)) if _has_report(spark, path) else df
    )
    with storage.draft_of(spark, path) as temp_dir:
        output_df.write.parquet(temp_dir, partitionBy=list(partition_by))
        storage.touch(spark, f"{temp_dir}/{_MARKER_FILE}")
        storage.rename(spark, temp_dir, _get_staging_path(spark, path))
    _commit_staged_report(spark, path)
    return read_report().filter(in_scope)


def load(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the report at ``path``, or return None if it does not exist."""
    return (
        spark.read.parquet(storage.literal(path)) if _has_report(spark, path) else None
    )


def _has_report(spark: SparkSession, path: str) -> bool:
    if storage.exists(spark, path) and not storage.exists(
        spark, f"{path}/{_MARKER_FILE}"
    ):
        raise FileExistsError(f"{path} exists and is not a report")
    _commit_staged_report(spark, path)
    return storage.exists(spark, path)


def _get_staging_path(spark: SparkSession, path: str) -> str:
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    return f"{parent}/_{name}-next"


def _commit_staged_report(spark: SparkSession, path: str) -> None:
    """Move a staged report into place. Also recovers from a crash between the two renames."""
    staging_path = _get_staging_path(spark, path)
    if storage.exists(spark, staging_path):
        if storage.exists(spark, path):
            storage.rename(spark, path, storage.new_backup_path(spark, path))
        storage.rename(spark, staging_path, path)
