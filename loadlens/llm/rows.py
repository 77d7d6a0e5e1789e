"""Helpers for document keys, deduplication and materialising intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from loadlens.llm.texts import sanitize_text
from loadlens.storage import resolve_output_folder


def document_key() -> Column:
    """Return a non-null composite key of id and text hash that sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("without_id"),
        col("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one ``row``, a struct of all columns, per document ``key``.

    Among rows with the same id and text, keeps the one whose other columns sort first as JSON.
    Partial aggregation drops duplicates before the shuffle too, so they cannot skew a single task.
    """
    keyed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    first_row = min_by("row", to_json(col("row").dropFields("text")))
    return keyed.groupBy("key").agg(first_row.alias("row"))


def materialize_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Like a checkpoint, it survives executor loss. Unlike one, it supports column pruning and has
    accurate size statistics.
    """
    folder = resolve_output_folder(df.sparkSession, None, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
