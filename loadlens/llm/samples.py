"""Bounded, deterministic document samples for model training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from loadlens.llm.rows import document_key
from loadlens.llm.shingles import shingle_hashes
from loadlens.llm.texts import as_bytes, map_texts, sanitize_text
from loadlens.storage import checkpoint

_NUM_HASH_BUCKETS = 1 << 40
_SAMPLE_PARTITIONS = 12
_SKETCH_SIZE = 8
_SKETCH_SHINGLE_WORDS = 5


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set for evaluation. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_by_id(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``doc_id`` hashes."""
    bucket = pmod(xxhash64("doc_id"), lit(_NUM_HASH_BUCKETS))
    # Pre-filter so that each partition does not send its own top ``limit`` rows to a single task.
    fraction = min(1.0, (1.1 * limit + 100) / max(df.count(), 1))
    return df.filter(bucket < fraction * _NUM_HASH_BUCKETS).orderBy(bucket).limit(limit)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents (``doc_id``, ``text``, ``label``) without near-duplicates.

    Labels other than 0 and 1 are ignored. If a document has several, the maximum is used.
    """
    labels_by_doc = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    return sample_texts(
        docs, labels_by_doc.agg(F.max("label").cast("double").alias("label")), limit
    )


def sample_texts(docs: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` of ``candidates`` and join in their ``text`` on ``doc_id``.

    Each group of exact or near-duplicates is reduced to one row, so that a heavily duplicated page
    does not dominate training.
    """
    sampled = broadcast(sample_by_id(candidates, limit).distinct())
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sampled, "doc_id")
        .distinct()
    )
    return _deduplicate_sample(checkpoint(texts.repartition(_SAMPLE_PARTITIONS)))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep the texts that are the first occurrence of most hashes in their bottom-k sketch."""
    keyed = sample.withColumn("key", document_key())
    sketches = keyed.select(
        "key", map_texts("text", _bottom_k_hashes, "array<long>").alias("marks")
    )
    keys_to_keep = (
        sketches.select(
            "key", size("marks").alias("marks"), explode("marks").alias("mark")
        )
        .groupBy("mark")
        .agg(F.min(struct("key", "marks")).alias("first"))
        .groupBy("first")
        .count()
        .filter(2 * col("count") > col("first.marks"))
        .select("first.key")
    )
    return keyed.join(broadcast(checkpoint(keys_to_keep)), "key", "left_semi").drop(
        "key"
    )


def _bottom_k_hashes(texts: pa.Array) -> pa.Array:
    sorted_hashes = (
        np.unique(shingle_hashes(text, _SKETCH_SHINGLE_WORDS))
        for text in as_bytes(texts)
    )
    sketches = [
        hashes[:_SKETCH_SIZE].view(np.int64).tolist() or [0] for hashes in sorted_hashes
    ]
    return pa.array(sketches, pa.list_(pa.int64()))
