"""Detect documents that duplicate a long passage of an earlier one, regardless of line breaks.

Line-level deduplication misses a passage pasted into the middle of a line. Instead, each passage is
fingerprinted by an anchor, the minimum hash of its half-length shingles, so equal passages have
equal anchors (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
Adjacent passages usually share an anchor, so only about one hash per quarter passage is shuffled,
and no text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode_outer,
    size,
    struct,
    try_divide,
    xxhash64,
)

from loadlens.llm.rows import document_key
from loadlens.llm.texts import TokenBatch, as_bytes, map_texts

PASSAGE_WORDS = 50

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def compute_passage_overlap(
    docs: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return ``key`` and ``copied_share`` for documents that share anchors with an earlier one.

    A document that repeats ``passage_words`` consecutive words of an earlier one, ignoring case and
    whitespace, is always reported. One that repeats at most half as many never is.

    Documents are ordered by id, nulls last, and rows with the same id and text count as one
    document. Null and short texts have no passages, and runtime is linear in text length. Other
    columns are ignored, and empty input returns no rows.
    """
    if passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    anchors = map_texts(
        "text", partial(_compute_anchor_hashes, length=passage_words), "array<long>"
    )
    # Append a sentinel anchor unique to each document, so that none is lost in the aggregation.
    with_sentinel = array_append("anchors", xxhash64("key"))
    return (
        docs.select(
            document_key().alias("key"), array_distinct(anchors).alias("anchors")
        )
        .withColumn("total", size("anchors"))
        .select("key", "total", explode_outer(with_sentinel).alias("anchor"))
        .groupBy("anchor")
        .agg(F.min(struct("key", "total")).alias("first"))
        .groupBy(col("first.key").alias("key"))
        .agg(
            (1 - try_divide(count("*") - 1, F.max("first.total"))).alias("copied_share")
        )
        .filter(col("copied_share") > 0)
    )


def _compute_anchor_hashes(texts: pa.Array, length: int) -> pa.Array:
    """Return each text's anchor hashes in order, collapsing consecutive duplicates."""
    words = TokenBatch(pc.ascii_split_whitespace(pc.utf8_lower(texts)))
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )
    word_hashes = np.pad(vocab_hashes[words.ids], (0, length))
    text_index = np.pad(words.owner, (0, length), constant_values=-1)
    shingles = np.correlate(
        word_hashes, np.cumprod(np.full(length // 2 + 1, _HASH_BASE))
    )
    min_hashes = sliding_window_view(shingles, len(word_hashes) - length + 1).min(
        axis=0
    )

    starts = np.flatnonzero(words.owner == text_index[length - 1 : -1])
    is_new_anchor = (min_hashes[starts] != min_hashes[starts - 1]) | (
        text_index[starts] != text_index[starts - 1]
    )
    starts = starts[is_new_anchor]
    offsets = np.searchsorted(text_index[starts], range(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, min_hashes[starts].view(np.int64))
