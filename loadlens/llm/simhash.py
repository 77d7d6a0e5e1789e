"""SimHash near-duplicate detection, using an exact Hamming distance search over anchor buckets.

Fingerprints are deduplicated first, so any number of exact copies becomes a single graph node.
Distinct fingerprints are bucketed by the anchors (codewords) of a covering code. Skewed buckets are
split into tiles that together cover all of their comparisons, and each task emits only a spanning
forest of the pairs it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from loadlens.llm.components import (
    connected_components,
    spanning_forest_edges,
    with_group_minimum,
)
from loadlens.llm.covering import AnchorCover
from loadlens.llm.rows import deduplicate_documents, document_key
from loadlens.llm.shingles import shingle_hashes
from loadlens.llm.texts import as_bytes, map_texts
from loadlens.operators.joins import lookup_join
from loadlens.storage import checkpoint

_SHINGLE_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 1 << 18


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the text's shingle hashes."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (shingle_hashes(text, shingle_words) for text in as_bytes(texts))
        return pa.array(
            np.concatenate([_bitwise_majority(h) for h in hashes]).view("<i8")
        )

    return map_texts(text, compute_fingerprints, "long")


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Null ids sort last, so it is null
    only if every id in the component is null. A null text, or one without words, has fingerprint 0
    and is matched like any other. Duplicate rows are preserved, other columns are ignored, and
    empty input gives empty output.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    return members_df.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``.

    The row with the minimum id is kept. Ties are broken by a hash of the text, then by the
    remaining columns.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    canonical_keys_df = (
        members_df.filter(col("key") == col("first")).select("key").distinct()
    )
    return deduplicate_documents(docs).join(canonical_keys_df, "key").select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Build ``left``, ``right`` edges that connect near-duplicate ``fingerprint`` values.

    Any two distinct values within ``max_distance`` are connected, directly or transitively. No task
    compares more than about ``tile_size`` by ``tile_size`` fingerprints at once.
    """
    tile_keys = ["block", "anchor", "host_part", "guest_part"]
    tiles_df = (
        _split_into_tiles(
            _assign_to_anchors(fingerprints, AnchorCover(max_distance)), tile_size
        )
        # Repartition first: map-side aggregation into lists would not reduce the shuffle size.
        .repartition(*tile_keys)
        .groupBy(tile_keys)
        .agg(
            collect_list(when(col("is_host"), col("fingerprint"))).alias("hosts"),
            collect_list(when(~col("is_host"), col("fingerprint"))).alias("guests"),
        )
        .filter((size("hosts") > 0) & (size(array_union("hosts", "guests")) > 1))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _find_close_pairs(batches, max_distance):
            edges = spanning_forest_edges(pairs)
            yield pa.record_batch({"left": edges[:, 0], "right": edges[:, 1]})

    return tiles_df.select("hosts", "guests").mapInArrow(
        find_edges, "left long, right long"
    )


def _bitwise_majority(hashes: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's minimum key (``first``)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_df = checkpoint(docs.select(document_key().alias("key"), fingerprint))
    # Each node is later replicated about 30 times, so AQE must not coalesce these partitions.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_df = hashed_df.groupBy("fingerprint").agg(F.min("key").alias("own"))
    nodes_df = checkpoint(distinct_df.repartition(n_partitions, "fingerprint"))
    roots_df = connected_components(build_fingerprint_edges(nodes_df, max_distance))
    components_df = nodes_df.join(
        roots_df, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "own", coalesce("root", "fingerprint").alias("root"))
    min_keys_df = with_group_minimum(checkpoint(components_df), "root", "own")
    lookup_df = min_keys_df.select("fingerprint", col("least").alias("first"))
    return lookup_join(hashed_df, lookup_df, ["fingerprint"], spread_by="key")


def _assign_to_anchors(fingerprints: DataFrame, cover: AnchorCover) -> DataFrame:
    """Assign each fingerprint to its anchor buckets.

    For each block, emit one host (index-side) row for the primary anchor and one guest (probe-side)
    row for every anchor in range.
    """
    blocks_df = fingerprints.select(
        "fingerprint",
        posexplode(cover.blocks(col("fingerprint"))).alias("block", "bits"),
    ).withColumn("flips", cover.flips_to_anchors(col("bits")))
    host_and_guest_flips = array_prepend("flips", col("flips")[0])
    return blocks_df.select(
        "*", posexplode(host_and_guest_flips).alias("place", "flip")
    ).select(
        "fingerprint",
        "block",
        col("bits").bitwiseXOR(col("flip")).alias("anchor"),
        (col("place") == 0).alias("is_host"),
    )


def _split_into_tiles(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Salt both sides of each skewed bucket, and pair every host part with every guest part."""
    is_host = col("is_host")
    skewed_df = (
        assignments.groupBy("block", "anchor")
        .agg(
            ceil(count_if(is_host) / tile_size).alias("host_parts"),
            ceil(count_if(~is_host) / tile_size).alias("guest_parts"),
        )
        .filter(col("guest_parts") > 1)
    )
    joined_df = lookup_join(
        assignments, skewed_df, ["block", "anchor"], "fingerprint", "left"
    )
    host_parts, guest_parts = (
        greatest(name, lit(1)) for name in ("host_parts", "guest_parts")
    )
    salt = pmod(
        xxhash64("fingerprint"), when(is_host, host_parts).otherwise(guest_parts)
    )
    other_salts = sequence(
        lit(0).cast("long"), when(is_host, guest_parts).otherwise(host_parts) - 1
    )
    return joined_df.withColumn("other", explode(other_salts)).select(
        *assignments.columns,
        when(is_host, salt).otherwise(col("other")).alias("host_part"),
        when(is_host, col("other")).otherwise(salt).alias("guest_part"),
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield all tiles' fingerprint pairs within ``max_distance``, in batches of bounded size."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for tile in zip(batch["hosts"], batch["guests"]):
            hosts, guests = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((hosts[:, None] ^ guests).view(np.uint64))
            host_idx, guest_idx = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(host_idx):
                buffer.append(np.column_stack([hosts[host_idx], guests[guest_idx]]))
                n_buffered += len(host_idx)
            if n_buffered >= _PAIR_BATCH_SIZE:
                yield np.concatenate(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)
