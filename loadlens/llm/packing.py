"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

Let N(g) be the number of open sequences with g free tokens. Each piece is placed so as to minimise
the sum of N(g)^2. This keeps gaps of many sizes available, so that later pieces fit exactly
(Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
    struct,
    xxhash64,
)

from loadlens.llm.bpe import BATCH_BYTES, read_tokenizer
from loadlens.llm.texts import iter_slices, sanitize_text
from loadlens.llm.tokenising import ID_BYTES, TextEncoder, pack_token_ids

PIECES_SCHEMA = """doc_id long, piece int, start long, length long, ids binary,
    sequence_id long, offset long"""

# Reaching either threshold justifies a separate task.
_DOCUMENTS_PER_TASK = 4096
_BYTES_PER_TASK = 16 << 20
# Per-piece overhead counted towards the pool size, so that pools of tiny pieces stay bounded too.
_PIECE_OVERHEAD_TOKENS = 64
_ROWS_PER_BATCH = 1024
_INFEASIBLE_COST = np.iinfo(np.int32).max

# (document id, piece index, token offset within the document, packed token ids)
Piece = tuple[int | None, int, int, bytes]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenise ``docs`` and pack their pieces into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds
    ``capacity``: the first piece holds the remainder and the rest are full. The result has one row
    per piece: ``start`` is its token offset in the document, ``ids`` holds its token ids as
    little-endian 32-bit integers, and ``offset`` is its position in sequence ``sequence_id``.

    Each task packs its rows in pools of about ``pool_tokens``. Rows are assigned to pools
    pseudo-randomly, so each pool has the corpus's length distribution regardless of storage order.
    A pool then wastes about one sequence, or more if there are too few short pieces to fill gaps.

    ``tokenizer_file`` is only needed on the driver, and defaults to ``byte_bpe_50k.json`` in the
    ``TOKENIZER_DIR`` directory. ``docs`` should be a materialised table, so that a retried task
    reads the same rows in the same order.

    A null or empty text is encoded as ``end_id`` alone. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = TextEncoder(read_tokenizer(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_into_pieces(batches, encoder, capacity, end_id)
        num_sequences = 0
        for pool in _group_into_pools(pieces, pool_tokens):
            lengths = np.array([len(ids) // ID_BYTES for *_, ids in pool])
            sequence_ids, offsets = pack_sum_of_squares(lengths, capacity)
            yield from _to_record_batches(
                pool, lengths, num_sequences + sequence_ids, offsets
            )
            num_sequences += sequence_ids.max() + 1
        # The Python worker outlives this task, and would hold Arrow's freed buffers while idle.
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    packed = _shuffle_and_repartition(texts).mapInArrow(pack_partition, PIECES_SCHEMA)
    partition_base_id = shiftleft(spark_partition_id().cast("long"), 32)
    return packed.withColumn("sequence_id", partition_base_id + col("sequence_id"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and its offset within that sequence.

    Unlike a stream, a pool is finite and known in advance. Pieces are therefore placed longest
    first, and a new sequence is opened only if no open one has room. Ties go to the smallest gap.
    """
    gap_counts = np.zeros(capacity, np.int32)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece_index in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece_index])
        gap = _find_best_gap(gap_counts, length)
        if gap is None:
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = open_by_gap[gap].pop()
            gap_counts[gap] -= 1
        sequence_ids[piece_index], offsets[piece_index] = sequence_id, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
    return sequence_ids, offsets


def _find_best_gap(gap_counts: np.ndarray, length: int) -> int | None:
    """Return the gap whose use minimises the sum of squared ``gap_counts``, or None if none fit."""
    candidate_counts = gap_counts[length:]
    if not candidate_counts.any():
        return None
    cost_delta = (1 - 2 * candidate_counts) + (
        1 + 2 * gap_counts[: len(candidate_counts)]
    )
    # An exact fit closes its sequence, and closed sequences are not counted.
    cost_delta[0] -= 1
    cost_delta[candidate_counts == 0] = _INFEASIBLE_COST
    return length + int(cost_delta.argmin())


def _shuffle_and_repartition(texts: DataFrame) -> DataFrame:
    """Shuffle rows into a repeatable pseudo-random order, with partitions sized to the input."""
    num_rows, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    # Avoid tiny partitions, which would each end in a partly filled sequence.
    max_partitions = max(
        num_rows // _DOCUMENTS_PER_TASK, (total_bytes or 0) // _BYTES_PER_TASK
    )
    num_partitions = max(1, min(max_partitions, texts.rdd.getNumPartitions()))
    # Hash the row position rather than the content, so that duplicates are spread out too.
    keyed = texts.withColumn("lot", xxhash64(monotonically_increasing_id()))
    return (
        keyed.repartition(num_partitions, "lot").sortWithinPartitions("lot").drop("lot")
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, capacity: int, end_id: int
) -> Iterator[Piece]:
    end_token = pack_token_ids([end_id])
    max_bytes = capacity * ID_BYTES
    for batch in batches:
        text_slices = iter_slices(batch["text"], BATCH_BYTES)
        encoded = (
            ids + end_token for texts in text_slices for ids in encoder.encode(texts)
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            for piece_index, stop in enumerate(
                range(len(ids) % max_bytes or max_bytes, len(ids) + 1, max_bytes)
            ):
                start = max(0, stop - max_bytes)
                yield doc_id, piece_index, start // ID_BYTES, ids[start:stop]


def _group_into_pools(
    pieces: Iterable[Piece], pool_tokens: int
) -> Iterator[list[Piece]]:
    pool, num_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        num_tokens += len(piece[-1]) // ID_BYTES + _PIECE_OVERHEAD_TOKENS
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _to_record_batches(
    pool: Sequence[Piece],
    lengths: np.ndarray,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the pool's rows sorted by sequence and offset, so that readers can stream sequences."""
    order = np.lexsort((offsets, sequence_ids))
    for batch_start in range(0, len(order), _ROWS_PER_BATCH):
        indices = order[batch_start : batch_start + _ROWS_PER_BATCH]
        doc_ids, piece_indices, starts, ids = zip(*(pool[i] for i in indices))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": lengths[indices],
                "ids": pa.array(ids, pa.binary()),
                "sequence_id": sequence_ids[indices],
                "offset": offsets[indices],
            }
        )
