"""Similarity digests built from a text's statistically improbable features.

Each sliding window of bytes is ranked by its entropy: the rarer that entropy is in the corpus, the
better the window identifies its text. Windows that are the rarest in enough local neighbourhoods
are selected as features and inserted into a sequence of small Bloom filters. Two digests are scored
by their bit overlap beyond chance (Roussev, "Data Fingerprinting with Similarity Digests", 2010).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from loadlens.llm.texts import (
    as_bytes,
    map_texts,
    positions_within_groups,
    iter_slices,
    sanitize_text,
)

WINDOW_BYTES = 32
MIN_POPULARITY = WINDOW_BYTES // 4
NUM_ENTROPY_CLASSES = 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Windows below this class, such as separator lines and padding, are rare but uninformative.
_MIN_ENTROPY_CLASS = 100
# Fraction of the range between chance overlap and full overlap that is treated as noise.
_NOISE_FLOOR = 0.08
_SLICE_BYTES = 1 << 17
_FILTER_BATCH_SIZE = 16
# Lookup table of c * log2(c) for each byte count c in a window, in fixed point so sums are exact.
_ENTROPY_TERMS = np.rint(
    [0, *(1024 * c * np.log2(c) for c in range(1, WINDOW_BYTES + 1))]
).astype(np.int32)


@dataclass(frozen=True)
class SimilarityHasher:
    """Computes similarity digests.

    ``rarity`` holds the rank of each entropy class. Digests are only reliably comparable if they
    were computed with the same ranks.
    """

    rarity: tuple[int, ...]

    def digest(self, text: Column | str = "text") -> Column:
        """Return the text's Base64-encoded Bloom filters, about 10% of the size of a long text.

        Identical texts have identical digests. Null or empty text yields an empty digest, and a
        text shorter than one window yields a single feature.
        """
        return map_texts(text, self._digests, "string", _SLICE_BYTES)

    def features(self, texts: list[bytes]) -> list[list[int]]:
        """Return the distinct feature hashes of each text, in order of first occurrence."""
        data, bounds = _concat_texts(texts)
        ranks = np.array([*self.rarity, NUM_ENTROPY_CLASSES]).take(
            _compute_entropy_classes(data, bounds)
        )
        starts = _select_popular_windows(ranks)
        hashes = [
            xxhash.xxh64_intdigest(data[start : start + WINDOW_BYTES])
            for start in starts.tolist()
        ]
        feature_ranges = pairwise(np.searchsorted(starts, bounds).tolist())
        return [
            list(dict.fromkeys(hashes[start:stop])) for start, stop in feature_ranges
        ]

    def _digests(self, texts: pa.Array) -> pa.Array:
        raw_digests = _build_bloom_filters(self.features(as_bytes(texts)))
        return pa.array(
            [base64.b64encode(digest).decode() for digest in raw_digests], pa.string()
        )


def fit_similarity_hasher(docs: DataFrame) -> SimilarityHasher:
    """Fit a hasher by ranking entropy classes by their frequency in the corpus, rarest first.

    Ties, as with an empty table, are broken by descending entropy. All rows are counted, including
    duplicates, and only the ``text`` column is read.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                classes = _compute_entropy_classes(*_concat_texts(as_bytes(texts)))
                counts += np.bincount(classes, minlength=len(counts))
        observed_classes = np.flatnonzero(counts[:NUM_ENTROPY_CLASSES])
        yield pa.record_batch(
            {"entropy": observed_classes, "windows": counts[observed_classes]}
        )

    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_classes, "entropy long, windows long")
    window_counts = dict(partial_counts_df.groupBy("entropy").sum("windows").collect())
    rarest_first = sorted(
        range(NUM_ENTROPY_CLASSES),
        key=lambda c: (c < _MIN_ENTROPY_CLASS, window_counts.get(c, 0), -c),
    )
    return SimilarityHasher(tuple(np.argsort(rarest_first).tolist()))


def digest_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of features that two digests share, from 0 to 1.

    The score is symmetric, 1 for identical digests, and 0 between an empty and a non-empty digest.
    Null digests are treated as empty. The two digests' filters are compared pairwise in bounded
    memory, so runtime grows with the product of the text lengths: about half a second for two
    10 MB texts.
    """

    @arrow_udf("double")
    def score_pairs(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(_score_digest_pair, as_bytes(left_digests), as_bytes(right_digests)),
            pa.float64(),
        )

    return score_pairs(coalesce(one, lit("")), coalesce(other, lit("")))


def _concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets, padding non-empty texts to one window."""
    padded = [text and text.ljust(WINDOW_BYTES, b"\xff") for text in texts]
    return b"".join(padded), np.cumsum([0, *map(len, padded)])


def _compute_entropy_classes(text: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte.

    Windows that run past the end of their text get the sentinel ``NUM_ENTROPY_CLASSES``. Entropy is
    computed incrementally, since sliding a window only changes the counts of the outgoing and
    incoming bytes.
    """
    data = np.frombuffer(text + bytes(WINDOW_BYTES - 1), np.uint8)
    matches_after, matches_before = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (data[:-distance] == data[distance:]).view(np.uint8)
        matches_after[:-distance] += is_match
        matches_before[distance:] += is_match
    term_increments = np.diff(_ENTROPY_TERMS)
    deltas = term_increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= term_increments.take(matches_after[:-WINDOW_BYTES])
    term_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    classes = (
        (_ENTROPY_TERMS[-1] - term_sums)
        * (NUM_ENTROPY_CLASSES - 1)
        // _ENTROPY_TERMS[-1]
    )
    classes[bounds[bounds > 0, None] - np.arange(1, WINDOW_BYTES)] = NUM_ENTROPY_CLASSES
    return classes


def _select_popular_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the offsets of windows that are the leftmost rarest in ``MIN_POPULARITY`` or more runs.

    A run is ``WINDOW_BYTES`` consecutive windows. The windows that cross a text boundary act as
    separators, so no run includes valid windows from two texts.
    """
    left_padding = np.full(WINDOW_BYTES - 1, np.iinfo(np.int64).max)
    rolling_min = np.concatenate([left_padding, ranks << 32 | np.arange(len(ranks))])
    span = 1
    while span < WINDOW_BYTES:
        rolling_min = np.minimum(rolling_min[:-span], rolling_min[span:])
        span *= 2
    change_points = np.flatnonzero(np.diff(rolling_min, prepend=-1))
    popularity = np.diff(change_points, append=len(rolling_min))
    return rolling_min[change_points[popularity >= MIN_POPULARITY]] & 0xFFFFFFFF


def _build_bloom_filters(features: list[list[int]]) -> list[bytes]:
    counts = np.array([len(text_features) for text_features in features])
    bounds = np.cumsum([0, *-(-counts // FEATURES_PER_FILTER)])
    filter_idx = (
        np.repeat(bounds[:-1], counts)
        + positions_within_groups(counts) // FEATURES_PER_FILTER
    )
    hashes = np.array(
        [value for text_features in features for value in text_features], np.uint64
    )
    bits = np.zeros((bounds[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_idx, bit_idx] = True
    packed = np.packbits(bits, axis=1)
    return [packed[start:stop].tobytes() for start, stop in pairwise(bounds)]


def _score_digest_pair(one: bytes, other: bytes) -> float:
    """Sum each filter's above-chance overlap with its best match, and divide by total set bits."""
    if one == other or not one or not other:
        return float(one == other)
    left, right = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in (one, other)
    )
    left_bits, right_bits = (
        np.bitwise_count(side).sum(1, dtype=float) for side in (left, right)
    )
    left_shared = 0.0
    right_shared = np.zeros(len(right))
    for start in range(0, len(left), _FILTER_BATCH_SIZE):
        batch = slice(start, start + _FILTER_BATCH_SIZE)
        overlap = np.bitwise_count(left[batch, None] & right).sum(axis=2)
        max_overlap = np.minimum(left_bits[batch, None], right_bits)
        expected_overlap = left_bits[batch, None] * right_bits / FILTER_BITS
        noise_cutoff = expected_overlap + _NOISE_FLOOR * (
            max_overlap - expected_overlap
        )
        shared = (
            max_overlap
            * np.maximum(overlap - noise_cutoff, 0)
            / (max_overlap - noise_cutoff)
        )
        left_shared += shared.max(axis=1).sum()
        right_shared = np.maximum(right_shared, shared.max(axis=0))
    return min(
        1.0, (left_shared + right_shared.sum()) / (left_bits.sum() + right_bits.sum())
    )
