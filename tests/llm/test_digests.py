"""Test similarity digests: feature selection against brute force, and similarity scoring."""

from __future__ import annotations

import base64
import math
from collections import Counter

import pytest
import xxhash

from loadlens.llm.digests import (
    MIN_POPULARITY,
    WINDOW_BYTES,
    fit_similarity_hasher,
    digest_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents_df, prose

TEXTS = [prose(seed, 300) for seed in range(20)]


def get_sliding_windows(text: bytes) -> list[bytes]:
    padded = text and text.ljust(WINDOW_BYTES, b"\xff")
    return [
        padded[start : start + WINDOW_BYTES]
        for start in range(len(padded) - WINDOW_BYTES + 1)
    ]


def compute_entropy_class(window: bytes) -> int:
    entropy_deficit = sum(
        round(1024 * count * math.log2(count)) for count in Counter(window).values()
    )
    max_entropy = round(1024 * WINDOW_BYTES * math.log2(WINDOW_BYTES))
    return (max_entropy - entropy_deficit) * 1000 // max_entropy


@pytest.fixture(scope="module")
def digester(spark):
    return fit_similarity_hasher(make_documents_df(spark, list(enumerate(TEXTS))))


def score_pairs(spark, hasher, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    scores_df = pairs_df.select(
        digest_similarity(hasher.digest("one"), hasher.digest("other"))
    )
    return [score for (score,) in scores_df.collect()]


def test_rarity_ranks_entropy_classes_by_window_count(digester):
    counts = Counter(
        compute_entropy_class(w)
        for text in TEXTS
        for w in get_sliding_windows(text.encode())
    )
    counts_by_rarity = [
        counts[entropy_class]
        for entropy_class in sorted(counts, key=digester.rarity.__getitem__)
    ]
    assert counts_by_rarity == sorted(counts.values())


def test_features_match_brute_force_regardless_of_other_texts_in_batch(digester):
    texts = [
        (text or "").encode()
        for text in (*EDGE_CASE_TEXTS[:-1], *TEXTS[:3], "", "y" * WINDOW_BYTES)
    ]
    expected = []
    for text in texts:
        windows = get_sliding_windows(text)
        ranked = [
            (digester.rarity[compute_entropy_class(w)], offset)
            for offset, w in enumerate(windows)
        ]
        spans = (
            ranked[max(0, end - WINDOW_BYTES) : end]
            for end in range(1, len(ranked) + WINDOW_BYTES)
        )
        popularity = Counter(min(span)[1] for span in spans if span)
        selected_windows = (
            windows[offset]
            for offset in sorted(popularity)
            if popularity[offset] >= MIN_POPULARITY
        )
        expected.append(
            [
                xxhash.xxh64_intdigest(window)
                for window in dict.fromkeys(selected_windows)
            ]
        )
    assert digester.features(texts) == expected


@pytest.mark.parametrize("n_words", [200, 2000, 40_000])
def test_similarity_reflects_content_overlap(spark, digester, n_words):
    text = prose(100, n_words)
    other = prose(101, n_words)
    half_shared = text[: len(text) // 2] + other[: len(text) // 2]
    pairs = [
        (text, text),
        (text, f"A few new words. {text}"),
        (text, half_shared),
        (half_shared, text),
    ]
    identical, shifted, half_overlap, swapped, unrelated = score_pairs(
        spark, digester, [*pairs, (text, other)]
    )
    assert (
        identical == 1
        and shifted > 0.85
        and 0.3 < half_overlap < 0.7
        and unrelated < 0.03
    )
    assert swapped == pytest.approx(half_overlap)


def test_bloom_filters_and_similarity_match_reference_implementation(spark, digester):
    def build_bloom_filters(text: str) -> list[set[int]]:
        (features,) = digester.features([text.encode()])
        groups = (
            features[start : start + 160] for start in range(0, len(features), 160)
        )
        return [
            {value >> 11 * n & 2047 for value in group for n in range(5)}
            for group in groups
        ]

    def serialise_filters(filters: list[set[int]]) -> str:
        packed = (
            sum(1 << 2047 - bit for bit in bits).to_bytes(256) for bits in filters
        )
        return base64.b64encode(b"".join(packed)).decode()

    def score_overlap(bits_a: set[int], bits_b: set[int]) -> float:
        max_overlap = min(len(bits_a), len(bits_b))
        random_overlap = len(bits_a) * len(bits_b) / 2048
        noise_floor = random_overlap + 0.08 * (max_overlap - random_overlap)
        return (
            max_overlap
            * max(len(bits_a & bits_b) - noise_floor, 0)
            / (max_overlap - noise_floor)
        )

    texts = [prose(1, 15_000), prose(2, 900) + prose(1, 6000)]
    left, right = map(build_bloom_filters, texts)
    digests_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", digester.digest()
    )
    assert sorted(digests_df.collect()) == [
        (0, serialise_filters(left)),
        (1, serialise_filters(right)),
    ]
    directions = [(left, right), (right, left)]
    total_overlap = sum(
        max(score_overlap(bits, other) for other in target)
        for source, target in directions
        for bits in source
    )
    expected = total_overlap / sum(map(len, left + right))
    assert len(left) > 16 and score_pairs(spark, digester, [texts]) == pytest.approx(
        [expected]
    )


def test_multi_megabyte_texts_are_compared_without_truncation(spark, digester):
    prefix = prose(1, 400_000)
    suffix = prose(2, 400_000)
    # Two thirds of the content is shared, and a misaligned Bloom filter still has at least half
    # of its features in a single filter of the other digest.
    assert 0.3 < score_pairs(spark, digester, [(prefix + suffix, suffix)])[0] < 0.7


def test_similarity_of_empty_and_short_texts(spark, digester):
    pairs = [(None, ""), ("", "a"), ("a", "a"), ("a", "b"), ("a", TEXTS[0])]
    assert score_pairs(spark, digester, pairs) == pytest.approx(
        [1, 0, 1, 0, 0], abs=0.02
    )


def test_edge_case_digests_are_equal_iff_texts_are_equal(odd_docs):
    rows = odd_docs.select("text", fit_similarity_hasher(odd_docs).digest()).collect()
    pairs = {(text or "", digest) for text, digest in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and ("", "") in pairs
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_empty_input_returns_no_rows(no_docs):
    assert no_docs.select(fit_similarity_hasher(no_docs).digest()).collect() == []
