"""Tests for text statistics against a Python reference, and for quality rule voting."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from loadlens.llm.quality_rules import RULES, score_quality
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, split_words

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_counts(result, rows) -> None:
    actual = Counter(map(tuple, result.select(COUNT_COLUMNS).collect()))
    assert actual == Counter(compute_expected_counts(*row) for row in rows)


def test_counts_do_not_leak_between_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\t", "é#\n", "\n", " \n", "<>", "\r", "a b a\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 17))) for n in range(600)]
    assert_counts(score_quality(make_documents_df(spark, rows)), rows)


def test_handles_edge_case_rows(odd_docs):
    result = score_quality(odd_docs)
    assert_counts(result, EDGE_CASE_ROWS)
    for row in result.collect():
        assert 0 <= row.probability <= 1
        assert row.kept == (row.n_words >= 50) != row.base_failed


def test_base_filters_fail_only_beyond_thresholds(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words[:30] + ["r"] * 30,
        unique_words[:30] + ["r"] * 31,
    ]
    docs = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(word_lists)]
    )
    failed = [
        row.base_failed for row in score_quality(docs).orderBy("doc_id").collect()
    ]
    assert failed == [True, False, False, True]


def test_tolerates_one_rule_violation_but_rejects_several(spark):
    clean = [prose(seed, 90) for seed in range(150)]
    # Synthetic test data: deliberately corrupted texts.
    unpunctuated = [text.replace(".", "") for text in clean[:15]]
    all_caps = [text.upper().replace(" ", "!! ") for text in clean[:15]]
    symbol_heavy = [text.replace(" ", "### ") for text in clean[:15]]
    docs = make_documents_df(
        spark, list(enumerate([*clean, *unpunctuated, *all_caps, *symbol_heavy]))
    )
    rows = score_quality(docs).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 165 + [False] * 30
    assert {tuple(row.objections) for row in rows[150:165]} == {("line_endings",)}


def test_posterior_matches_reference_expectation_maximisation(spark, sample_dir):
    rows = score_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).collect()

    def compute_vote(row, rule) -> int:
        if not row[rule.whole]:
            return 0
        ratio = row[rule.part] / row[rule.whole]
        is_good, is_tolerable = (
            low <= ratio <= high for low, high in (rule.good, rule.tolerable)
        )
        return is_good + is_tolerable - 1

    vote_patterns = [tuple(compute_vote(row, rule) for rule in RULES) for row in rows]
    pattern_counts = Counter(vote_patterns)

    def estimate_accuracies(pattern_weights: dict, correct_vote: int) -> list[float]:
        return [
            (
                4
                + sum(
                    weight
                    for votes, weight in pattern_weights.items()
                    if votes[n] == correct_vote
                )
            )
            / (5 + sum(weight for votes, weight in pattern_weights.items() if votes[n]))
            for n in range(len(RULES))
        ]

    posterior = {votes: 0.5 ** votes.count(-1) for votes in pattern_counts}
    for _ in range(200):
        good_weights = {
            votes: count * posterior[votes] for votes, count in pattern_counts.items()
        }
        bad_weights = {
            votes: count - good_weights[votes]
            for votes, count in pattern_counts.items()
        }
        prior = max(0.5, (sum(good_weights.values()) + 1) / (len(rows) + 2))
        likelihood_ratios = [
            {
                1: max(good_accuracy / (1 - bad_accuracy), 1),
                0: 1,
                -1: min((1 - good_accuracy) / bad_accuracy, 1),
            }
            for good_accuracy, bad_accuracy in zip(
                estimate_accuracies(good_weights, 1),
                estimate_accuracies(bad_weights, -1),
            )
        ]
        for votes in pattern_counts:
            odds = (
                prior
                / (1 - prior)
                * math.prod(
                    ratios[vote] for ratios, vote in zip(likelihood_ratios, votes)
                )
            )
            posterior[votes] = odds / (1 + odds)
    for row, votes in zip(rows, vote_patterns):
        assert row.probability == pytest.approx(posterior[votes], abs=1e-4)
        assert row.kept == (posterior[votes] >= 0.5 and not row.base_failed)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(
        spark, [(seed, prose(seed, 50 + seed)) for seed in range(200)]
    )
    assert all(row.kept for row in score_quality(docs).collect())


def test_empty_input_returns_no_rows(no_docs):
    assert score_quality(no_docs).collect() == []
