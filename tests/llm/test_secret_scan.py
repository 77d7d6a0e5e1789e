"""Tests for secret detection against reference regexes. All credentials here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform
from loadlens.llm.markov import ALPHABET, fit_randomness_model
from loadlens.llm.secret_scan import redact, find_secret_spans
from loadlens.llm.token_samples import generate_labelled_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, get_executed_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
IDENTIFIERS = """
    ConcurrentModificationException calculateMonthlyInterest MAX_RECONNECT_ATTEMPTS
    internationalization src/main/resources/logging how-to-bake-sourdough-bread
    test_parses_nested_lists_2 responsibilities
""".split()


def find_pattern_spans(
    text: str | None, full_match: bool = False
) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(0 if full_match else group), kind)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_randomness_model(generate_labelled_tokens(odd_docs))


def scan_texts(spark, model, texts: list[str]) -> list:
    spans = find_secret_spans("text", model)
    docs = make_documents_df(spark, list(enumerate(texts)))
    result = docs.select(
        "doc_id", "text", spans.alias("spans"), redact("text", spans).alias("safe")
    )
    return sorted(result.collect())


def test_pattern_spans_and_redaction_match_reference(spark, model):
    rng = random.Random(0)
    fragments = [
        *"""Token api_KEY ApiKey passwd ſecret to\u212aen = = : " ' 😀 é \ufeff""".split(),
        *(" ", " ", "\n", "AKIA", "Q7Q7Q7Q", "0a1b2c3d", "0a1b2c3d", "f", "zzzzzz"),
        *("secret = 'zzzzzz", "AKIAQ7Q7Q7Q"),
    ]
    texts = ["".join(rng.choices(fragments, k=n % 120)) for n in range(1500)]
    texts += [
        "token: secret: zzzzzzzzzzzz",
        "token=" + "a" * 16,
        "AKIA" + "1" * 13,
        "a" * 15,
    ]
    kind_counts = Counter()
    for row in scan_texts(spark, model, texts):
        expected = find_pattern_spans(row.text)
        assert [tuple(span) for span in row.spans if span.kind != "random"] == expected
        kind_counts.update(kind for *_, kind in expected)
        redacted_offsets = {i for start, end, _ in row.spans for i in range(start, end)}
        masked = "".join(
            "\0" if i in redacted_offsets else c for i, c in enumerate(row.text)
        )
        assert row.safe == re.sub("\0+", "[SECRET]", masked)
    assert all(kind_counts[kind] > 10 for kind in SECRET_PATTERNS)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabets[n % 2], k=20 + n % 20)) for n in range(300)]
    rows = scan_texts(
        spark, model, [f"see {token} here" for token in (*keys, *IDENTIFIERS)]
    )
    detected = [(4, len(row.text) - 5, "random") in row.spans for row in rows]
    assert sum(detected[: len(keys)]) >= 0.97 * len(keys)
    assert not any(detected[len(keys) :])


def test_model_learns_from_training_samples(spark):
    rows = [
        ("abab", True),
        ("aabb", False),
        (None, True),
        ("", False),
        ("ab", None),
    ] * 200
    fitted = fit_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    scores = (
        spark.range(1)
        .select(*(fitted.score(lit(t)) for t in ("ababab", "aaabbb")))
        .first()
    )
    assert scores[0] > 0 > scores[1]


def test_finds_all_secrets_in_long_text(spark, model):
    (row,) = scan_texts(spark, model, ["é 0123456789abcdef " * 30_000])
    assert [span.start for span in row.spans if span.kind == "hex"] == list(
        range(2, 570_000, 19)
    )
    assert row.safe == "é [SECRET] " * 30_000


def test_score_matches_markov_chain_log_likelihood_ratio(spark):
    rng = random.Random(1)
    samples = [("".join(rng.choices("abc", k=9)), False) for _ in range(99)]
    samples += [("".join(rng.choices(ALPHABET, k=30)), True) for _ in range(99)]
    counts = Counter(
        (is_random, *bigram)
        for token, is_random in samples
        for bigram in pairwise(f" {token}")
    )

    def compute_likelihood(is_random: bool, prev_char: str, char: str) -> float:
        smoothed = {
            next_char: counts[is_random, prev_char, next_char] + 0.5
            for next_char in f" {ALPHABET}"
        }
        return 0.97 * smoothed[char] / sum(smoothed.values()) + 0.03 / len(smoothed)

    def compute_log_ratio(bigram: tuple[str, str]) -> float:
        return round(
            math.log(
                compute_likelihood(True, *bigram) / compute_likelihood(False, *bigram)
            ),
            3,
        )

    tokens = [
        "".join(rng.choices("abcX7", k=size))
        for size in (1, 20, 1023, 1024, 1025, 3000)
    ]
    expected = [
        sum(map(compute_log_ratio, pairwise(f" {token}"))) / len(token)
        for token in tokens
    ]
    fitted = fit_randomness_model(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    scores = spark.range(1).select(
        transform(lit(tokens), lambda token: fitted.score(token))
    )
    assert scores.first()[0] == pytest.approx(expected, abs=1e-9)


def test_long_token_is_scored_without_truncation(spark, model):
    noise = "".join(random.Random(2).choices(string.ascii_letters, k=400_000))
    tokens = ["test" * 1000 + noise, noise[:4000] + "test" * 100_000]
    random_suffix_row, plain_suffix_row = scan_texts(spark, model, tokens)
    assert (random_suffix_row.safe, plain_suffix_row.spans) == ("[SECRET]", [])


def test_edge_case_rows_match_no_patterns_and_are_unchanged(odd_docs, model):
    spans = F.filter(
        find_secret_spans("text", model), lambda span: span.kind != "random"
    )
    rows = odd_docs.select("doc_id", redact("text", spans), F.size(spans)).collect()
    assert Counter(map(tuple, rows)) == Counter((*row, 0) for row in EDGE_CASE_ROWS)


def test_empty_input_fits_model_and_returns_no_rows(no_docs):
    fitted = fit_randomness_model(generate_labelled_tokens(no_docs))
    assert no_docs.select(find_secret_spans("text", fitted)).collect() == []
