"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from loadlens.llm import byte_network
from loadlens.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, split_into_chunks
from loadlens.llm.quality_classifier import (
    fit_quality_classifier,
    build_training_examples,
)
from loadlens.llm.samples import sample_labelled_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_labels_df, prose


def junk(seed: int, n_words: int) -> str:
    # Synthetic test data: deliberately corrupted text.
    return prose(seed, n_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(seed, (junk, prose)[seed % 2](seed, 80)) for seed in range(80)]
    labels = make_labels_df(
        spark, [(seed, seed % 2) for seed in range(80)] + [(None, 1), (3, None)]
    )
    return fit_quality_classifier(make_documents_df(spark, rows), labels, steps=60)


def test_scores_match_reference_forward_pass(spark, classifier):
    weights = {name: value.astype(float) for name, value in classifier.weights.items()}
    # Scale down the output layer so scores don't saturate at 0 or 1, which would hide mismatches.
    weights["output"] /= 20

    def compute_logit(chunk: bytes) -> float:
        windows = (
            chunk[i : i + FILTER_BYTES] for i in range(CHUNK_BYTES - FILTER_BYTES + 1)
        )
        activations = [
            weights["embedding"][list(window)].ravel() @ weights["filters"]
            for window in windows
        ]
        pooled = np.max(activations, axis=0) + weights["filter_bias"]
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return hidden @ weights["output"] + weights["output_bias"][0]

    def compute_score(text: bytes) -> float:
        padded = text.ljust(CHUNK_BYTES, b"\xff")
        last_start = len(padded) - CHUNK_BYTES
        starts = [*range(0, last_start, CHUNK_BYTES - FILTER_BYTES + 1), last_start]
        return 1 / (
            1
            + np.exp(
                -np.mean([compute_logit(padded[i:][:CHUNK_BYTES]) for i in starts])
            )
        )

    texts = ["", "é😀", prose(1, 30), junk(2, 90), prose(3, 700) + junk(4, 300)]
    score_col = type(classifier)(weights).score()
    rows = sorted(
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", score_col)
        .collect()
    )
    assert [score for _, score in rows] == pytest.approx(
        [compute_score(text.encode()) for text in texts]
    )


def test_training_examples_cover_all_chunks_and_weight_texts_equally(spark):
    texts = {0.0: prose(0, 20_000), 1.0: "short"}
    sample = spark.createDataFrame(list(texts.items()), "label double, text string")
    examples = build_training_examples(sample, {0: 5, 1: 5}, seed=0).collect()
    for label, text in texts.items():
        label_examples = [row for row in examples if row.label == label]
        training_chunks = {
            row.chunks[i:][:CHUNK_BYTES]
            for row in label_examples
            for i in (0, CHUNK_BYTES)
        }
        assert training_chunks == set(map(bytes, split_into_chunks(text.encode())))
        assert sum(row.emphasis for row in label_examples) == pytest.approx(5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: w.astype(float) for n, w in byte_network.init_weights(rng).items()}
    texts = [rng.bytes(300) for _ in range(3)]
    labels = np.array([0.0, 1.0, 1.0])

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        probs = byte_network.predict_proba(
            {**weights, name: weights[name] + perturbation}, texts
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    chunks = np.stack([split_into_chunks(text) for text in texts])
    for name, gradient in byte_network.compute_gradients(
        weights, chunks, labels
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(name, step) - compute_loss(name, -step)
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name


@pytest.mark.parametrize(
    "size", [FILTER_BYTES, CHUNK_BYTES, CHUNK_BYTES + 1, 379, 380, 2000]
)
def test_chunks_cover_every_filter_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    for start in range(size - FILTER_BYTES + 1):
        assert any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)


def test_long_text_is_scored_without_truncation(spark, classifier):
    clean_text = prose(500, 5000)
    docs = make_documents_df(
        spark, [(1, clean_text), (2, clean_text + junk(501, 20_000))]
    )
    scores = dict(docs.select("doc_id", classifier.score()).collect())
    assert scores[1] > 0.9 and scores[2] < 0.1


def test_edge_case_scores_depend_only_on_text(odd_docs, classifier):
    scored = odd_docs.select("text", classifier.score()).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    score_by_text = {text or "": score for text, score in scored}
    for text, score in scored:
        assert 0 <= score <= 1 and score == pytest.approx(
            score_by_text[text or ""], abs=1e-6
        )


def test_training_on_edge_case_rows_is_deterministic_across_partitionings(
    spark, odd_docs
):
    labels = make_labels_df(spark, [(n, n % 2) for n in range(13)])
    model_a, model_b = (
        fit_quality_classifier(docs, labels, steps=5)
        for docs in (odd_docs, odd_docs.repartition(2))
    )
    assert all(
        np.array_equal(model_a.weights[name], model_b.weights[name])
        for name in model_a.weights
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 1.0), ([(3, 1)], 1.0), ([(3, 0)], 0.0)]
)
def test_score_is_constant_when_a_class_is_missing(spark, odd_docs, known, score):
    fitted = fit_quality_classifier(odd_docs, make_labels_df(spark, known))
    assert {row[0] for row in odd_docs.select(fitted.score()).collect()} == {score}


def test_empty_input_returns_no_rows(spark, no_docs, classifier):
    assert no_docs.select(classifier.score()).collect() == []
    assert (
        fit_quality_classifier(no_docs, make_labels_df(spark, [(1, 0)])).constant == 1.0
    )


def test_sampling_caps_size_and_drops_near_duplicates(spark):
    near_duplicates = [(n, f"{prose(0, 300)} ending{n}") for n in range(100)]
    docs = make_documents_df(
        spark, near_duplicates + [(n, prose(n, 100)) for n in range(100, 150)]
    )
    labels = make_labels_df(spark, [(n, 1) for n in range(150)])
    sampled = sample_labelled_documents(docs, labels, 500).collect()
    assert {row.doc_id for row in sampled} == {0, *range(100, 150)}
    assert (
        sample_labelled_documents(docs, labels.filter("doc_id >= 100"), 20).count()
        == 20
    )
