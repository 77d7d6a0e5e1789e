"""Test that the label models recover the parameters used to generate synthetic votes."""

from __future__ import annotations

import numpy as np
import pytest

from loadlens.llm.label_models import CorrelatedLabelModel, IndependentLabelModel

ROWS = 40_000


def test_recovers_accuracies_of_abstaining_labelling_functions_without_labels():
    rng = np.random.default_rng(0)
    true_labels = (rng.random(ROWS) < 0.75).astype(int)
    accuracy = np.array([[0.9, 0.8, 0.7, 0.6, 0.85], [0.95, 0.9, 0.9, 0.6, 0.7]])
    is_correct = rng.random((ROWS, 5)) < accuracy[true_labels]
    votes = (
        np.where(is_correct, 1, -1)
        * (2 * true_labels[:, None] - 1)
        * (rng.random((ROWS, 5)) < 0.8)
    )

    model = IndependentLabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.75, abs=0.02)
    assert model.accuracy == pytest.approx(accuracy, abs=0.02)
    baseline_accuracy = ((votes >= 0).all(axis=1) == true_labels).mean()
    assert (
        (model.posterior(votes) > 0.5) == true_labels
    ).mean() > baseline_accuracy + 0.2


def test_correlated_labelling_functions_are_not_double_counted():
    rng = np.random.default_rng(1)
    true_labels = (rng.random(ROWS) < 0.2).astype(int)
    firing_rates = np.array([[0.02, 0.03, 0.05, 0.15], [0.8, 0.7, 0.6, 0.4]])
    independent_votes = rng.random((ROWS, 4)) < firing_rates[true_labels]
    correlated_votes = independent_votes[:, 3:] ^ (rng.random((ROWS, 2)) < 0.02)
    votes = np.hstack([independent_votes, correlated_votes]).astype(np.int8)

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = CorrelatedLabelModel.fit(patterns, counts, np.full(len(patterns), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracy == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.parents[4:].tolist() == [3, 3]
    assert model.correlation[3, 4] > 0.85 and abs(model.correlation[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9
