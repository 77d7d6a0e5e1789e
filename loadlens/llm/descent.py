"""Gradient descent utilities for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def adam_optimize(
    initial_weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    rate: float,
) -> Weights:
    """Return the weights after ``n_steps`` of Adam, decaying the learning ``rate`` linearly to 0."""
    weights = {name: value.copy() for name, value in initial_weights.items()}
    first_moments = {
        name: np.zeros_like(value) for name, value in initial_weights.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in initial_weights.items()
    }
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
