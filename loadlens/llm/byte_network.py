"""A byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Each chunk goes through a byte embedding, a 1D
convolution and global max pooling, and a hidden layer then produces the chunk's logit. The text's
logit is the mean over its chunks, so the score is not biased by length, and a chunk that activates
few filters, such as a single repeated word, also counts as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loadlens.llm.descent import Weights, adam_optimize, sigmoid

CHUNK_BYTES = 192
FILTER_BYTES = 6
EMBEDDING_DIM = 8
NUM_FILTERS = 32
HIDDEN_DIM = 32
BATCH_SIZE = 96

# Overlap chunks so that every window of FILTER_BYTES is fully contained in at least one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_INFERENCE_BATCH_CHUNKS = 16
_CHUNKS_PER_EXAMPLE = 2

# (concatenated chunks from one text, label, sample weight)
Example = tuple[bytes, float, float]


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, one per row, aligning the last to the text's end."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        [*range(0, last_start, _STRIDE), last_start]
    ]


def predict_proba(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """Return the probability of class 1 for each text."""
    chunks_by_text = [split_into_chunks(text) for text in texts]
    chunks = np.concatenate(chunks_by_text)
    counts = np.array([len(text_chunks) for text_chunks in chunks_by_text])
    pooled = [
        _convolve(
            weights,
            _embed_windows(weights, chunks[start : start + _INFERENCE_BATCH_CHUNKS]),
        ).max(axis=0)
        for start in range(0, len(chunks), _INFERENCE_BATCH_CHUNKS)
    ]
    _, logits = _forward_head(weights, np.concatenate(pooled))
    return sigmoid(
        np.add.reduceat(logits.astype(float), np.cumsum(counts) - counts) / counts
    )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights, scaled so that each layer preserves the magnitude of its input."""
    weights = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
        "filters": rng.normal(0, 0.15, (FILTER_BYTES * EMBEDDING_DIM, NUM_FILTERS)),
        "filter_bias": np.full(NUM_FILTERS, -1.0),
        "hidden": rng.normal(0, 0.25, (NUM_FILTERS, HIDDEN_DIM)),
        "hidden_bias": np.zeros(HIDDEN_DIM),
        "output": rng.normal(0, 0.2, HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def sample_chunk_groups(
    text: bytes, min_groups: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample random groups of a text's chunks, one per row, using every chunk at least once."""
    chunks = split_into_chunks(text)
    n_groups = max(min_groups, -(-len(chunks) // _CHUNKS_PER_EXAMPLE))
    extra_indices = rng.integers(
        len(chunks), size=n_groups * _CHUNKS_PER_EXAMPLE - len(chunks)
    )
    return chunks[np.append(rng.permutation(len(chunks)), extra_indices)].reshape(
        n_groups, -1
    )


def train(examples: Iterator[Example], n_examples: int, seed: int) -> Weights:
    """Train for one epoch on ``n_examples`` shuffled examples, loading one batch at a time."""

    def compute_batch_gradients(weights: Weights) -> Weights:
        chunks, labels, sample_weights = zip(*islice(examples, BATCH_SIZE))
        batch = np.frombuffer(b"".join(chunks), np.uint8).reshape(
            len(chunks), -1, CHUNK_BYTES
        )
        return compute_gradients(
            weights, batch, np.array(labels), np.array(sample_weights)
        )

    initial_weights = init_weights(np.random.default_rng(seed))
    return adam_optimize(
        initial_weights,
        compute_batch_gradients,
        -(-n_examples // BATCH_SIZE),
        rate=0.02,
    )


def compute_gradients(
    weights: Weights,
    chunks: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> Weights:
    """Compute weighted mean cross-entropy gradients for ``chunks`` of shape (text, chunk, byte)."""
    n_texts, chunks_per_text, _ = chunks.shape
    chunks = chunks.reshape(-1, CHUNK_BYTES)
    chunk_idx = np.arange(len(chunks))[:, None]
    windows = _embed_windows(weights, chunks)
    activations = _convolve(weights, windows)
    max_idx = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    hidden, logits = _forward_head(weights, pooled)

    error = sample_weights * (
        sigmoid(logits.reshape(n_texts, chunks_per_text).mean(axis=1)) - labels
    )
    d_logits = np.repeat(error, chunks_per_text).astype(pooled.dtype) / len(chunks)
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    d_pooled = d_hidden @ weights["hidden"].T
    # Max pooling backpropagates only through each filter's argmax window.
    d_windows = (d_pooled[:, :, None] * weights["filters"].T).reshape(-1, EMBEDDING_DIM)
    window_bytes = chunks[
        chunk_idx[:, :, None], max_idx[:, :, None] + np.arange(FILTER_BYTES)
    ].ravel()
    return {
        "embedding": np.stack(
            [np.bincount(window_bytes, column, 256) for column in d_windows.T], axis=1
        ),
        "filters": np.einsum("cfw,cf->wf", windows[max_idx, chunk_idx], d_pooled),
        "filter_bias": d_pooled.sum(axis=0),
        "hidden": (pooled + weights["filter_bias"]).T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": hidden.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _embed_windows(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the byte embeddings of each sliding window, with shape (position, chunk, value)."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_DIM, axis=1)[
        :, ::EMBEDDING_DIM
    ]
    return np.ascontiguousarray(windows.transpose(1, 0, 2))


def _convolve(weights: Weights, windows: np.ndarray) -> np.ndarray:
    n_positions, n_chunks, width = windows.shape
    return (windows.reshape(-1, width) @ weights["filters"]).reshape(
        n_positions, n_chunks, NUM_FILTERS
    )


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = pooled + weights["filter_bias"]
    hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]
