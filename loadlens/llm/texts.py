"""Helpers for vectorized text processing within a task, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, splitting on ASCII whitespace."""
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps a batch of whole texts to one value per text."""

    @arrow_udf(result_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in iter_slices(texts, slice_bytes)]
        )

    return map_texts_udf(sanitize_text(text))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``slice_bytes``, not counting each slice's first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0..n-1`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class TokenBatch:
    """The non-blank words or lines of a batch of texts, dictionary-encoded with one vocabulary.

    Token ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owner[i]``. This lets token
    properties be computed once per distinct token.
    """

    def __init__(self, split_texts: pa.ListArray) -> None:
        tokens = pc.list_flatten(split_texts)
        non_blank = pc.not_equal(pc.ascii_trim_whitespace(tokens), "")
        encoded = tokens.filter(non_blank).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.owner = pc.list_parent_indices(split_texts).filter(non_blank).to_numpy()
        self.counts = np.bincount(self.owner, minlength=len(split_texts))

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum numeric or boolean values, aligned with ``vocabulary``, over each text's tokens."""
        values = vocab_values.to_numpy(zero_copy_only=False)
        return np.bincount(self.owner, values[self.ids], len(self.counts)).astype(
            np.int64
        )
