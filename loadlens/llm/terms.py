"""Match terms in texts, and mine terms that predict a class.

A term is either a lower-case word, or a stem of four to seven characters followed by ``*``, which
matches every word with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, try_divide

from loadlens.llm.texts import TokenBatch, iter_slices

STEM_LENGTHS = (4, 5, 6, 7)
# Approximate number of terms per text that are frequent enough to look predictive by chance.
_CANDIDATES_PER_TEXT = 40


class TermMatches:
    """The words in a batch of texts that match any of ``terms``.

    Matching word ``i`` belongs to text ``owner[i]``. ``matched[:, i]`` holds the indices of the
    terms it matches as a whole word and at each stem length, with ``len(terms)`` for no match.
    """

    def __init__(self, texts: pa.Array, terms: Sequence[str]) -> None:
        self.lowered = pc.utf8_lower(texts)
        self._terms = pa.array(terms, pa.string())
        words = _tokenize(self.lowered)
        term_ids = [
            pc.index_in(form, self._terms)
            for form in _iter_words_and_stems(words.vocabulary)
        ]
        matched = np.stack([ids.fill_null(len(terms)).to_numpy() for ids in term_ids])
        is_match = (matched < len(terms)).any(axis=0)[words.ids]
        self.n_words = words.counts
        self.owner = words.owner[is_match]
        self.matched = matched[:, words.ids[is_match]]

    def hits(self, lexicon: Sequence[str]) -> np.ndarray:
        """Count the words in each text that match a term in ``lexicon``."""
        in_lexicon = pc.is_in(self._terms, pa.array(lexicon, pa.string()))
        is_hit = np.append(in_lexicon.to_numpy(zero_copy_only=False), False)[
            self.matched
        ].any(axis=0)
        return np.bincount(self.owner[is_hit], minlength=len(self.n_words))

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse document-term matrix as text indices, term indices and counts."""
        n_terms = len(self._terms)
        flat_indices = (self.owner * n_terms + self.matched)[self.matched < n_terms]
        unique_indices, counts = np.unique(flat_indices, return_counts=True)
        return *np.divmod(unique_indices, max(n_terms, 1)), counts


def mine_predictive_terms(sample: DataFrame) -> dict[str, float]:
    """Find terms that predict class 1 in a bounded ``sample`` (``text``, ``label`` from 0 to 1).

    A term is counted once per distinct matching word in each text. The result maps each term to its
    precision, the mean label over those matches. The precision must be at least halfway from the
    base rate (the length-weighted mean label) to 1, and its log-likelihood ratio against the base
    rate must reach a significance threshold corrected for multiple comparisons.
    """
    text_length = F.length("text")
    base_rate, n_texts = sample.agg(
        try_divide(F.sum(col("label") * text_length), F.sum(text_length)), count("*")
    ).first()
    if base_rate is None or not 0 < base_rate < 1:
        return {}
    partial_counts_df = sample.select("text", "label").mapInArrow(
        _count_term_matches, "term string, uses long, positive double"
    )
    term_stats_df = partial_counts_df.groupBy("term").agg(
        F.sum("uses").alias("uses"),
        F.round(F.sum("positive") / F.sum("uses"), 9).alias("precision"),
    )
    precision = col("precision")
    kl_divergence = precision * log(precision / base_rate) + coalesce(
        (1 - precision) * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    is_significant = col("uses") * kl_divergence >= math.log(
        _CANDIDATES_PER_TEXT * n_texts
    )
    predictive_df = term_stats_df.filter(
        (precision >= (1 + base_rate) / 2) & is_significant
    )
    return dict(sorted(predictive_df.select("term", "precision").collect()))


def _tokenize(lowered: pa.Array) -> TokenBatch:
    cleaned = pc.replace_substring_regex(lowered, r"[^\pL\pM\pN\s]+", " ")
    return TokenBatch(pc.ascii_split_whitespace(cleaned))


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems at each length, with null where a word is too short."""
    words = words.cast(pa.string())
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_term_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's match count and label sum, partially aggregated per slice of texts."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_slices(batch["text"], 4 << 20):
            words = _tokenize(pc.utf8_lower(texts))
            text_ids, word_ids = np.divmod(
                pc.unique(words.owner << 32 | words.ids).to_numpy(), 1 << 32
            )
            for form in _iter_words_and_stems(words.vocabulary):
                terms = form.dictionary_encode(null_encoding="encode")
                term_ids = terms.indices.to_numpy()[word_ids]
                counts = {
                    "term": terms.dictionary,
                    "uses": np.bincount(term_ids),
                    "positive": np.bincount(term_ids, labels[text_ids]).astype(float),
                }
                yield pa.record_batch(counts).drop_null()
            labels = labels[len(texts) :]
