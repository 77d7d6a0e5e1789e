"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Both training and scoring use built-in Spark functions only.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    get,
    instr,
    length,
    lit,
    regexp_extract_all,
    split,
    transform,
    try_divide,
)

from loadlens.llm.arrays import literal_array, bind_once

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
# Probability mass spread uniformly per state, so one rare transition cannot dominate the score.
_SMOOTHING = 0.03
_SEGMENT_LENGTH = 1024


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every state transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio per character; above 0 means it looks random.

        The token is processed in segments that overlap by one character, which counts every
        transition while keeping memory low for very long tokens. Null or empty tokens score null.
        """
        lookup_table = literal_array(self.log_ratios, "double")

        def add_segment_score(total: Column, segment: Column) -> Column:
            transitions = F.slice(_encode_transitions(segment), 2, _SEGMENT_LENGTH)
            return aggregate(
                transitions,
                total,
                lambda acc, transition: acc + lookup_table[transition],
            )

        segment_pattern = (
            f"(?s)(?=(.{{1,{_SEGMENT_LENGTH + 1}}})).{{1,{_SEGMENT_LENGTH}}}"
        )
        segments = regexp_extract_all(concat(lit(" "), token), lit(segment_pattern), 1)
        return try_divide(
            aggregate(segments, lit(0.0), add_segment_score), length(token)
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a first-order Markov chain to each class of ``samples`` (``token``, ``is_random``).

    Transitions are counted across all samples; only two counts per character pair are collected to
    the driver. Rows with a null value or an empty token are skipped, and a class with no samples
    gets a uniform distribution.
    """
    valid_df = samples.filter(col("is_random").isNotNull() & (col("token") != ""))
    transitions_df = valid_df.select(
        "is_random", explode(_encode_transitions(col("token"))).alias("step")
    )
    counts = transitions_df.groupBy("is_random", "step").count().collect()
    ordinary_log_probs, random_log_probs = (
        _log_probabilities(
            {
                transition: count
                for label, transition, count in counts
                if label == target_label
            }
        )
        for target_label in (False, True)
    )
    return RandomnessModel(
        tuple(round(r - o, 3) for r, o in zip(random_log_probs, ordinary_log_probs))
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character's (previous state, current state) transition as a single integer."""
    states = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )

    def encode_state_pairs(state_ids: Column) -> Column:
        return transform(
            state_ids,
            lambda state, i: coalesce(get(state_ids, i - 1), lit(0)) * _NUM_STATES
            + state,
        )

    return bind_once(states, encode_state_pairs)


def _log_probabilities(counts: Mapping[int, int]) -> list[float]:
    log_probs = []
    for prev_state in range(_NUM_STATES):
        row = [
            counts.get(prev_state * _NUM_STATES + state, 0) + 0.5
            for state in range(_NUM_STATES)
        ]
        total = sum(row)
        log_probs += [
            math.log((1 - _SMOOTHING) * n / total + _SMOOTHING / _NUM_STATES)
            for n in row
        ]
    return log_probs
