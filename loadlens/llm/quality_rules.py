"""Score text quality by weighted rule voting, instead of requiring every rule to pass.

Each rule votes good or bad, or abstains. A label model estimates each rule's accuracy from rule
agreement across the corpus, without labels. A text that fails one unreliable rule is still kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exp,
    get,
    lit,
    try_divide,
    when,
)

from loadlens.llm.label_models import IndependentLabelModel, count_vote_patterns
from loadlens.llm.text_statistics import text_statistics
from loadlens.storage import checkpoint


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes on the ratio of two text statistics, ``part / whole``."""

    name: str
    part: str
    whole: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 within ``good``, -1 outside ``tolerable``, and 0 in between or if undefined."""
        ratio = try_divide(self.part, self.whole)
        is_good = ratio.between(*self.good)
        is_tolerable = ratio.between(*self.tolerable)
        return when(is_good, 1).when(~is_tolerable, -1).otherwise(0)


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    QualityRule(
        "non_letters", "n_other_chars", "word_chars", good=(0, 0.08), tolerable=(0, 0.2)
    ),
    QualityRule(
        "letter_words", "n_letter_words", "n_words", good=(0.92, 1), tolerable=(0.8, 1)
    ),
    QualityRule(
        "plain_words", "n_plain_words", "n_words", good=(0.85, 1), tolerable=(0.65, 1)
    ),
    QualityRule(
        "capitals", "n_capital_words", "n_words", good=(0, 0.1), tolerable=(0, 0.4)
    ),
    QualityRule(
        "loud_endings", "n_loud_words", "n_words", good=(0, 0.02), tolerable=(0, 0.15)
    ),
    QualityRule(
        "word_length", "word_chars", "n_words", good=(3.5, 7.5), tolerable=(3, 10)
    ),
    QualityRule(
        "stop_words",
        "n_stop_words",
        "n_words",
        good=(0.12, 0.7),
        tolerable=(0.06, 0.85),
    ),
    QualityRule(
        "top_word", "n_top_word", "n_words", good=(0, 0.18), tolerable=(0, 0.3)
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.3)
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerable=(0, 0.45),
    ),
    QualityRule(
        "line_endings", "n_ended_lines", "n_lines", good=(0.6, 1), tolerable=(0.15, 1)
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, quality ``probability`` and filter flags.

    ``base_failed`` flags texts rejected by the hard filters regardless of votes: fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` of words in repeated phrases. Other
    texts are ``kept`` if their probability is at least ``min_probability``. ``objections`` lists
    the rules that voted bad; a text with none has a probability of at least 0.5, however clean the
    corpus is. Texts are scanned once and not shuffled.

    A null or blank text has no words and fails the hard filters. Every row is scored and used to
    fit the label model, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns no rows.
    """
    nested_stats = docs.select("doc_id", text_statistics().alias("statistics"))
    stats = checkpoint(nested_stats.select("doc_id", "statistics.*"))
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    failed_rules = array(*(when(rule.vote() < 0, rule.name) for rule in rules))
    scored = stats.withColumns(
        {
            "objections": array_compact(failed_rules),
            "probability": _posterior(fit_rule_label_model(stats, rules), rules),
            "base_failed": (col("n_words") < min_words) | too_repetitive,
        }
    )
    meets_threshold = col("probability") >= min_probability
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)


def fit_rule_label_model(
    statistics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> IndependentLabelModel:
    """Fit a label model that estimates each rule's accuracy from all rows of ``statistics``."""
    votes = array(*(rule.vote() for rule in rules))
    return IndependentLabelModel.fit(
        *count_vote_patterns(statistics, votes, len(rules), n_choices=3)
    )


def _posterior(model: IndependentLabelModel, rules: Sequence[QualityRule]) -> Column:
    prior, good_weights, bad_weights = model.evidence
    log_odds = lit(prior)
    for rule, bad_weight, good_weight in zip(
        rules, bad_weights.tolist(), good_weights.tolist()
    ):
        log_odds += get(lit([bad_weight, 0.0, good_weight]), rule.vote() + 1)
    return 1 / (1 + exp(-log_odds))
