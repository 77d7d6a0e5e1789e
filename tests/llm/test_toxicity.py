"""Tests for the weakly supervised toxicity classifier. All abusive text here is synthetic."""

from __future__ import annotations

import math
import random
import re
from fnmatch import fnmatchcase

import pyarrow as pa
import pytest
from loadlens.llm.terms import STEM_LENGTHS, TermMatches
from loadlens.llm.toxicity import VoteFeaturizer, fit_toxicity_classifier
from loadlens.llm.toxicity_voters import DEFAULT_LABELLING_FUNCTIONS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    make_labels_df,
    prose,
)

ENGLISH_TOXIC_WORDS = ["idiot", "Stupid!", "scum", "worthless", "damn"]
SYNTHETIC_TOXIC_WORDS = [f"qörz{syllable}" for syllable in SYLLABLES]


def make_toxic_text(seed: int, vocabulary: list[str]) -> str:
    return (
        f"{prose(seed, 100)} {' '.join(random.Random(seed).choices(vocabulary, k=4))}"
    )


def make_corpus(vocabulary: list[str]) -> list[tuple[int, str]]:
    return [
        (n, prose(n, 100) if n % 8 else make_toxic_text(n, vocabulary))
        for n in range(400)
    ]


def get_flagged_doc_ids(docs, classifier) -> set[int]:
    return {row.doc_id for row in docs.filter(classifier.score() >= 0.3).collect()}


@pytest.fixture(scope="module")
def classifier(spark):
    labels = make_labels_df(
        spark, [(n, int(n % 8 == 0)) for n in range(120)] + [(None, 1), (200, None)]
    )
    return fit_toxicity_classifier(
        make_documents_df(spark, make_corpus(SYNTHETIC_TOXIC_WORDS)), labels
    )


def test_terms_match_whole_words_and_stems():
    texts = pa.array(["“IDIOTS”, idiot_idiom", "", "scumble scum"])
    matches = TermMatches(texts, ["idiot", "idiot*", "scum"])
    assert matches.hits(["idiot", "idiot*"]).tolist() == [2, 0, 0]
    assert list(zip(*matches.term_counts())) == [(0, 0, 1), (0, 1, 2), (2, 2, 1)]


def test_each_default_labelling_function_fires_only_on_its_category():
    texts = [
        "morons",
        "vermin",
        "damn",
        "You're so ugly",
        "shut up",
        "I'll hurt you",
        "f**k",
    ]
    votes = VoteFeaturizer(DEFAULT_LABELLING_FUNCTIONS).votes(pa.array(texts))
    assert [row.nonzero()[0].tolist() for row in votes] == [
        [n] for n in range(len(texts))
    ]
    stems = [
        term
        for lf in DEFAULT_LABELLING_FUNCTIONS
        for term in lf.terms
        if term.endswith("*")
    ]
    assert {len(stem) - 1 for stem in stems} <= set(STEM_LENGTHS)


def test_votes_posteriors_and_scores_match_reference(spark, classifier):
    featurizer = classifier.panel
    label_model = classifier.label_model
    texts = ["", "I will hurt you, so shut up", prose(1, 40), f"{prose(2, 300)} idiots"]
    texts += [
        make_toxic_text(seed, ENGLISH_TOXIC_WORDS + SYNTHETIC_TOXIC_WORDS)
        for seed in range(8)
    ]

    def count_matches(terms: list[str], words: list[str]) -> int:
        return sum(any(fnmatchcase(word, term) for term in terms) for word in words)

    def compute_likelihood(label: int, votes: list[int]) -> float:
        firing_probs = (
            label_model.firing[label, n, votes[parent]]
            for n, parent in enumerate(label_model.parents)
        )
        return math.prod(
            prob if vote else 1 - prob for vote, prob in zip(votes, firing_probs)
        )

    expected_votes = []
    expected_posteriors = []
    expected_scores = []
    for text in map(str.lower, texts):
        words = re.findall(r"[^\W_]+", text)
        hits = [
            (
                len(re.findall(lf.pattern, text))
                if lf.pattern
                else count_matches(lf.terms, words)
            )
            for lf in featurizer.voters
        ]
        thresholds = (
            max(lf.min_hits, lf.min_share * len(words)) for lf in featurizer.voters
        )
        votes = [
            int(n_hits >= threshold) for n_hits, threshold in zip(hits, thresholds)
        ]
        joint_toxic = label_model.prior * compute_likelihood(1, votes)
        joint_clean = (1 - label_model.prior) * compute_likelihood(0, votes)
        counts = [*hits, *(count_matches([term], words) for term in featurizer.terms)]
        features = [1, math.log1p(len(words) / 250), *votes, *map(math.log1p, counts)]
        expected_votes.append(votes)
        expected_posteriors.append(joint_toxic / (joint_toxic + joint_clean))
        expected_scores.append(1 / (1 + math.exp(-sum(classifier.weights * features))))

    actual_votes = featurizer.votes(pa.array(texts))
    assert actual_votes.tolist() == expected_votes
    assert label_model.posterior(actual_votes) == pytest.approx(expected_posteriors)
    scored = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", classifier.score()
    )
    assert [score for _, score in sorted(scored.collect())] == pytest.approx(
        expected_scores
    )


def test_flags_threats_absent_from_training_corpus(spark, classifier):
    docs = make_documents_df(spark, [(1, "I will kill you."), (2, "I will call you.")])
    assert get_flagged_doc_ids(docs, classifier) == {1}


def test_learns_unknown_language_from_few_labels(spark, classifier):
    assert get_flagged_doc_ids(
        make_documents_df(spark, make_corpus(SYNTHETIC_TOXIC_WORDS)), classifier
    ) == set(range(0, 400, 8))


def test_flags_toxicity_at_end_of_long_text(spark, classifier):
    long_text = prose(1000, 30_000)
    docs = make_documents_df(
        spark, [(1, long_text), (2, f"{long_text} {' '.join(SYNTHETIC_TOXIC_WORDS)}")]
    )
    assert get_flagged_doc_ids(docs, classifier) == {2}


def test_trains_on_labelling_functions_when_labels_are_empty(spark):
    docs = make_documents_df(spark, make_corpus(ENGLISH_TOXIC_WORDS))
    assert get_flagged_doc_ids(
        docs, fit_toxicity_classifier(docs, make_labels_df(spark, []))
    ) == set(range(0, 400, 8))


def test_fits_and_scores_edge_case_rows(spark, odd_docs):
    fitted = fit_toxicity_classifier(
        odd_docs, make_labels_df(spark, [(n, 0) for n in range(13)] * 2)
    )
    scored = odd_docs.select("text", fitted.score()).collect()
    score_by_text = {text or "": score for text, score in scored}
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= score < 0.3 and score == score_by_text[text or ""]
        for text, score in scored
    )


def test_empty_corpus_falls_back_to_labelling_functions(spark, no_docs):
    fitted = fit_toxicity_classifier(no_docs, make_labels_df(spark, []))
    assert no_docs.select(fitted.score()).collect() == []
    assert get_flagged_doc_ids(
        make_documents_df(spark, [(1, "Good day."), (2, "You stupid scum")]), fitted
    ) == {2}
