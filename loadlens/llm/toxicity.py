"""Score toxicity by weak supervision.

1. Lexicon and regex labelling functions (LFs), hand-written or mined from a few labels, vote on
   every document.
2. A generative label model estimates their accuracies and correlations from those votes.
3. Its posterior labels train a linear classifier, which also uses terms that no LF lists.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly", 2016.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, broadcast, col

from loadlens.llm.descent import Weights, adam_optimize, sigmoid
from loadlens.llm.label_models import CorrelatedLabelModel, count_vote_patterns
from loadlens.llm.samples import sample_labelled_documents, sample_texts
from loadlens.llm.terms import TermMatches, mine_predictive_terms
from loadlens.llm.texts import map_texts
from loadlens.llm.toxicity_voters import (
    HINT,
    DEFAULT_LABELLING_FUNCTIONS,
    LabellingFunction,
    build_mined_labelling_functions,
)
from loadlens.storage import checkpoint

_TYPICAL_WORD_COUNT = 250
_TRAINING_STEPS = 500


class VoteFeaturizer:
    """Converts texts into labelling function votes and sparse features for the classifier.

    The features are an intercept, the text length, each LF's vote and hit count, and each term's
    count. Counts are log-scaled and not normalized by length, so an abusive passage is not diluted
    in a long text.
    """

    def __init__(
        self, lfs: Sequence[LabellingFunction], extra_terms: Iterable[str] = ()
    ) -> None:
        self.voters = list(lfs)
        self.terms = sorted({*extra_terms, *(term for lf in lfs for term in lf.terms)})

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per LF."""
        return self._poll(TermMatches(texts, self.terms))[0]

    def vote_column(self) -> Column:
        """Return the votes on ``text`` as an array column."""
        return map_texts(
            "text", lambda texts: pa.array(list(self.votes(texts))), "array<byte>"
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero features in COO format: text indices, feature indices and values."""
        matches = TermMatches(texts, self.terms)
        votes, hits = self._poll(matches)
        log_length = np.log1p(matches.n_words / _TYPICAL_WORD_COUNT)
        dense = np.column_stack(
            [np.ones(len(texts)), log_length, votes, np.log1p(hits)]
        )
        rows, columns = np.nonzero(dense)
        term_rows, term_ids, counts = matches.term_counts()
        return (
            np.concatenate([rows, term_rows]),
            np.concatenate([columns, dense.shape[1] + term_ids]),
            np.concatenate([dense[rows, columns], np.log1p(counts)]),
        )

    def expected_weights(self) -> np.ndarray:
        """Return the prior weights, under which a text is non-toxic unless LFs fire on it."""
        vote_weights = [lf.evidence for lf in self.voters]
        hit_weights = [HINT] * len(self.voters)
        return np.array([-4, 0, *vote_weights, *hit_weights] + [0] * len(self.terms))

    def _poll(self, matches: TermMatches) -> tuple[np.ndarray, np.ndarray]:
        hits = [lf.hits(matches) for lf in self.voters]
        votes = [
            lf.fires(lf_hits, matches.n_words) for lf, lf_hits in zip(self.voters, hits)
        ]
        return np.column_stack(votes).astype(np.int8), np.column_stack(hits)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear classifier with its featurizer (``panel``) and the label model used to train it."""

    panel: VoteFeaturizer
    label_model: CorrelatedLabelModel
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, computed over the full text.

        The score depends only on the text, so duplicate rows get the same score. Null is scored as
        an empty string. Scoring needs no shuffle.
        """
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows, features, values = self.panel.features(texts)
        return pa.array(
            sigmoid(np.bincount(rows, self.weights[features] * values, len(texts)))
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    max_labelled: int = 12_000,
    max_weakly_labelled: int = 12_000,
) -> ToxicityClassifier:
    """Fit the label model to all ``docs``, and the classifier to a bounded sample of them.

    At most ``max_labelled`` rows of ``labels`` (``doc_id``, and ``label``: 1 for toxic, else 0) are
    used to mine terms for additional labelling functions and to supervise the label model, where
    their total weight equals that of the whole corpus, regardless of its size. The classifier is
    trained on them and on the posterior labels of at most ``max_weakly_labelled`` other documents.

    Null ids and labels are skipped, and the samples are deduplicated. With no labels, ``lfs`` are
    the only source of supervision. With no documents, the classifier keeps its prior weights. Other
    columns are ignored.
    """
    labelled_df = sample_labelled_documents(docs, labels, max_labelled)
    featurizer = VoteFeaturizer(
        [
            *lfs,
            *build_mined_labelling_functions(mine_predictive_terms(labelled_df), lfs),
        ]
    )
    label_model = _fit_label_model(featurizer, docs, labelled_df)

    def predict_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(featurizer.votes(texts)))

    remaining_df = docs.join(
        broadcast(labelled_df.select("doc_id")), "doc_id", "left_anti"
    )
    unlabelled_df = sample_texts(
        docs, remaining_df.select("doc_id"), max_weakly_labelled
    )
    weakly_labelled_df = unlabelled_df.withColumn(
        "label", map_texts("text", predict_posterior, "double")
    )
    train_df = labelled_df.unionByName(checkpoint(weakly_labelled_df))
    extended_featurizer = VoteFeaturizer(
        featurizer.voters, mine_predictive_terms(train_df)
    )
    return ToxicityClassifier(
        extended_featurizer,
        label_model,
        _fit_logistic_regression(extended_featurizer, train_df),
    )


def _fit_label_model(
    featurizer: VoteFeaturizer, docs: DataFrame, labelled_df: DataFrame
) -> CorrelatedLabelModel:
    n_lfs = len(featurizer.voters)
    votes = featurizer.vote_column()
    patterns, counts = count_vote_patterns(
        docs.select(votes.alias("v")), col("v"), n_lfs, 2
    )
    labelled_votes_df = labelled_df.select(
        array_append(votes, col("label").cast("byte")).alias("v")
    )
    labelled_patterns, labelled_counts = count_vote_patterns(
        labelled_votes_df, col("v"), n_lfs + 1, 2
    )
    if len(labelled_patterns):
        counts *= labelled_counts.sum() / counts.sum()
    return CorrelatedLabelModel.fit(
        np.concatenate([patterns, labelled_patterns[:, :-1]]),
        np.concatenate([counts, labelled_counts]),
        np.concatenate([np.full(len(patterns), np.nan), labelled_patterns[:, -1]]),
    )


def _fit_logistic_regression(
    featurizer: VoteFeaturizer, train_df: DataFrame
) -> np.ndarray:
    """Fit logistic regression on soft labels, L2-regularized towards the prior weights."""

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        rows, features, values = featurizer.features(texts)
        order = np.argsort(rows, kind="stable")
        entries = pa.StructArray.from_arrays(
            [features[order], values[order]], ["feature", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[order], range(len(texts) + 1)), entries
        )

    features_col = map_texts(
        "text", to_sparse_rows, "array<struct<feature long, value double>>"
    )
    table = (
        train_df.select("doc_id", "label", features_col.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    labels = table["label"].to_numpy()
    rows = pc.list_parent_indices(table["cells"]).to_numpy()
    features, values = (
        field.to_numpy() for field in pc.list_flatten(table["cells"]).flatten()
    )
    prior_weights = featurizer.expected_weights()

    def compute_gradients(weights: Weights) -> Weights:
        errors = (
            sigmoid(np.bincount(rows, weights["all"][features] * values, len(labels)))
            - labels
        )
        loss_gradient = np.bincount(features, errors[rows] * values, len(prior_weights))
        return {"all": loss_gradient + 0.5 * (weights["all"] - prior_weights)}

    return adam_optimize(
        {"all": prior_weights}, compute_gradients, _TRAINING_STEPS, rate=0.1
    )["all"]
