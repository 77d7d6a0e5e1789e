"""Generative label models for weak supervision, fitted by expectation-maximisation (EM).

Both models combine noisy voters (labelling functions) and need only the distinct vote patterns and
their counts. Spark aggregates these over all documents, and the number of patterns is bounded by
the number of voters rather than the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from loadlens.llm.descent import sigmoid

MAX_PATTERNS = 3**13
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7
# Prune weak dependencies, or the model could explain voter agreement without the latent class.
_MIN_CORRELATION = 0.3


def count_vote_patterns(
    df: DataFrame, votes: Column, n_voters: int, n_choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of the ``votes`` array, one per row, and their counts."""
    if n_choices**n_voters > MAX_PATTERNS:
        raise ValueError(
            f"{n_voters} voters could give more than {MAX_PATTERNS} patterns"
        )
    pattern_counts = sorted(df.groupBy(votes.alias("votes")).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts], np.int8).reshape(
        -1, n_voters
    )
    return patterns, np.array([count for _, count in pattern_counts], float)


@dataclass(frozen=True)
class IndependentLabelModel:
    """Label model for conditionally independent voters that vote 1, -1 or 0 (abstain).

    ``accuracy[c, j]`` is the accuracy of voter ``j`` when it votes on class ``c`` (0 or 1), and
    ``prior`` is the probability of class 1 (Dawid and Skene, 1979). Abstentions carry no evidence.
    """

    prior: float
    accuracy: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> IndependentLabelModel:
        """Fit the model without labels, assuming class 1 is at least as common as class 0.

        Accuracies are smoothed with pseudo-counts of four correct votes out of five, which only
        matters for a tiny corpus.
        """
        is_correct = np.stack([patterns < 0, patterns > 0])
        posterior = 0.5 ** (patterns < 0).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            soft_counts = np.stack([1 - posterior, posterior]) * counts
            accuracy = (np.einsum("cp,cpj->cj", soft_counts, is_correct) + 4) / (
                soft_counts @ (patterns != 0) + 5
            )
            model = cls(
                max(0.5, (soft_counts[1].sum() + 1) / (counts.sum() + 2)), accuracy
            )
            previous = posterior
            posterior = model.posterior(patterns)
            if np.allclose(previous, posterior, rtol=0, atol=_CONVERGENCE_TOLERANCE):
                break
        return model

    @property
    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The prior log odds of class 1, and each voter's log-likelihood ratios for 1 and -1.

        Ratios are clipped to zero for worse-than-chance voters, so a vote never counts towards the
        opposite class.
        """
        specificity, sensitivity = self.accuracy
        positive_llr = np.maximum(np.log(sensitivity / (1 - specificity)), 0)
        negative_llr = np.minimum(np.log((1 - sensitivity) / specificity), 0)
        return float(np.log(self.prior / (1 - self.prior))), positive_llr, negative_llr

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each vote pattern."""
        prior_log_odds, positive_llr, negative_llr = self.evidence
        return sigmoid(
            prior_log_odds
            + (patterns > 0) @ positive_llr
            + (patterns < 0) @ negative_llr
        )


@dataclass(frozen=True)
class CorrelatedLabelModel:
    """Label model for binary voters, each conditioned on the class and at most one other voter.

    The dependencies are the strongly correlated edges of the maximum spanning tree over conditional
    mutual information (Chow and Liu, 1968), so correlated voters are not double-counted.
    ``firing[c, j, s]`` is the probability that voter ``j`` fires (outputs 1) on class ``c`` when
    voter ``parents[j]`` is in state ``s``; a voter that is its own parent ignores ``s``.
    ``accuracy[j]`` is the precision of voter ``j``, and ``correlation[j, k]`` is the within-class
    correlation of two voters.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> CorrelatedLabelModel:
        """Fit the model. ``labels`` holds the known class of each pattern, or NaN if unlabelled."""
        posterior = 1 - 0.98 * 0.3 ** patterns.sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), posterior, labels)
            model = cls._most_likely(
                patterns, np.stack([1 - soft_labels, soft_labels]) * counts
            )
            previous = posterior
            posterior = model.posterior(patterns)
            if np.allclose(previous, posterior, rtol=0, atol=_CONVERGENCE_TOLERANCE):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each vote pattern."""
        firing = self.firing[:, np.arange(len(self.parents)), patterns[:, self.parents]]
        loglik_negative, loglik_positive = np.log(
            np.where(patterns, firing, 1 - firing)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + loglik_positive - loglik_negative
        )

    @classmethod
    def _most_likely(
        cls, patterns: np.ndarray, soft_counts: np.ndarray
    ) -> CorrelatedLabelModel:
        voters = np.arange(patterns.shape[1])
        one_hot = np.stack([1 - patterns, patterns], axis=2).astype(float)
        # Smooth each estimate with one pseudo-observation, in which voters fire with probability
        # 0.2 on class 1 and almost never on class 0.
        pseudo_counts = np.array([[0.999, 0.001], [0.8, 0.2]])
        joint = np.einsum(
            "cp,pjs,pkt->cjkst", soft_counts, one_hot, one_hot, optimize=True
        )
        joint += np.einsum("cs,ct->cst", pseudo_counts, pseudo_counts)[:, None, None]
        class_totals = soft_counts.sum(axis=1) + 1
        marginal = joint[:, voters, voters].sum(axis=3)

        expected = np.einsum("cjs,ckt,c->cjkst", marginal, marginal, 1 / class_totals)
        scale = np.sqrt((marginal.prod(axis=2) / class_totals[:, None]).sum(axis=0))
        correlation = (joint - expected)[..., 1, 1].sum(axis=0) / np.outer(scale, scale)
        tree = _maximum_spanning_tree(
            (joint * np.log(joint / expected)).sum(axis=(0, 3, 4))
        )
        parents = np.where(
            abs(correlation[voters, tree]) >= _MIN_CORRELATION, tree, voters
        )

        parent_joint = joint[:, voters, parents]
        is_root = parents == voters
        firing = (parent_joint[:, :, 1] + pseudo_counts[:, 1, None, None]) / (
            parent_joint.sum(axis=2) + 1
        )
        firing[:, is_root] = (marginal[:, is_root, 1] / class_totals[:, None])[
            ..., None
        ]
        return cls(
            prior=class_totals[1] / class_totals.sum(),
            parents=parents,
            firing=firing,
            accuracy=marginal[1, :, 1] / marginal[:, :, 1].sum(axis=0),
            correlation=correlation,
        )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), int)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
