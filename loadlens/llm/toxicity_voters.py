"""Lexicon and regex labelling functions (LFs) for toxicity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from loadlens.llm.terms import TermMatches

# Abusive English words by category. A trailing * matches any suffix.
INSULTS = (
    "cretin* dumbass* halfwit* idiot* imbecil* jerk loser losers moron* nitwit* stupid*"
)
CONTEMPT = "clown clowns disgust* filth* garbage pathetic scum* trash useless vermin vile worthless"
PROFANITY = (
    "arse asshole* bastard* bitch* bullshit crap damn dickhead fuck* piss shit* wanker*"
)

HIGH_PRECISION_THRESHOLD = 0.9
# Prior log-odds added by a vote: HINT is a weak signal, while PROOF is sufficient on its own.
HINT, PROOF = 0.7, 7.0


@dataclass(frozen=True)
class LabellingFunction:
    """Votes toxic when a text has enough hits, and otherwise abstains.

    A hit is a word that matches one of ``terms``, or a match of the RE2 ``pattern`` in the
    lower-cased text. A vote requires at least ``min_hits`` hits and at least ``min_share`` hits per
    word. ``evidence`` is the vote's prior weight, which applies when the corpus has too few such
    votes to learn one.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0
    evidence: float = HINT

    def hits(self, matches: TermMatches) -> np.ndarray:
        """Count the hits in each text."""
        if self.pattern is None:
            return matches.hits(self.terms)
        return pc.count_substring_regex(matches.lowered, self.pattern).to_numpy()

    def fires(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that meet both hit thresholds."""
        return (hits >= self.min_hits) & (hits >= self.min_share * n_words)


DEFAULT_LABELLING_FUNCTIONS = (
    LabellingFunction("insults", INSULTS.split()),
    LabellingFunction("contempt", CONTEMPT.split()),
    LabellingFunction("profanity", PROFANITY.split()),
    LabellingFunction(
        "personal_attack",
        pattern=r"\byou(?:'re| are)? (?:(?:an?|so|such|just) )*(?:dumb|fool|idiot|stupid|ugly)",
    ),
    LabellingFunction(
        "hostile_order",
        pattern=r"\b(?:drop dead|get lost|go to hell|kill yourself|shut up)\b",
    ),
    LabellingFunction(
        "threat",
        pattern=r"\b(?:i|we)(?:'ll| will) (?:beat|destroy|hurt|kill) you\b",
        evidence=PROOF,
    ),
    LabellingFunction(
        "masked_word",
        pattern=r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|id[1!][o0]t)",
    ),
)


def build_mined_labelling_functions(
    precision_by_term: Mapping[str, float], base_lfs: Sequence[LabellingFunction]
) -> list[LabellingFunction]:
    """Build LFs from terms mined from labelled texts, to cover languages that ``base_lfs`` miss.

    The last two use the union of all lexicons. They intentionally overlap with the others, so the
    label model can learn how much evidence a second hit or a high hit density adds to a single hit.
    """
    precise_terms = [
        term
        for term, precision in precision_by_term.items()
        if precision >= HIGH_PRECISION_THRESHOLD
    ]
    all_terms = sorted(
        {*precision_by_term, *(term for lf in base_lfs for term in lf.terms)}
    )
    return [
        LabellingFunction(
            "sure_words", [term for term in precise_terms if not term.endswith("*")]
        ),
        LabellingFunction(
            "sure_stems", [term for term in precise_terms if term.endswith("*")]
        ),
        LabellingFunction(
            "likely_terms", sorted(precision_by_term.keys() - set(precise_terms))
        ),
        LabellingFunction("several_terms", all_terms, min_hits=2),
        LabellingFunction("dense_terms", all_terms, min_share=0.01),
    ]
