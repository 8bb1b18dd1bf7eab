"""Noisy labelling functions (voters) that flag toxic text using lexicons of `terms` or regexes.

A voter's ``trust`` is the strength of its prior, expressed as a pseudo-count of texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.terms import find_term_matches
from reelmine.llm.texts import Words


@dataclass(frozen=True)
class LexiconVoter:
    """Votes toxic if matching words reach both a count of ``min_hits`` and a fraction of ``min_share``."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0
    trust: float = 1.0


@dataclass(frozen=True)
class RegexVoter:
    """Votes toxic if the RE2 pattern matches anywhere in the text."""

    name: str
    regex: str
    trust: float = 1.0


Voter = LexiconVoter | RegexVoter

# Common English insults. Ambiguous terms also have benign meanings, so one match never triggers a vote.
_STUPIDITY_TERMS = "idiot* moron* stupid imbeci* cretin* dumbass dimwit".split()
_CONTEMPT_TERMS = "loser losers pathetic despicable scum scumbag subhuman".split()
_AMBIGUOUS_TERMS = "clown disgusting dumb filth jerk trash vermin worthless".split()

# Default voters: the insults above, other abusive terms in English, German, French and Spanish,
# and common patterns in hostile messages.
COMMON_VOTERS: tuple[Voter, ...] = (
    LexiconVoter("stupidity", _STUPIDITY_TERMS),
    LexiconVoter("contempt", _CONTEMPT_TERMS),
    LexiconVoter(
        "piling_on",
        [*_STUPIDITY_TERMS, *_CONTEMPT_TERMS, *_AMBIGUOUS_TERMS],
        min_hits=2,
    ),
    LexiconVoter(
        "profanity",
        "fuck* shit shitty bullshit asshol* bitch* bastar* dickhead".split(),
    ),
    LexiconVoter(
        "german",
        "arschloch dummkopf vollidiot abschaum mistkerl wichser trottel".split(),
    ),
    LexiconVoter(
        "french", "connard connasse abruti crétin imbécile salaud salope".split()
    ),
    LexiconVoter(
        "spanish", "estúpido estúpida imbécil gilipollas cabrón pendejo".split()
    ),
    RegexVoter(
        "name_calling", r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a piece of)\b"
    ),
    RegexVoter(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    ),
    RegexVoter(
        "threat", r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|hope you die)\b"
    ),
    RegexVoter(
        "masked_swearing", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)"
    ),
    RegexVoter("shouting", r"(?:[A-Z]{3,} ){2}[A-Z]{3,}!"),
)


def compute_vote_matrix(
    voters: Sequence[Voter], texts: pa.Array, words: Words
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per voter."""
    terms = sorted(
        {
            term
            for voter in voters
            if isinstance(voter, LexiconVoter)
            for term in voter.terms
        }
    )
    positions, term_idx = find_term_matches(words, terms)
    votes = np.zeros((len(texts), len(voters)), bool)
    for column, voter in enumerate(voters):
        if isinstance(voter, RegexVoter):
            votes[:, column] = pc.match_substring_regex(texts, voter.regex).to_numpy(
                False
            )
        else:
            hit_positions = np.unique(positions[np.isin(terms, voter.terms)[term_idx]])
            required_hits = np.maximum(
                voter.min_hits, voter.min_share * np.diff(words.offsets)
            )
            votes[:, column] = (
                np.diff(np.searchsorted(hit_positions, words.offsets)) >= required_hits
            )
    return votes


def pack_votes(votes: np.ndarray) -> np.ndarray:
    """Pack each text's votes into an integer bitmask."""
    return votes @ (1 << np.arange(votes.shape[1]))


def unpack_votes(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(n_voters) & 1 == 1
