"""Toxicity labeling functions: predefined lexicons and patterns, plus lexicons induced from a small labelled set."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayer.llm.terms import (
    FORMS,
    TermSample,
    extract_terms,
    get_form_indices,
    lookup_term_indices,
    chernoff_score,
)

# Abusive vocabulary by theme and language.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin dimwit halfwit dumbass loser losers jerk jackass",
    "belittling": "stupid dumb idiotic brainless pathetic worthless useless incompetent",
    "contempt": "scum scumbag filth vermin subhuman degenerate disgusting vile repulsive",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch cunt dickhead prick wanker",
    "sexual slurs": "slut whore skank pervert",
    "violence": "kill murder strangle stab lynch exterminate",
    "german": "arschloch dummkopf vollidiot trottel abschaum wichser hurensohn schlampe scheiße",
    "french": "connard connasse salaud salope abruti crétin imbécile ordure enculé merde",
    "spanish": "idiota imbécil estúpido estúpida gilipollas pendejo cabrón escoria puta mierda",
}

# RE2 patterns for phrases and typography associated with abuse.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are) (?:such |so |an? |just )*(?:ugly|stupid|fool|joke|disgrace|waste)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|hope you die|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "hatred": r"(?i)\b(?:i hate you|people like you should|go back to where you)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t)",
    "shouting": r"\b(?:[A-Z]{3,} ){3}[A-Z]{3,}!",
}

_NUM_INDUCED_LEXICONS = 6
_MIN_DOCUMENTS = 3
_MIN_PRECISION = 0.8
# Larger samples contain more terms that look toxic by chance, so the significance threshold grows with sample size.
_ODDS_PER_DOCUMENT = 3


@dataclass(frozen=True)
class LabelingFunctions:
    """Labeling functions (LFs) that each vote toxic on a lexicon or pattern match, and abstain otherwise."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask per text, with bit *i* set if labeling function *i* matched."""
        vocabulary = np.unique(
            np.concatenate([np.empty(0, np.uint64), *self.lexicons.values()])
        )
        term_masks = np.zeros(len(vocabulary), np.int64)
        for lf_index, terms in enumerate(self.lexicons.values()):
            term_masks[np.searchsorted(vocabulary, terms)] |= 1 << lf_index
        vote_masks = np.zeros(len(texts), np.int64)
        term_indices = lookup_term_indices(texts, vocabulary)
        np.bitwise_or.at(
            vote_masks, term_indices.rows(), term_masks[term_indices.values]
        )
        for lf_index, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            vote_masks[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= (1 << lf_index)
        return vote_masks


def lexicon_terms(words: str) -> np.ndarray:
    """Extract the whole-word terms from a space-separated word list."""
    terms = extract_terms(pa.array([words]))
    return terms[get_form_indices(terms) == FORMS.index("words")]


def induce_lexicons(sample: TermSample) -> dict[str, np.ndarray]:
    """Learn disjoint lexicons for abuse the predefined ones miss. Each covers the toxic documents independently."""
    lexicons = {}
    available = np.ones(len(sample.terms), bool)
    while len(lexicons) < _NUM_INDUCED_LEXICONS and (
        selected := _greedy_set_cover(sample, available)
    ):
        lexicons[f"induced {len(lexicons) + 1}"] = sample.terms[selected]
        available[selected] = False
    return lexicons


def _greedy_set_cover(sample: TermSample, available: np.ndarray) -> list[int]:
    """Repeatedly select the term that best covers the remaining toxic documents.

    A term must be significant either across all documents or across the uncovered ones, where rare forms of
    abuse become detectable once the common forms are covered.
    """
    postings, selected = sample.documents, []
    uncovered = np.ones(len(sample.targets), bool)
    significant_overall = _score_terms(sample, uncovered)[1]
    while sample.targets[uncovered].any():
        gains, significant_uncovered = _score_terms(sample, uncovered)
        gains *= available & (significant_overall | significant_uncovered)
        if not gains.any():
            break
        best = int(gains.argmax())
        selected.append(best)
        uncovered[
            postings.values[postings.offsets[best] : postings.offsets[best + 1]]
        ] = False
    return selected


def _score_terms(sample: TermSample, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's gain (toxic minus clean documents, floored at 0) and whether it is precise and significant."""
    postings = sample.documents
    support = postings.sums(mask[postings.values])
    toxic = postings.sums((sample.targets * mask)[postings.values])
    base_rate = (sample.targets[mask].sum() + 0.5) / (mask.sum() + 1)
    significant = (toxic >= _MIN_DOCUMENTS) & (
        chernoff_score(support, toxic, base_rate)
        >= np.log1p(_ODDS_PER_DOCUMENT * len(mask))
    )
    return np.maximum(2 * toxic - support, 0), significant & (
        toxic >= _MIN_PRECISION * support
    )
