"""Sliding token windows over literal text and over templates with typed placeholders for numbers, names and units."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayer.llm.batches import RaggedArray
from assayer.llm.words import (
    splitmix64,
    lookup_hashes,
    split_alphanumeric_lower,
    hash_words,
    split_alphanumeric,
    window_hashes,
)

WINDOW_SCHEMA = "templated boolean, window long, position int, first_word int, end_word int, repeats array<int>"

_WORD, _NUMBER, _NAME, _UNIT = range(4)

# English number words, units of measure, and common sentence starters that should not be treated as names.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
_OTHER_UNITS = "inch inches foot feet percent yen mm cm m km ft mi mg g kg oz lb lbs ml l sec min h hr mph kph".split()
_SENTENCE_STARTERS = """
    a an the this that these those each every all some no if when while after before then so but and or as at by for
    from in of on to with there it he she they we you i his her their how what which who why where is are was were
    do does did can will find given suppose let calculate compute
""".split()

# Full-width punctuation separates clauses in scripts written without spaces.
_FULLWIDTH_PUNCTUATION = (
    r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)

_NUMBER_HASHES = hash_words(_NUMBER_WORDS)
_UNIT_HASHES = hash_words(
    [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_OTHER_UNITS]
)
_SENTENCE_STARTER_HASHES = hash_words(_SENTENCE_STARTERS)


@dataclass(frozen=True)
class TokenView:
    """A literal or templated tokenization of a batch of texts, with each token's kind, value and first word index."""

    templated: bool
    tokens: RaggedArray
    kinds: np.ndarray
    values: np.ndarray
    words: RaggedArray

    def hashes(self, width: int) -> np.ndarray:
        """Hash the window starting at each token. Templated hashes are inverted to differ from literal ones."""
        hashes = window_hashes(self.tokens.values, width)
        return ~hashes if self.templated else hashes

    def fixed_words(self, width: int) -> np.ndarray:
        """Count the non-placeholder tokens in the window starting at each token."""
        cumulative_counts = np.cumsum(
            np.concatenate([[0], self.kinds == _WORD, np.zeros(width - 1, int)])
        )
        return cumulative_counts[width:] - cumulative_counts[:-width]

    def windows(
        self, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, dict]:
        """Return the row indices and ``WINDOW_SCHEMA`` columns of the windows at ``starts`` that fit in their text."""
        rows = np.searchsorted(self.tokens.offsets, starts, "right") - 1
        in_bounds = starts + width <= self.tokens.offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        repeat_distances = self._repeats(rows)[starts[:, None] + np.arange(width)]
        return rows, {
            "templated": np.full(len(rows), self.templated),
            "window": hashes[starts].view(np.int64),
            "position": (starts - self.tokens.offsets[rows]).astype(np.int32),
            "first_word": (self.words.values[starts] - self.words.offsets[rows]).astype(
                np.int32
            ),
            "end_word": (
                self.words.values[starts + width] - self.words.offsets[rows]
            ).astype(np.int32),
            "repeats": RaggedArray.of_sizes(
                repeat_distances.ravel(), np.full(len(rows), width)
            ).to_arrow(),
        }

    def _repeats(self, selected_rows: np.ndarray) -> np.ndarray:
        """Return the distance in tokens from each name or unit to its previous occurrence in the same text.

        First occurrences get 0, and all other token kinds get -1. Two passages have equal distances if and only
        if a one-to-one renaming maps one to the other (Baker, "Parameterized Pattern Matching", 1996). Numbers
        are excluded because they often repeat by chance.
        """
        positions = np.flatnonzero(self.kinds >= _NAME)
        rows = np.searchsorted(self.tokens.offsets, positions, "right") - 1
        selected = np.flatnonzero(np.isin(rows, selected_rows))
        sort_order = selected[
            np.argsort(self.values[positions[selected]], kind="stable")
        ]
        positions = positions[sort_order]
        rows = rows[sort_order]
        distances = np.where(self.kinds >= _NAME, np.int32(0), np.int32(-1))
        distances[positions[1:]] = np.diff(positions) * (
            (np.diff(self.values[positions]) == 0) & (np.diff(rows) == 0)
        )
        return distances


def build_token_views(texts: pa.Array) -> tuple[TokenView, TokenView]:
    """Build the literal view (lowercased, without punctuation) and the templated view of the texts.

    Numbers start with a digit or are spelled out; names start with an uppercase letter. Adjacent placeholders
    of the same kind, such as a first and last name, are merged into one.
    """
    texts = pc.replace_substring_regex(texts, _FULLWIDTH_PUNCTUATION, " ")
    lowercased = split_alphanumeric_lower(texts)
    words = lowercased.hashes()
    num_words = len(words.values)
    capitalized = (lowercased.heads(2) != split_alphanumeric(texts).heads(2)).nonzero()[
        0
    ]
    kinds = np.zeros(num_words, np.int8)
    kinds[
        np.delete(
            capitalized,
            lookup_hashes(words.values[capitalized], _SENTENCE_STARTER_HASHES)[0],
        )
    ] = _NAME
    kinds[lookup_hashes(words.values, _UNIT_HASHES)[0]] = _UNIT
    kinds[lookup_hashes(words.values, _NUMBER_HASHES)[0]] = _NUMBER
    kinds[
        np.frombuffer(lowercased.data, np.uint8)[lowercased.starts] - ord("0") < 10
    ] = _NUMBER

    token_starts = np.flatnonzero(
        (kinds == _WORD) | RaggedArray(kinds, words.offsets).changes()
    )
    values = np.add.reduceat(words.values, token_starts)
    kinds = kinds[token_starts]
    placeholders = splitmix64(np.arange(4, dtype=np.uint64), 0)
    tokens = RaggedArray(
        np.where(kinds == _WORD, values, placeholders[kinds]),
        np.searchsorted(token_starts, words.offsets),
    )
    return (
        TokenView(
            False,
            words,
            np.zeros(num_words, np.int8),
            words.values,
            RaggedArray(np.arange(num_words + 1), words.offsets),
        ),
        TokenView(
            True,
            tokens,
            kinds,
            values,
            RaggedArray(np.append(token_starts, num_words), words.offsets),
        ),
    )
