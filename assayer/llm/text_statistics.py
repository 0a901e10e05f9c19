"""Surface-level text statistics that need no vocabulary and therefore generalize across languages."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from assayer.llm.batches import RaggedArray
from assayer.llm.words import concat_text_bytes, shingle_sets, split_on_whitespace

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line breaks": "\n",
    "stops and commas": ".,",
    "exclamation and question marks": "!?",
    "quotes and brackets": "\"'():;-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_IS_WORD_END = _IS_LETTER | np.isin(np.arange(256), list(b".,0123456789"))

STATISTICS = (
    "other characters",
    *_CHARACTER_CLASSES,
    "short words",
    "long words",
    "words that begin with no letter",
    "words that end in a sign",
    "words that repeat the one before",
    "repeated words",
    "repeated word pairs",
    "repeated runs of four words",
    "logarithm of the mean word length",
    "logarithm of the number of words",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All but the last two are fractions of its bytes or words."""
    data, offsets = concat_text_bytes(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    histograms = [
        np.bincount(text[:-1], minlength=len(_CHARACTER_CLASSES) + 1)
        for text in RaggedArray(class_ids, offsets)
    ]
    char_ratios = (
        np.reshape(histograms, (len(texts), len(_CHARACTER_CLASSES) + 1))
        / np.diff(offsets)[:, None]
    )

    words = split_on_whitespace(texts)
    byte_values = np.frombuffer(data, np.uint8)
    word_hashes = words.hashes()
    word_counts = word_hashes.sizes()
    word_masks = [
        words.lengths <= 3,
        words.lengths >= 16,
        ~_IS_LETTER[byte_values[words.starts]],
        ~_IS_WORD_END[byte_values[words.starts + words.lengths - 1]],
        ~word_hashes.changes(),
    ]
    duplicate_counts = [
        np.maximum(
            word_counts - width + 1 - shingle_sets(word_hashes, width).sizes(), 0
        )
        for width in (1, 2, 4)
    ]
    word_ratios = np.column_stack(
        [*(word_hashes.where(mask).sizes() for mask in word_masks), *duplicate_counts]
    ) / (word_counts[:, None] + 1)
    return np.column_stack(
        [
            char_ratios,
            word_ratios,
            np.log1p(word_hashes.sums(words.lengths) / (word_counts + 1)),
            np.log1p(word_counts),
        ]
    )
