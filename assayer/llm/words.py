"""Vectorized word splitting and shingling of text batches, using 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from assayer.llm.batches import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def splitmix64(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return the value at zero-based ``index`` in each seed's SplitMix64 sequence."""
    return mix64(seeds + np.uint64((index + 1) * GOLDEN_GAMMA % 2**64))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in concatenated texts. ``offsets[i]`` is the index of the first word of text *i*."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word as a little-endian integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def padded(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes of each word as a uint64 row, padded with 0xFF (never valid in UTF-8)."""
        rows = np.full((len(self.starts), size // 8), _LOW_BYTE_MASKS[8])
        for offset in range(0, size, 8):
            active = np.flatnonzero(self.lengths > offset) if offset else slice(None)
            num_bytes = np.minimum(self.lengths[active] - offset, 8)
            rows[active, offset // 8] = (
                self._read(self.starts[active] + offset, num_bytes)
                | ~_LOW_BYTE_MASKS[num_bytes]
            )
        return rows

    def hashes(self) -> RaggedArray:
        hashes = mix64(self.heads(8) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        active = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ self._read(self.starts[active] + offset, np.minimum(remaining, 8))
            )
            active = active[remaining > 8]
        for word_index, start in zip(active, self.starts[active]):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[word_index]]
            )
        return RaggedArray(hashes, self.offsets)

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[positions] & _LOW_BYTE_MASKS[sizes]


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a buffer of newline-terminated UTF-8 texts with trailing padding, and the offset of each text."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*parts, b" " * 8]), np.cumsum(
        [0, *(len(part) + 1 for part in parts)]
    )


def split_on_whitespace(texts: pa.Array, lower: bool = True) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing ASCII letters by default."""
    data, offsets = concat_text_bytes(texts)
    return _find_word_spans(
        data.lower() if lower else data,
        offsets,
        np.frombuffer(data.translate(_NOT_SPACE), bool),
    )


def split_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into alphanumeric words, dropping punctuation except for a period or comma between digits."""
    data, offsets = concat_text_bytes(texts)
    buf = np.frombuffer(data, np.uint8)
    in_word = np.frombuffer(bytearray(data).translate(_ALPHANUMERIC), bool)
    # In UTF-8, Latin-1 symbols begin with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    symbols = np.flatnonzero(buf == 0xC2)
    punctuation = np.flatnonzero((buf | 1) == 0xE3)
    punctuation = punctuation[buf[punctuation + 1] == 0x80]
    in_word[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    after_digit = np.flatnonzero(buf - ord("0") < 10) + 1
    in_word[
        after_digit[
            np.isin(buf[after_digit], list(b".,"))
            & (buf[after_digit + 1] - ord("0") < 10)
        ]
    ] = True
    return _find_word_spans(data, offsets, in_word)


def split_alphanumeric_lower(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them with :func:`split_alphanumeric`."""
    return split_alphanumeric(pc.utf8_lower(texts))


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of ``words`` as split by :func:`split_alphanumeric_lower`."""
    return np.unique(
        split_alphanumeric_lower(pa.array([" ".join(words)])).hashes().values
    )


def lookup_hashes(
    keys: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in ``sorted_hashes`` and return the indices of the matches in each array."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[sorted_hashes.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[keys.astype(np.uint16)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, keys[candidates]), len(sorted_hashes) - 1
    )
    found = sorted_hashes[positions] == keys[candidates]
    return candidates[found], positions[found]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position. The caller must handle row boundaries."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each row's distinct ``width``-word shingles. Shorter rows produce one shingle, and empty rows none."""
    shingles = window_hashes(words.values, width)
    sizes = words.sizes()
    is_valid = np.ones(len(shingles), bool)
    for tail in range(1, width):
        is_valid[words.offsets[1:][sizes >= tail] - tail] = False
    for size in np.unique(sizes[(sizes > 0) & (sizes < width)]).tolist():
        row_starts = words.offsets[:-1][sizes == size]
        shingles[row_starts] = window_hashes(
            words.values[row_starts[:, None] + np.arange(size)].ravel(), size
        )[::size]
        is_valid[row_starts] = True
    return RaggedArray(shingles, words.offsets).where(is_valid).distinct()


def _find_word_spans(
    data: bytes, text_offsets: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )
