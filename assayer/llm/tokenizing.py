"""Tokenize texts without truncation, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from assayer.llm.batches import RaggedArray, CachedBroadcast, map_texts
from assayer.llm.words import WordSpans, split_on_whitespace

# The cache uses about 100 MB per Python worker.
_CACHE_SLOTS = 1 << 21
_KEY_BYTES = 24
_IDS_PER_SLOT = 12
_WORDS_PER_CALL = 200
_PROBE = "It's  a small\tWorld, isn't it?\n\n12 345 .5 naïve ΟΔΟΣ ́e 字 -- the end "


class TextEncoder:
    """Encodes text to the same ids as ``tokenizers``, with no special tokens added except a trailing ``end_id``.

    Many tokenizers discard whitespace and encode each word independently. If a probe text confirms this
    behaviour, each distinct word is encoded once and repeats are served from a fixed-size cache.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._loaded: Tokenizer | None = None
        self._cache: _WordCache | None = None
        self._end_id = end_id
        tokenizer = self._load()
        per_word_ids = [
            token for word in _PROBE.split() for token in _ids(tokenizer, word)
        ]
        self._by_word = (
            _ids(tokenizer, _PROBE) == per_word_ids
            and tokenizer.token_to_id(" ") is None
        )
        self.vocabulary_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

    def column(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a binary column of token ids packed as ``dtype``. A null text produces only the end token."""
        broadcast_encoder = CachedBroadcast(spark, self)
        return map_texts(
            lambda texts: broadcast_encoder.value.encode(texts), "binary", text
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._loaded is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded, self._cache = self._load(), _WordCache(self.dtype)
            self._loaded.add_special_tokens([" "] if self._by_word else [])
        if not self._by_word:
            encoded = (
                [*_ids(self._loaded, text), self._end_id] for text in texts.to_pylist()
            )
            return pa.array(
                [np.array(ids, self.dtype).tobytes() for ids in encoded], pa.binary()
            )
        words = split_on_whitespace(texts, lower=False)
        ids = self._cache.ids_of(words, self._encode_words)
        offsets = ids.offsets[words.offsets]
        sequences = RaggedArray(
            np.insert(ids.values, offsets[1:], self._end_id),
            offsets + np.arange(len(offsets)),
        )
        return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        """Encode words in batches to reduce tokenizer calls. Space is a special token here and delimits the words."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            _ids(self._loaded, b" ".join([*batch, b""]).decode()) for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        word_ends = np.flatnonzero(ids == self._loaded.token_to_id(" "))
        return RaggedArray.of_sizes(
            np.delete(ids, word_ends).astype(self.dtype),
            np.diff(word_ends, prepend=-1) - 1,
        )


class _WordCache:
    """Fixed-size cache of token ids for short words, keyed by their exact bytes. A collision overwrites the slot."""

    def __init__(self, dtype: np.dtype) -> None:
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_CACHE_SLOTS, _IDS_PER_SLOT), dtype)
        self._counts = np.zeros(_CACHE_SLOTS, np.uint8)

    def ids_of(
        self, words: WordSpans, encode: Callable[[list[bytes]], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of each word, calling ``encode`` on the distinct cache misses."""
        keys = words.padded(_KEY_BYTES)
        slots = (words.hashes().values % _CACHE_SLOTS).view(np.int64)
        key_diffs = np.bitwise_or.reduce(
            (self._keys.take(slots, axis=0) ^ keys).T.copy()
        )
        misses = np.flatnonzero(
            (key_diffs != 0) | (words.lengths > _KEY_BYTES) | (self._counts[slots] == 0)
        )

        index: dict[bytes, int] = {}
        spans = zip(words.starts[misses].tolist(), words.lengths[misses].tolist())
        inverse = np.array(
            [
                index.setdefault(words.data[pos : pos + size], len(index))
                for pos, size in spans
            ],
            int,
        )
        encoded = encode(list(index))

        counts = self._counts[slots].astype(np.int64)
        counts[misses] = encoded.sizes()[inverse]
        ids = RaggedArray.of_sizes(
            self._ids.take(_expand_ranges(slots * _IDS_PER_SLOT, counts), mode="clip"),
            counts,
        )
        miss_ids = encoded.values[
            _expand_ranges(encoded.offsets[inverse], counts[misses])
        ]
        ids.values[_expand_ranges(ids.offsets[misses], counts[misses])] = miss_ids

        cacheable = misses[
            (words.lengths[misses] <= _KEY_BYTES) & (counts[misses] <= _IDS_PER_SLOT)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        ids_to_cache = ids.values[
            _expand_ranges(ids.offsets[to_cache], counts[to_cache])
        ]
        self._ids.put(
            _expand_ranges(target_slots * _IDS_PER_SLOT, counts[to_cache]), ids_to_cache
        )
        return ids


def load_default_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the 49k word-level BPE encoder with end token id 1. The directory defaults to ``$TOKENIZER_DIR``."""
    return TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
    )


def unpack_ids(packed: pa.Array, dtype: np.dtype) -> RaggedArray:
    """Unpack a batch of :meth:`TextEncoder.column` values into token ids."""
    rows = packed.to_pylist()
    return RaggedArray.of_sizes(
        np.frombuffer(b"".join(rows), dtype),
        np.array([len(row) // dtype.itemsize for row in rows]),
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    positions = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    positions += np.arange(len(positions))
    return positions


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
