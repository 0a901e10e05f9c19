"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.session import materialize

MAX_BYTES = 32 << 20
# At this many keys, the false positive rate of a maximum-size filter exceeds 50%.
MAX_USEFUL_KEYS = 4 * MAX_BYTES

# A key's lowest 24 bits select four bits within a word, and the higher bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A filter with no false negatives. Its size is capped at ``MAX_BYTES``, after which false positives increase."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, key: Column, num_keys: int) -> BloomFilter:
        """Build a filter from about ``num_keys`` rows. ``key`` must be a 64-bit hash."""
        nonzero_words = _aggregate_filter_words(rows, key, num_keys).toArrow()
        words = np.zeros(_word_count(num_keys), np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        keys = keys.view(np.uint64)
        indices = np.arange(len(keys))
        words = self.words[(keys >> _WORD_SHIFT).view(np.int64) & (len(self.words) - 1)]
        for shift in _BIT_SHIFTS:
            hits = np.flatnonzero((words >> ((keys >> shift) & 63)) & 1 == 1)
            indices = indices[hits]
            keys = keys[hits]
            words = words[hits]
        return indices


def split_by_id_membership(
    docs_df: DataFrame, ids_df: DataFrame, num_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``doc_id`` is definitely not among the ``num_ids`` in ``ids_df``, and the rest.

    Null is treated as a regular id. Neither side requires a shuffle, so an exact join with an id list too large
    to broadcast only has to shuffle the texts of the possible matches. The filter is broadcast as one row per word.
    """
    if not num_ids:
        return docs_df, docs_df.limit(0)
    if num_ids > MAX_USEFUL_KEYS:
        return docs_df.limit(0), docs_df
    key = F.xxhash64(F.col("doc_id").cast("long"))
    bloom_df = materialize(_aggregate_filter_words(ids_df, key, num_ids))
    is_hit = (bloom_df["word"] == _word_index(key, num_ids)) & (
        bloom_df["bits"].bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    )
    return docs_df.join(F.broadcast(bloom_df), is_hit, "left_anti"), docs_df.join(
        F.broadcast(bloom_df), is_hit, "left_semi"
    )


def _aggregate_filter_words(rows: DataFrame, key: Column, num_keys: int) -> DataFrame:
    return rows.groupBy(_word_index(key, num_keys).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )


def _word_count(num_keys: int) -> int:
    return min(1 << num_keys.bit_length(), MAX_BYTES // 8)


def _word_index(key: Column, num_keys: int) -> Column:
    return F.shiftright(key, _WORD_SHIFT).bitwiseAND(_word_count(num_keys) - 1)


def _bit_mask(key: Column) -> Column:
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    ]
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
