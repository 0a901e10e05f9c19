"""Compact document fingerprints for estimating the Jaccard similarity of shingle sets.

Uses one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017), storing only
the lowest bits of each bin (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import RaggedArray, map_bytes
from assayer.llm.words import splitmix64, mix64, shingle_sets, split_on_whitespace

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits, packed into an array of longs (128 bytes by default)."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "Bins take 1, 2, 4, 8 or 16 bits, and together they must fill whole longs."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text without truncating it, ignoring ASCII case and whitespace differences.

        A text shorter than a shingle counts as one shingle. Null, empty and blank texts get an all-zero fingerprint.
        """
        probes = _probe_orders(self.bins)

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            shingles = shingle_sets(
                split_on_whitespace(texts).hashes(), self.shingle_words
            )
            packed = _pack_bits(
                _densify(_bin_minima(shingles, self.bins), probes), self.bits
            )
            return RaggedArray.of_sizes(
                packed, np.full(len(shingles), self.bins * self.bits // 64)
            ).to_arrow()

        return map_bytes(compute_fingerprints, "array<long>", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, correcting for random bin collisions."""
        low_bit_mask = (
            np.uint64(sum(1 << bit for bit in range(0, 64, self.bits)))
            .astype(np.int64)
            .item()
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = folded = left_word.bitwiseXOR(right_word)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        num_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        collision_prob = 2.0**-self.bits
        return F.greatest(
            (1 - num_mismatches / self.bins - collision_prob) / (1 - collision_prob),
            F.lit(0.0),
        )


def fingerprint_documents(
    docs_df: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row.

    Rows are independent, so null ids and duplicate rows pass through, and an empty table gives an empty result.
    """
    return docs_df.select(
        "doc_id", fingerprinter.fingerprint("text").alias("fingerprint")
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def _bin_minima(shingles: RaggedArray, num_bins: int) -> np.ndarray:
    """Return the minimum hash per bin for each shingle set. The high bits of a hash determine its bin."""
    minima = np.full(len(shingles) * num_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        minima,
        shingles.rows() * num_bins
        + ((shingles.values >> 32) * num_bins >> 32).view(np.int64),
        shingles.values,
    )
    return minima.reshape(-1, num_bins)


def _probe_orders(num_bins: int) -> np.ndarray:
    """Build a random, non-repeating probe sequence per bin. Row *a* holds the bin that each probes on attempt *a*."""
    return np.argsort(
        splitmix64(np.arange(num_bins * num_bins, dtype=np.uint64), 0).reshape(
            num_bins, num_bins
        ),
        axis=0,
    ).astype(np.int32)


def _densify(minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first originally non-empty bin in its probe sequence. Empty sets get zeros."""
    filled = minima != _EMPTY_BIN
    dense = np.where(filled, minima, np.uint64(0))
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probe in probes:
        if not len(rows):
            break
        found = filled[rows, probe[bins]]
        target_rows = rows[found]
        target_bins = bins[found]
        # Rehash with the bin index so that one low-bit collision does not repeat in every bin with the same source.
        dense[target_rows, target_bins] = mix64(
            minima[target_rows, probe[target_bins]] + target_bins.view(np.uint64)
        )
        rows, bins = rows[~found], bins[~found]
    return dense


def _pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    lanes = (values & ((1 << bits) - 1)).reshape(-1, 64 // bits)
    return np.bitwise_or.reduce(
        lanes << np.arange(0, 64, bits, dtype=np.uint64), axis=1
    )
