"""Vectorized SuperMinHash signatures (Ertl, 2017) and their LSH band keys."""

from __future__ import annotations

import numpy as np

from assayer.llm.batches import RaggedArray
from assayer.llm.words import splitmix64, mix64

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. A slot's collision probability equals the Jaccard similarity.

    Each element generates its own permutation of the slots and hashes to *j* plus a random fraction in its
    *j*-th slot; each slot keeps the minimum. Because an element's ranks form a permutation, it rarely supplies
    the minimum of several slots, which gives lower variance than MinHash. Elements are processed one rank at a
    time, and a set stops early once all its slots are filled, since higher ranks cannot lower any minimum.
    """
    signatures = np.full((len(sets), size), _UNSET, np.uint64)
    elements, rows = sets.values, sets.rows()
    slots = _update_minima(
        signatures, rows, elements, 0, _choose_swap_indices(elements, 0, size)
    )

    # Permutation state is only needed for elements of sets that still have empty slots after the first rank.
    incomplete = (signatures == _UNSET).any(axis=1) & (sets.sizes() > 0)
    active = incomplete[rows]
    elements = elements[active]
    rows = rows[active]
    slots = slots[active]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    permutations[offsets + slots] = 0
    for rank in range(1, size):
        if not len(elements):
            break
        # One Fisher-Yates step. The entry at this rank is never read again, so it is not written.
        swap_indices = offsets + _choose_swap_indices(elements, rank, size)
        _update_minima(signatures, rows, elements, rank, permutations[swap_indices])
        permutations[swap_indices] = permutations[offsets + rank]
        incomplete[incomplete] = (signatures[incomplete] == _UNSET).any(axis=1)
        active = incomplete[rows]
        elements = elements[active]
        rows = rows[active]
        offsets = offsets[active]
    return signatures


def compute_band_keys(
    sets: RaggedArray, num_bands: int, rows_per_band: int
) -> RaggedArray:
    """Hash each signature band to an LSH key. Empty sets have no keys, so they never match another set."""
    non_empty = sets.sizes() > 0
    band_values = compute_signatures(sets, num_bands * rows_per_band)[
        non_empty
    ].reshape(-1, num_bands, rows_per_band)
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64), 0)
    for row in range(rows_per_band):
        keys = mix64(keys + band_values[:, :, row])
    return RaggedArray.of_sizes(keys.ravel(), non_empty * num_bands)


def _choose_swap_indices(elements: np.ndarray, rank: int, size: int) -> np.ndarray:
    """Return a pseudorandom index in ``[rank, size)`` for each element."""
    return rank + ((splitmix64(elements, 2 * rank) >> 32) * (size - rank) >> 32).view(
        np.int64
    )


def _update_minima(
    signatures: np.ndarray,
    rows: np.ndarray,
    elements: np.ndarray,
    rank: int,
    slots: np.ndarray,
) -> np.ndarray:
    hashes = (
        splitmix64(elements, 2 * rank + 1) >> (64 - _FRACTION_BITS)
        | rank << _FRACTION_BITS
    )
    np.minimum.at(signatures.ravel(), rows * signatures.shape[1] + slots, hashes)
    return slots
