"""Keyed permutations of the non-negative integers below an arbitrary bound."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

_ROUNDS = 10

Item = TypeVar("Item")


@dataclass(frozen=True)
class Permuter:
    """Maps each value to the one ``step`` positions ahead in a secret ordering, which avoids fixed points.

    The ordering comes from a Feistel network over a square domain, restricted by cycle walking (Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002). A ``tweak`` gives each kind of value its own ordering, and
    ``step=-1`` is the inverse of ``step=1``.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, bound: int, tweak: str) -> int:
        """Map ``value`` through the keyed permutation of ``range(bound)``."""
        seed = hashlib.sha256(self.key).digest() + f"{tweak}:{bound:x}:".encode()
        position = _cycle_walk(value, bound, seed, forward=True)
        return _cycle_walk((position + self.step) % bound, bound, seed, forward=False)

    def items(
        self, items: Sequence[Item], alphabets: Sequence[Sequence[Item]], tweak: str
    ) -> list[Item]:
        """Encode ``items`` as a mixed-radix number with one alphabet per position, permute it, and decode it."""
        value = 0
        for item, alphabet in zip(items, alphabets):
            value = value * len(alphabet) + alphabet.index(item)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _cycle_walk(value: int, bound: int, seed: bytes, forward: bool) -> int:
    modulus = math.isqrt(bound - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        digest = hashlib.shake_256(seed + f"{round_index}:{half:x}".encode()).digest(
            modulus.bit_length() // 8 + 16
        )
        return int.from_bytes(digest, "big")

    while True:
        left, right = divmod(value, modulus)
        if forward:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        else:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        value = left * modulus + right
        if value < bound:
            return value
