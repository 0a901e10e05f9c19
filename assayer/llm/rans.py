"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved coders (Giesen, 2014).

A block's tokens are distributed round-robin across coders, called *lanes*, which share one stream of 32-bit words
and advance in lockstep, so each step is vectorized. The block layout is little-endian:

    header       "RANS", token count (8 bytes), lanes, steps per segment, frequency table CRC-32 (4 bytes each)
    checkpoints  per segment: offset of its first word (8 bytes), CRC-32 of its ids (4), lane states (8 each)
    words        4 bytes each

Each checkpoint stores the full decoder state, so segments can be decoded and verified independently.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

MAX_LANES = 2048
SEGMENT_STEPS = 512

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, modified, or encoded with a different frequency table."""


class FrequencyTable:
    """Token id frequencies, which sum to a power of two and are zero only for unused ids."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = checksum(frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Reserve one slot per used id and allocate the rest proportionally with the largest remainder method."""
        counts = counts if counts.any() else np.ones_like(counts)
        num_slots = 16 << len(counts).bit_length()
        quotas = counts / counts.sum() * (num_slots - np.count_nonzero(counts))
        frequencies = quotas.astype(np.int64) + (counts > 0)
        frequencies[
            np.argsort(-(quotas % 1), kind="stable")[: num_slots - frequencies.sum()]
        ] += 1
        return cls(frequencies)

    @cached_property
    def token_of_slot(self) -> np.ndarray:
        tokens = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(tokens, self.frequencies.view(np.int64))


def checksum(values: np.ndarray) -> int:
    """Return the CRC-32 of the values serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))


def encode(
    ids: np.ndarray,
    table: FrequencyTable,
    max_lanes: int = MAX_LANES,
    steps: int = SEGMENT_STEPS,
) -> bytes:
    """Encode token ids as a block. Tokens are encoded in reverse order so that decoding runs forwards."""
    num_lanes = min(max_lanes, len(ids) // steps + 1)
    segment_size = num_lanes * steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
    words, words_written = [], 0
    for offset in reversed(range(0, len(ids), num_lanes)):
        tokens = ids[offset : offset + num_lanes].astype(np.intp)
        state = states[: len(tokens)]
        frequency = table.frequencies[tokens]
        if not frequency.all():
            raise ValueError("The frequency table lacks an id of this block.")
        renorm_lanes = np.flatnonzero(state >= frequency << (63 - table.bits))
        words.append(state[renorm_lanes].astype("<u4").tobytes())
        words_written += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << table.bits) + remainder + table.starts[tokens]
        if offset % segment_size == 0:
            checkpoints[offset // segment_size] = (
                words_written,
                checksum(ids[offset : offset + segment_size]),
                states,
            )
    checkpoints["word"] = words_written - checkpoints["word"]
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), num_lanes, steps, table.checksum
    )
    return b"".join([header, checkpoints.tobytes(), *reversed(words)])


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the token ids in ``[start, stop)``. Only the segments covering that range are decoded and verified."""
    try:
        magic, num_tokens, num_lanes, steps, table_checksum = struct.unpack_from(
            _HEADER_FORMAT, block
        )
        if (magic, table_checksum) != (_MAGIC, table.checksum):
            raise ValueError("it belongs to another format or frequency table")
        segment_size, stop = num_lanes * steps, num_tokens if stop is None else stop
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(num_lanes),
            -(-num_tokens // segment_size),
            _HEADER_BYTES,
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        aligned_start = start - start % segment_size
        segments = [
            _decode_segment(
                checkpoints[offset // segment_size],
                words,
                min(segment_size, num_tokens - offset),
                table,
            )
            for offset in range(aligned_start, stop, segment_size)
        ]
    except (struct.error, ValueError, IndexError, ArithmeticError) as error:
        raise CorruptBlockError(f"A token block cannot be decoded: {error}") from error
    return np.concatenate([np.empty(0, np.int32), *segments])[
        start - aligned_start : stop - aligned_start
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, num_tokens: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].astype(np.uint64)
    word_offset = int(checkpoint["word"])
    ids = np.empty(num_tokens, np.int32)
    for offset in range(0, num_tokens, len(states)):
        state = states[: num_tokens - offset]
        slots = state & ((1 << table.bits) - 1)
        tokens = table.token_of_slot[slots.view(np.int64)].astype(np.intp)
        ids[offset : offset + len(state)] = tokens
        state[:] = (
            table.frequencies[tokens] * (state >> table.bits)
            + slots
            - table.starts[tokens]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if checksum(ids) != checkpoint["checksum"]:
        raise ValueError("a segment fails its checksum")
    return ids


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
