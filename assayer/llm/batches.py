"""Utilities for processing Arrow batches of texts with NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from assayer.session import at_most

_CHUNK_BYTES = 1 << 20
_TEXTS_PER_BATCH = 1_000

Value = TypeVar("Value")


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows of numbers, stored contiguously: row *i* is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        return np.bincount(self.rows(), weights, len(self)).astype(float)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def changes(self) -> np.ndarray:
        """Return a mask of the values that are first in their row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def sorted(self) -> RaggedArray:
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.changes())

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as Spark's signed longs."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


class CachedBroadcast(Generic[Value]):
    """A broadcast object of bounded size, deserialized once per worker and cached across tasks.

    Unlike a plain broadcast, it also serializes the object's class, so executors do not need the package installed.
    """

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["built"]


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size. The default suits short rows, and both JVM and worker hold copies."""
    return at_most(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", _TEXTS_PER_BATCH
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about ``chunk_bytes`` each, to bound intermediate array sizes."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of texts, after coercing them to non-null, valid UTF-8."""
    return map_bytes(func, return_type, text_or_empty(text))


def map_bytes(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Like :func:`map_texts`, but for raw bytes. If another Arrow UDF produces the text, both run in one worker."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("") if texts.null_count else texts
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(text)
