"""Extraction and selection of word and stem features for text classification.

A *term* is a word or a stem (a byte prefix of a word). It yields one feature for occurring in a text and another if
it *recurs*: at least twice, and often enough for the text's length. This separates topics from incidental mentions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import RaggedArray, iter_chunks, map_texts
from assayer.llm.words import (
    splitmix64,
    lookup_hashes,
    split_alphanumeric_lower,
    shingle_sets,
)
from assayer.session import materialize_with_metric

STEM_BYTES = range(4, 9)
WORDS_PER_RECURRENCE = 400

# A term is stored as a hash whose top two bits encode its form.
FORMS = ("words", "stems", "recurring words", "recurring stems")
_FORM_SHIFT = 62
_STEM = 1 << _FORM_SHIFT
_RECURRING = 2 << _FORM_SHIFT

_CANDIDATES_PER_TERM = 100


@dataclass(frozen=True)
class TermSample:
    """A training sample with per-document ``targets`` in [0, 1] and an inverted index of ``terms`` to ``documents``."""

    targets: np.ndarray
    terms: np.ndarray
    documents: RaggedArray


def extract_terms(texts: pa.Array) -> np.ndarray:
    """Return the terms of all texts as a flat array, deduplicated within each text."""
    term_arrays = []
    for occurrences, thresholds in _iter_term_occurrences(texts):
        sorted_terms = occurrences.sorted()
        run_starts = np.flatnonzero(sorted_terms.changes())
        terms = sorted_terms.values[run_starts]
        counts = np.diff(run_starts, append=len(sorted_terms.values))
        term_arrays += [
            terms,
            terms[counts >= thresholds[sorted_terms.rows()[run_starts]]] | _RECURRING,
        ]
    return np.concatenate(term_arrays)


def lookup_term_indices(texts: pa.Array, vocabulary: np.ndarray) -> RaggedArray:
    """Return the indices of each text's terms in the sorted ``vocabulary``, in ascending order."""
    base_terms = np.unique(vocabulary & (_RECURRING - 1))
    rows = []
    terms = []
    for occurrences, thresholds in _iter_term_occurrences(texts):
        positions, term_indices = lookup_hashes(occurrences.values, base_terms)
        text_indices = np.searchsorted(occurrences.offsets, positions, "right") - 1
        pairs, counts = np.unique(text_indices << 32 | term_indices, return_counts=True)
        row = pairs >> 32
        term = base_terms[pairs & 0xFFFFFFFF]
        is_recurring = counts >= thresholds[row]
        rows += [row, row[is_recurring]]
        terms += [term, term[is_recurring] | _RECURRING]
    matched, term_indices = lookup_hashes(np.concatenate(terms), vocabulary)
    pairs = np.sort(np.concatenate(rows)[matched] << 32 | term_indices)
    return RaggedArray.of_sizes(
        pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
    )


def get_form_indices(terms: np.ndarray) -> np.ndarray:
    """Return the index of each term's form in ``FORMS``."""
    return terms >> _FORM_SHIFT


def select_terms(sample_df: DataFrame, max_terms: int) -> TermSample:
    """Select the top ``max_terms`` predictors of a high target from a bounded (``key``, ``text``, ``target``) sample."""
    docs, base_rate = materialize_with_metric(
        _deduplicate_by_minhash(sample_df), F.avg("target")
    )
    if not base_rate or base_rate == 1:
        return TermSample(
            np.empty(0),
            np.empty(0, np.uint64),
            RaggedArray.of_sizes(np.empty(0, int), np.empty(0)),
        )
    terms = _select_top_terms(
        docs,
        _select_candidate_terms(docs, max_terms * _CANDIDATES_PER_TERM),
        base_rate,
        max_terms,
    )

    term_indices = map_texts(
        lambda texts: lookup_term_indices(texts, terms).to_arrow(), "array<int>"
    )
    table = (
        docs.select("key", "target", term_indices.alias("places"))
        .toArrow()
        .sort_by("key")
    )
    terms_by_doc = RaggedArray.from_arrow(table["places"])
    rows = terms_by_doc.rows()[np.argsort(terms_by_doc.values, kind="stable")]
    docs_by_term = RaggedArray.of_sizes(
        rows, np.bincount(terms_by_doc.values, minlength=len(terms))
    )
    return TermSample(table["target"].to_numpy(), terms, docs_by_term)


def chernoff_score(
    doc_counts: np.ndarray, positive_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the negative log Chernoff bound on ``positive_counts`` out of ``doc_counts``, given ``base_rate``."""
    rate = np.clip(positive_counts / np.maximum(doc_counts, 1), base_rate, 1 - 1e-12)
    return doc_counts * (
        rate * np.log(rate / base_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
    )


def _iter_term_occurrences(texts: pa.Array) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """Yield word hashes, then stem hashes for each stem length, along with the per-text recurrence thresholds."""
    words = split_alphanumeric_lower(texts)
    thresholds = np.maximum(np.diff(words.offsets) / WORDS_PER_RECURRENCE, 2)
    yield RaggedArray(words.hashes().values >> 2, words.offsets), thresholds
    prefixes = RaggedArray(words.heads(max(STEM_BYTES)), words.offsets)
    for size in STEM_BYTES:
        prefixes = prefixes.where(prefixes.values >= 1 << 8 * (size - 1))
        yield RaggedArray(
            splitmix64(prefixes.values & ((1 << 8 * size) - 1), 0) >> 2 | _STEM,
            prefixes.offsets,
        ), thresholds


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one document per MinHash and class, since near-duplicates would make their rare words look predictive."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(split_alphanumeric_lower(texts).hashes(), 3)
        return pa.array(
            np.array([shingles[:1].sum() for shingles in sets], np.uint64).view(
                np.int64
            )
        )

    # Quantize to multiples of 1/1024 so floating-point sums are exact and independent of row order.
    target = (F.round(F.col("target") * 1024) / 1024).alias("target")
    hashed_df = sample_df.select(
        "key", target, "text", map_texts(compute_minhash, "long").alias("minhash")
    )
    first_row = F.min(F.struct("key", "target", "text")).alias("first")
    return (
        hashed_df.groupBy("minhash", F.col("target") >= 0.5)
        .agg(first_row)
        .select("first.*")
    )


def _select_candidate_terms(docs: DataFrame, limit: int) -> np.ndarray:
    """Return the terms with the highest document frequency in the positive class, sorted by hash."""

    def extract_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        ):
            yield pa.record_batch({"term": extract_terms(texts).view(np.int64)})

    term_counts = (
        docs.where("target >= 0.5")
        .select("text")
        .mapInArrow(extract_partition_terms, "term long")
        .groupBy("term")
        .count()
    )
    frequent_terms = (
        term_counts.where("count > 1").orderBy(F.desc("count"), "term").limit(limit)
    )
    return np.sort(frequent_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _select_top_terms(
    docs: DataFrame, candidates: np.ndarray, base_rate: float, limit: int
) -> np.ndarray:
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts, positive_counts = np.zeros((2, len(candidates)))
        for sub_batch in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            terms_by_doc = lookup_term_indices(sub_batch["text"], candidates)
            doc_counts += np.bincount(terms_by_doc.values, minlength=len(doc_counts))
            positive_counts += np.bincount(
                terms_by_doc.values,
                sub_batch["target"].to_numpy()[terms_by_doc.rows()],
                len(doc_counts),
            )
        yield pa.record_batch(
            {
                "place": np.flatnonzero(doc_counts),
                "seen": doc_counts[doc_counts > 0],
                "high": positive_counts[doc_counts > 0],
            }
        )

    partial_counts = docs.mapInArrow(
        count_partition_terms, "place long, seen double, high double"
    )
    totals = (
        partial_counts.groupBy("place").sum("seen", "high").toArrow().sort_by("place")
    )
    term_indices, doc_counts, positive_counts = (
        column.to_numpy() for column in totals.columns
    )
    return np.sort(
        candidates[
            term_indices[
                np.argsort(
                    -chernoff_score(doc_counts, positive_counts, base_rate),
                    kind="stable",
                )[:limit]
            ]
        ]
    )
