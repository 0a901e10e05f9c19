"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are split into token windows, verbatim and templated (:mod:`templates`), and joined on the window hash.
Items with identical windows share a *form*. Nearby matches with the same alignment to a form merge into a *run*. The
runs of one occurrence make up a *passage*, which is a leak if it is long enough and its slots are filled consistently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.batches import CachedBroadcast, iter_chunks, text_or_empty
from assayer.llm.bloom import BloomFilter, split_by_id_membership
from assayer.llm.templates import WINDOW_SCHEMA, TokenView, build_token_views
from assayer.session import materialize, materialize_with_metric

_TEXT_VIEW_KEYS = ["text_key", "templated"]
_SPANS_TYPE = pa.list_(
    pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Lengths are in tokens (words and slots).

    ``window``: the window length; a shorter item is a single window.
    ``min_passage``: the minimum length of a leak; a shorter item must match in full.
    ``max_gap``: the maximum number of changed tokens between two windows of a passage.
    ``min_item``, ``min_bytes``: an item shorter than ``min_item`` is only matched in full and verbatim, and only if
    its letters and digits total at least ``min_bytes`` of UTF-8. Anything shorter, such as "yes", is too generic.
    ``min_fixed``: the minimum number of non-slot words in a window of a longer item, for the same reason.
    ``min_consistency``: the fraction of a passage's names and units that must follow the item's repetition pattern.
    """

    window: int = 8
    min_passage: int = 13
    max_gap: int = 2
    min_item: int = 5
    min_fixed: int = 3
    min_consistency: float = 0.8
    min_bytes: int = 20


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per leaked passage: ``doc_id``, ``item_id``, ``first_word``, ``end_word`` and ``templated``.

    ``benchmark_df`` has ``item_id`` and ``text``, and may be of any size. An unchanged item is usually found twice:
    verbatim and ``templated``. Each occurrence is evaluated independently of the surrounding text. A passage has a
    row for every item that it leaks, including overlapping or duplicate items.

    Texts are never truncated. Null and empty texts match nothing on either side, and an empty table on
    either side gives an empty result. Rows that share an id, including null, are searched separately.
    """
    forms_df = materialize(_build_item_forms(benchmark_df, rule))
    form_windows_df, metrics = materialize_with_metric(
        _explode_form_windows(forms_df, rule),
        F.struct(F.count("*"), F.collect_set(F.size("expected"))),
    )
    num_windows, widths = metrics or (0, [])
    bloom = CachedBroadcast(
        docs_df.sparkSession,
        BloomFilter.of(form_windows_df, F.col("window"), num_windows),
    )
    doc_windows_df = _extract_windows(
        docs_df,
        "doc_id",
        widths,
        lambda view, hashes, width: bloom.value.passing(hashes),
    )
    # Deduplicate first to avoid skew: all copies of a row would be shuffled to the task that merges its passages.
    runs_df = _merge_matches_into_runs(
        doc_windows_df.distinct().join(form_windows_df, "window"), rule
    )
    leaks_df = _find_leaked_passages(runs_df, rule).join(
        forms_df.select("form", "item_id").distinct(), "form"
    )
    return leaks_df.select("doc_id", "item_id", "first_word", "end_word", "templated")


def mark_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, the ``contaminated`` and ``verbatim`` flags, and the leaked ``item_ids`` for each row.

    Rows that share an id, including null, get the same result. See :func:`find_leaks` for other edge cases.
    """
    contaminated_df = materialize(
        find_leaks(docs_df, benchmark_df, rule)
        .groupBy(F.col("doc_id").alias("leaking"))
        .agg(
            F.max(~F.col("templated")).alias("verbatim"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        docs_df.select("doc_id")
        .join(contaminated_df, F.col("doc_id").eqNullSafe(F.col("leaking")), "left")
        .select(
            "doc_id",
            F.isnotnull("verbatim").alias("contaminated"),
            F.coalesce("verbatim", F.lit(False)).alias("verbatim"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows that :func:`mark_contaminated` does not flag, with all their columns."""
    leak_ids_df, num_ids = materialize_with_metric(
        find_leaks(docs_df, benchmark_df, rule).select("doc_id").distinct(),
        F.count("*"),
    )
    clean_df, candidates_df = split_by_id_membership(docs_df, leak_ids_df, num_ids)
    return clean_df.union(
        candidates_df.join(
            leak_ids_df,
            candidates_df["doc_id"].eqNullSafe(leak_ids_df["doc_id"]),
            "left_anti",
        )
    )


def _extract_windows(
    texts_df: DataFrame,
    id_col: str,
    widths: Sequence[int],
    selector: Callable[[TokenView, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Extract windows of each width at the positions returned by ``selector``, with their text's id and hash key."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            for view in build_token_views(sub_batch["text"]):
                for width in widths:
                    hashes = view.hashes(width)
                    rows, columns = view.windows(
                        selector(view, hashes, width), hashes, width
                    )
                    yield pa.record_batch(
                        {
                            name: sub_batch[name].take(rows)
                            for name in (id_col, "text_key")
                        }
                        | columns
                    )

    keyed_df = texts_df.select(
        id_col,
        F.xxhash64(id_col, "text").alias("text_key"),
        text_or_empty().alias("text"),
    )
    return keyed_df.mapInArrow(
        extract_from_batches,
        f"{id_col} {keyed_df.dtypes[0][1]}, text_key long, {WINDOW_SCHEMA}",
    )


def _build_item_forms(benchmark_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``item_id``, the sorted ``windows`` and their hash (``form``) for each token view of an item."""

    def select_informative(
        view: TokenView, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        item_width = np.minimum(view.tokens.sizes(), rule.window)[view.tokens.rows()]
        return np.flatnonzero(
            (item_width == width) & (view.fixed_words(width) >= rule.min_fixed)
        )

    def select_whole_items(
        view: TokenView, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        return view.tokens.offsets[:-1][
            (view.tokens.sizes() == width) & (not view.templated)
        ]

    min_width = min(rule.min_item, rule.window)
    alnum_text = F.regexp_replace(text_or_empty(), r"[^\p{L}\p{M}\p{N}]", "")
    windows_df = _extract_windows(
        benchmark_df, "item_id", range(min_width, rule.window + 1), select_informative
    ).union(
        _extract_windows(
            benchmark_df.where(F.octet_length(alnum_text) >= rule.min_bytes),
            "item_id",
            range(1, min_width),
            select_whole_items,
        )
    )
    sorted_windows = F.sort_array(
        F.collect_set(F.struct("position", "window", "repeats"))
    )
    item_views_df = windows_df.groupBy(*_TEXT_VIEW_KEYS, "item_id").agg(
        sorted_windows.alias("windows")
    )
    return item_views_df.select(
        "item_id", "windows", F.xxhash64("windows").alias("form")
    )


def _explode_form_windows(forms_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Explode each ``form`` into ``window`` rows with ``offset``, ``expected`` repeats and passage length ``needed``."""
    first = F.element_at("windows", 1)
    last = F.element_at("windows", -1)
    length = last["position"] + F.size(last["repeats"]) - first["position"]
    return (
        forms_df.dropDuplicates(["form"])
        .select(
            "form",
            F.least(length, F.lit(rule.min_passage)).alias("needed"),
            F.inline("windows"),
        )
        .withColumnsRenamed({"position": "offset", "repeats": "expected"})
    )


def _merge_matches_into_runs(matches_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Merge nearby matches that share a text, form and ``shift`` (text position minus form offset).

    ``slots`` lists each name and unit with its position (``at``) and its ``seen`` and ``expected`` repeat distances.
    """
    position = F.col("position")
    end = position + F.size("repeats")
    window_spec = Window.partitionBy(*_TEXT_VIEW_KEYS, "form", "shift").orderBy(
        "position"
    )
    prev_max_end = F.max(end).over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    aligned_df = (
        matches_df.withColumn("shift", position - F.col("offset"))
        .withColumn(
            "opens", prev_max_end.isNull() | (position > prev_max_end + rule.max_gap)
        )
        .withColumn("start", F.max(F.when(F.col("opens"), position)).over(window_spec))
    )
    tokens = F.transform(
        "repeats",
        lambda distance, index: F.struct(
            (position + index).alias("at"),
            distance.alias("seen"),
            F.get("expected", index).alias("expected"),
        ),
    )
    slots = F.filter(tokens, lambda token: token["seen"] >= 0)
    return aligned_df.groupBy(
        *_TEXT_VIEW_KEYS, "form", "shift", "start", "doc_id", "needed"
    ).agg(
        F.max(end).alias("end"),
        F.collect_set("offset").alias("offsets"),
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
    )


def _find_leaked_passages(runs_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the ``first_word`` and ``end_word`` of each leak of a ``form`` in a text."""

    def find_spans(groups: pa.Array) -> pa.Array:
        return pa.array(
            [list(_find_leaked_spans(group.as_py(), rule)) for group in groups],
            _SPANS_TYPE,
        )

    run = F.struct(
        "start", "end", "shift", "offsets", "first_word", "end_word", "needed", "slots"
    )
    grouped_df = runs_df.groupBy(*_TEXT_VIEW_KEYS, "form", "doc_id").agg(
        F.collect_list(run).alias("runs")
    )
    leaks = F.arrow_udf(find_spans, "array<struct<first_word: int, end_word: int>>")(
        "runs"
    )
    return grouped_df.select("doc_id", "templated", "form", F.inline(leaks))


def _find_leaked_spans(runs: list[dict], rule: LeakRule) -> Iterator[tuple[int, int]]:
    """Yield the word spans of the leaks in the runs of one text and form, skipping spans contained in another."""
    runs = sorted(runs, key=lambda run: (run["start"], -run["end"], run["shift"]))
    passages = [[run] for run in runs]
    if len(runs) > 1:
        passages += [
            *_group_runs_by_occurrence(runs, rule, reordered=False),
            *_group_runs_by_occurrence(runs, rule, reordered=True),
        ]
    spans = [
        (passage[0]["first_word"], passage[-1]["end_word"])
        for passage in passages
        if _is_leak(passage, rule)
    ]
    max_end = 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > max_end:
            max_end = end
            yield start, end


def _group_runs_by_occurrence(
    runs: list[dict], rule: LeakRule, reordered: bool
) -> Iterator[list[dict]]:
    """Group runs split by inserted, deleted or (optionally) ``reordered`` words into one passage per occurrence."""
    passage = runs[:1]
    matched_offsets = set(runs[0]["offsets"])
    for run in runs[1:]:
        if run["end"] <= passage[-1]["end"]:
            continue
        same_occurrence = (
            matched_offsets.isdisjoint(run["offsets"])
            if reordered
            else min(run["offsets"]) > max(matched_offsets)
        )
        if not same_occurrence or run["start"] > passage[-1]["end"] + rule.max_gap:
            yield passage
            passage, matched_offsets = [], set()
        passage.append(run)
        matched_offsets.update(run["offsets"])
    yield passage


def _is_leak(passage: list[dict], rule: LeakRule) -> bool:
    """Check whether a passage meets the length and slot consistency thresholds.

    A slot is consistent if its value last occurred in the same slot in both the text and the item. A value that last
    occurred outside the passage counts as new.
    """
    slots = {
        slot["at"]: (slot["at"] - run["shift"], slot)
        for run in passage
        for slot in run["slots"]
    }
    offset_by_pos = {pos: offset for pos, (offset, _) in slots.items()}
    offsets = set(offset_by_pos.values())
    num_consistent = 0
    for pos, (offset, slot) in slots.items():
        expected = offset - slot["expected"]
        num_consistent += offset_by_pos.get(pos - slot["seen"], offset) == (
            expected if expected in offsets else offset
        )
    length = passage[-1]["end"] - passage[0]["start"]
    return length >= passage[0][
        "needed"
    ] and num_consistent >= rule.min_consistency * len(slots)
