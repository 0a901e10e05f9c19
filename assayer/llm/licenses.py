"""Detect license notices anywhere in a text, using only built-in Spark functions.

Texts are split into shingle windows with 50% overlap. MinHash LSH retrieves candidate notices that have a
similar window, and each candidate is verified by its exact shingle containment in the surrounding passage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.batches import text_or_empty
from assayer.llm.license_notices import NOTICES, Notice
from assayer.session import materialize, materialize_with_metric, create_single_row_df

SHINGLE_WORDS = 3
MAX_NOTICE_CHARACTERS = 1_000_000

_WINDOW_WIDTHS = (1, 2, 4, 8)
_TEXT = ["doc_id", "text_key"]


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: windows with at least this Jaccard ``similarity`` share a band with at least ``probability``."""

    similarity: float = 0.5
    probability: float = 0.999
    rows: int = 2

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(1 - self.probability) / math.log(1 - self.similarity**self.rows)
        )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return the best-matching passage for each ``doc_id`` and detected ``license``.

    ``containment`` is the fraction of the notice's three-word shingles found in the passage, which spans
    ``first_word`` to ``end_word`` (exclusive). Case, punctuation and line breaks are ignored. A verbatim notice is
    always detected, since one of its windows equals a window of the text. Ties go to the longer notice, then to
    the earlier passage. Notices are broadcast, so their total length is limited to ``MAX_NOTICE_CHARACTERS``.

    Texts are never truncated. Null texts, empty texts and texts without a notice produce no rows, as does an empty
    input. Rows with the same id, including null, are scanned separately and their results are combined.
    """
    notice_shingles = _build_notice_shingles(docs.sparkSession, notices)
    texts = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text"
    )
    # Only shingles that occur in a notice affect containment. Dropping the rest eliminates most windows up front.
    vocabulary = F.broadcast(notice_shingles.select("shingle"))
    shingles = materialize(
        _extract_shingles(texts, _TEXT).join(vocabulary, "shingle", "left_semi")
    )

    candidates = (
        _compute_bands(
            _assign_shingles_to_windows(shingles), ["text_key", "start"], banding
        )
        .join(F.broadcast(_build_band_index(notice_shingles, banding)), "band")
        .select(
            "text_key",
            "notice",
            _passages_containing(F.col("start") + F.floor(F.col("width") / 2)),
        )
        .distinct()
    )
    matches = _compute_containment(shingles, notice_shingles, candidates).where(
        F.col("containment") >= min_containment
    )
    return _select_best_matches(matches)


def _extract_shingles(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode each text into one row per hashed ``shingle``, with the ``position`` of its first word."""
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    last_position = F.size("words") - SHINGLE_WORDS
    positions = F.explode(
        F.when(last_position >= 0, F.sequence(F.lit(0), last_position))
    ).alias("position")
    shingle = F.xxhash64(
        *[F.col("words")[F.col("position") + offset] for offset in range(SHINGLE_WORDS)]
    )
    exploded = texts.select(*key, words.alias("words")).select(*key, "words", positions)
    return exploded.select(*key, "position", shingle.alias("shingle"))


def _build_notice_shingles(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Return the shingles of each notice, with its total (``length``) and ``distinct`` shingle counts."""
    if not 0 < sum(len(notice.text) for notice in notices) <= MAX_NOTICE_CHARACTERS:
        raise ValueError(
            f"A scan takes 1 to {MAX_NOTICE_CHARACTERS} characters of notices."
        )
    fields = [
        F.lit([getattr(notice, name) for notice in notices]).alias(name)
        for name in ("license", "family", "text")
    ]
    notices_df = create_single_row_df(spark).select(
        F.posexplode(F.arrays_zip(*fields)).alias("notice", "fields")
    )
    by_notice = Window.partitionBy("notice")
    sizes = {
        "length": F.count("*").over(by_notice),
        "distinct": F.size(F.collect_set("shingle").over(by_notice)),
    }
    shingles = _extract_shingles(
        notices_df.select("notice", "fields.*"), ["notice", "license", "family"]
    )
    materialized, num_valid = materialize_with_metric(
        shingles.withColumns(sizes), F.count_if(F.col("position") == 0)
    )
    if num_valid != len(notices):
        raise ValueError(f"Every notice needs at least {SHINGLE_WORDS} words.")
    return materialized


def _stride(width: int) -> int:
    return max(width // 2, 1)


def _assign_shingles_to_windows(shingles: DataFrame) -> DataFrame:
    """Return one row per shingle and containing window, identified by ``width`` and ``start``."""
    windows = [
        F.struct(
            F.lit(width).alias("width"),
            (F.col("position") - F.col("position") % _stride(width) - offset).alias(
                "start"
            ),
        )
        for width in _WINDOW_WIDTHS
        for offset in range(0, width, _stride(width))
    ]
    return shingles.select("text_key", "shingle", F.inline(F.array(*windows)))


def _build_band_index(notice_shingles: DataFrame, banding: BandingConfig) -> DataFrame:
    """Index each notice's windows by band, using the largest width at which any occurrence covers a full window."""
    eligible_widths = [
        F.when(F.col("length") >= width + _stride(width) - 1, width)
        for width in _WINDOW_WIDTHS
    ]
    starts = F.sequence(F.col("position") - F.col("width") + 1, F.col("position"))
    windows = (
        notice_shingles.withColumn("width", F.greatest(*eligible_widths))
        .withColumn("start", F.explode(starts))
        .where(F.col("start").between(0, F.col("length") - F.col("width")))
    )
    return (
        _compute_bands(windows, ["notice", "length", "start"], banding)
        .select("band", "notice", "length")
        .distinct()
    )


def _compute_bands(
    windows: DataFrame, key: Sequence[str], banding: BandingConfig
) -> DataFrame:
    """Compute each window's MinHash signature and return one row per LSH ``band``."""
    names = [f"least_{seed}" for seed in range(banding.bands * banding.rows)]
    min_hashes = [
        F.min(F.xxhash64(F.lit(seed), "shingle")).alias(name)
        for seed, name in enumerate(names)
    ]
    bands = [
        F.xxhash64("width", *names[start : start + banding.rows])
        for start in range(0, len(names), banding.rows)
    ]
    return (
        windows.groupBy(*key, "width")
        .agg(*min_hashes)
        .select(*key, "width", F.explode(F.array(*bands)).alias("band"))
    )


def _passages_containing(position: Column) -> Column:
    """Explode a position into its two half-overlapping passages. A notice up to 50% longer still fits in one."""
    passage_index = F.floor(position / F.ceil(F.col("length") * 1.5))
    return F.explode(F.array(passage_index - 1, passage_index)).alias("passage")


def _compute_containment(
    shingles: DataFrame, notice_shingles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the exact fraction of a notice's distinct shingles found in each candidate passage."""
    return (
        shingles.join(F.broadcast(notice_shingles.drop("position")), "shingle")
        .select("*", _passages_containing(F.col("position")))
        .join(candidates, ["text_key", "notice", "passage"], "left_semi")
        .groupBy(*_TEXT, "notice", "passage", "license", "family", "distinct")
        .agg(
            (F.size(F.collect_set("shingle")) / F.col("distinct")).alias("containment"),
            F.min("position").alias("first_word"),
            (F.max("position") + SHINGLE_WORDS).alias("end_word"),
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    rank_key = F.struct(
        "containment", "distinct", -F.col("first_word"), -F.col("end_word")
    )
    best_match = F.max_by(F.struct("containment", "first_word", "end_word"), rank_key)
    per_license = matches.groupBy("doc_id", "family", "license").agg(
        best_match.alias("best")
    )
    family_max = F.max("best.containment").over(Window.partitionBy("doc_id", "family"))
    best_per_family = per_license.withColumn(
        "leading", F.col("best.containment") == family_max
    ).where("leading")
    return best_per_family.select("doc_id", "license", "best.*")
