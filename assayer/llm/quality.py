"""Document quality scoring with positive-unlabelled (PU) learning, which needs no negative examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import RaggedArray, map_texts
from assayer.llm.label_model import sigmoid
from assayer.llm.positive_unlabelled import (
    StatisticFn,
    AggregateFn,
    estimate_prior,
    fit_non_negative_pu,
    predict_log_odds,
)
from assayer.llm.sampling import SAMPLE_DOCUMENTS, sample_texts
from assayer.llm.text_statistics import STATISTICS, text_statistics
from assayer.session import materialize_with_metric, release_materialized

_MIN_SCALE = 0.02
_DEVIATION_THRESHOLDS = (1.0, 3.0, 6.0)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each text statistic's deviation from ``typical``, its median in the trusted documents.

    ``prior`` is the fraction of high-quality documents in the corpus. The model is untrained if ``weights`` is None.
    """

    prior: float = 0.5
    typical: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality, or the prior if the model is untrained.

        Null text is treated as empty.
        """
        if self.weights is None:
            return F.lit(self.prior)

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _build_deviation_features(
                text_statistics(texts), self.typical, self.scale
            )
            # Round off floating-point noise that depends on a text's position in its batch.
            return pa.array(sigmoid(predict_log_odds(features, self.weights)).round(10))

        return map_texts(score_batch, "double", text)


def fit_quality(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> QualityModel:
    """Fit a quality model on the ``text`` of trusted documents and of an unlabelled, mixed-quality corpus.

    Uses at most ``sample_documents`` distinct trusted texts and every distinct corpus text, so duplicate rows
    count once. If ``prior`` is not given, it is estimated from the same texts. Returns an untrained model if
    either input has fewer than two distinct texts, e.g. an empty table.
    """
    trusted_stats = _collect_statistics(
        sample_texts(trusted_df, sample_documents).select("key", _statistics_column())
    )
    stats_df = unlabelled_df.select(
        F.xxhash64("text").alias("key"), _statistics_column()
    )
    corpus_df, corpus_size = materialize_with_metric(
        stats_df.dropDuplicates(["key"]), F.count("*")
    )
    try:
        sample_stats = _collect_statistics(
            corpus_df.orderBy("key").limit(sample_documents)
        )
        if min(len(trusted_stats), len(sample_stats)) < 2:
            return QualityModel() if prior is None else QualityModel(prior)
        p10, median, p90 = np.percentile(trusted_stats, [10, 50, 90], axis=0)
        scale = np.maximum((p90 - p10) / 2, _MIN_SCALE)
        positive = _build_deviation_features(trusted_stats, median, scale)
        unlabelled = _build_deviation_features(sample_stats, median, scale)
        aggregate_fn = (
            _make_corpus_aggregator(corpus_df, median, scale)
            if corpus_size > len(sample_stats)
            else None
        )
        prior = (
            estimate_prior(positive, unlabelled, aggregate_fn)
            if prior is None
            else prior
        )
        return QualityModel(
            prior,
            median,
            scale,
            fit_non_negative_pu(positive, unlabelled, prior, aggregate_fn),
        )
    finally:
        release_materialized(corpus_df)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, based only on its text. Null and duplicate ids are preserved."""
    return docs.select("doc_id", model.score().alias("score"))


def _statistics_column() -> Column:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return RaggedArray.of_sizes(
            text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        ).to_arrow()

    return map_texts(compute_statistics, "array<double>").alias("statistics")


def _collect_statistics(stats_df: DataFrame) -> np.ndarray:
    return _to_statistics_matrix(stats_df.toArrow().sort_by("key"))


def _to_statistics_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return RaggedArray.from_arrow(table["statistics"]).values.reshape(
        -1, len(STATISTICS)
    )


def _make_corpus_aggregator(
    corpus_df: DataFrame, median: np.ndarray, scale: np.ndarray
) -> AggregateFn:
    """Build a function that sums over the materialized corpus statistics, collecting one partial sum per core."""

    def aggregate(statistic_fn: StatisticFn, fold: int | None) -> np.ndarray:
        def evaluate(statistics: np.ndarray) -> np.ndarray:
            return statistic_fn(
                _build_deviation_features(statistics, median, scale)
            ).astype(float)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (evaluate(_to_statistics_matrix(batch)) for batch in batches),
                evaluate(empty_stats),
            )
            yield pa.record_batch(
                {"sums": RaggedArray.of_sizes(sums, [len(sums)]).to_arrow()}
            )

        empty_stats = np.empty((0, len(STATISTICS)))
        fold_df = (
            corpus_df
            if fold is None
            else corpus_df.where(F.pmod("key", F.lit(2)) == fold)
        )
        coalesced_df = fold_df.select("statistics").coalesce(
            corpus_df.sparkSession.sparkContext.defaultParallelism
        )
        return sum(
            RaggedArray.from_arrow(
                coalesced_df.mapInArrow(sum_partition, "sums array<double>").toArrow()[
                    "sums"
                ]
            ),
            evaluate(empty_stats),
        )

    return aggregate


def _build_deviation_features(
    statistics: np.ndarray, median: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Build a ramp feature per direction and threshold, rising from 0 at the threshold to 1 at twice the threshold."""
    deviation = (statistics - median) / scale
    return np.hstack(
        [
            np.clip(sign * deviation / threshold - 1, 0, 1)
            for sign in (-1, 1)
            for threshold in _DEVIATION_THRESHOLDS
        ]
    )
