"""Machine learning jobs that run on a directory of input tables.

Each job saves its model under ``models/`` in a new lake, applies the saved model, and writes its evaluation
metrics under ``reports/``.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.catalog.documents import get_latest_revisions
from assayer.learning import faults, segments, type_hints, volume
from assayer.session import materialize
from assayer.sources.lake import Lake
from assayer.sources.tables import read_table, read_tables

_logger = logging.getLogger(__name__)


def bad_snapshot_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Score every published snapshot for erroneous values, training on labels for dates before the holdout."""
    gold_df, reviews_df = read_tables(
        spark, data_dir, "gold_metrics", "snapshot_reviews"
    )
    lake = Lake.in_scratch(spark)
    features_df = materialize(faults.build_features(gold_df))
    model_df = lake.save(
        "models/snapshot_faults", faults.train(features_df, reviews_df, held_out_from)
    )
    scores_df = faults.score(features_df, model_df)
    _report_model_quality(
        lake,
        "snapshot_faults",
        faults.evaluate_holdout(scores_df, reviews_df, held_out_from),
        model_df.first().trained,
    )
    return scores_df


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each coin's daily volume for the last 28 days, alongside the actual volume and a naive baseline."""
    lake = Lake.in_scratch(spark)
    features_df = materialize(
        volume.evidence(read_table(spark, data_dir, "gold_metrics"))
    )
    model_df = lake.save("models/volume", volume.train(features_df))
    forecasts_df = volume.forecast(features_df, model_df)
    _report_model_quality(
        lake,
        "volume",
        volume.compute_mean_errors(forecasts_df),
        model_df.first().trained,
    )
    return forecasts_df


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's size, liquidity and volatility features, and assign it to one of four segments."""
    features_df = materialize(
        segments.build_coin_features(read_table(spark, data_dir, "gold_metrics"))
    )
    lake = Lake.in_scratch(spark)
    model_df = lake.save("models/segments", segments.train(features_df))
    _report_model_quality(
        lake,
        "segments",
        features_df.agg(F.count("*").alias("coin_count")),
        model_df.first().trained,
    )
    return segments.assign(features_df, model_df)


def semantic_type_suggestions(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = datetime(2025, 12, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Suggest a semantic type for every named contract column, training on contracts committed before the holdout."""
    lake = Lake.in_scratch(spark)
    columns_df = materialize(
        type_hints.extract_named_columns(
            get_latest_revisions(read_table(spark, data_dir, "contract_docs"))
        )
    )
    is_holdout = F.col("committed_at") >= held_out_from
    model_df = lake.save(
        "models/semantic_types", type_hints.train(columns_df.where(~is_holdout))
    )
    suggestions_df = materialize(type_hints.suggest_types(columns_df, model_df))
    _report_model_quality(
        lake,
        "semantic_types",
        type_hints.accuracy(suggestions_df.where(is_holdout)),
        not model_df.isEmpty(),
    )
    return suggestions_df.drop("label", "committed_at")


def _report_model_quality(
    lake: Lake, model_name: str, metrics_df: DataFrame, trained: bool
) -> None:
    report_df = lake.save(
        f"reports/{model_name}", metrics_df.withColumn("trained", F.lit(trained))
    )
    _logger.info("Report on %s: %s", model_name, report_df.first().asDict())
    if not trained:
        _logger.warning(
            "There was too little to learn %s from. Its results come from defaults.",
            model_name,
        )
