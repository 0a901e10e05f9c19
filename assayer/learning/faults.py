"""Score published snapshots for scale errors, using a classifier trained on manual review labels.

An erroneous value is an outlier against both earlier and later days, and distorts the implied supply
(market cap / price). After a real level shift, values stay at the new level and the supply is unchanged.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.days import coin_history_window
from assayer.functions.numbers import clamp, median_of
from assayer.functions.predicates import usable_or_null
from assayer.learning.linear import (
    INTERCEPT,
    fit_weights,
    linear_score,
    build_weights_table,
)
from assayer.model import KEY, METRICS
from assayer.session import materialize_with_metric, create_single_row_df

FEATURES = ["value_spike", "supply_spike", "volume_spike", "volume_dip", "level_shift"]

_NEIGHBOURS_PER_SIDE = 3

# Fallback weights, used until the training data contains both classes.
_DEFAULT_WEIGHTS = {
    INTERCEPT: -4,
    "value_spike": 4,
    "supply_spike": 4,
    "volume_spike": 4,
    "volume_dip": 4,
    "level_shift": 0,
}


def build_features(gold_df: DataFrame) -> DataFrame:
    """Return the key and features of every gold row. Each feature is a clamped distance on a log scale."""
    log_price, log_cap, log_volume = (
        F.log(usable_or_null(metric)) for metric in METRICS
    )
    log_series = {
        "price": log_price,
        "cap": log_cap,
        "volume": log_volume,
        "supply": log_cap - log_price,
    }
    window_frames = {
        "before": (-_NEIGHBOURS_PER_SIDE, -1),
        "after": (1, _NEIGHBOURS_PER_SIDE),
    }
    neighbours = {
        f"{name}_{side}": F.sort_array(
            F.collect_list(name).over(coin_history_window().rowsBetween(*frame))
        )
        for name in log_series
        for side, frame in window_frames.items()
    }
    medians = {name: median_of(F.col(name)) for name in neighbours}
    medians_df = (
        gold_df.withColumns(log_series).withColumns(neighbours).withColumns(medians)
    )

    def deviation_above(name: str) -> Column:
        return F.col(name) - F.greatest(f"{name}_before", f"{name}_after")

    def deviation_below(name: str) -> Column:
        return F.least(f"{name}_before", f"{name}_after") - F.col(name)

    return medians_df.select(
        *KEY,
        clamp(
            F.greatest(
                deviation_above("price"),
                deviation_below("price"),
                deviation_above("cap"),
                deviation_below("cap"),
            ),
            0,
            0.7,
        ).alias("value_spike"),
        clamp(
            F.greatest(deviation_above("supply"), deviation_below("supply")), 0, 0.7
        ).alias("supply_spike"),
        clamp(deviation_above("volume") - 1, 0, 2).alias("volume_spike"),
        clamp(deviation_below("volume") - 0.5, 0, 1.5).alias("volume_dip"),
        clamp(F.abs(F.col("price_after") - F.col("price_before")), 0, 0.5).alias(
            "level_shift"
        ),
    )


def get_latest_labels(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null review result for each key as a ``label``: 1 for bad, 0 for good."""
    latest_label = F.max_by("is_bad", "review_id").cast("double")
    return (
        reviews_df.dropna(subset="is_bad").groupBy(KEY).agg(latest_label.alias("label"))
    )


def train(
    features_df: DataFrame, reviews_df: DataFrame, held_out_from: date
) -> DataFrame:
    """Fit a logistic regression on labelled snapshots dated before ``held_out_from`` and return its weights."""
    labels_df = get_latest_labels(reviews_df.where(F.col("as_of_date") < held_out_from))
    training_df, has_both_classes = materialize_with_metric(
        features_df.join(labels_df, KEY), F.min("label") < F.max("label")
    )
    # With so few features, Newton's method needs far fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.01)
    weights = (
        fit_weights(estimator, training_df, FEATURES)
        if has_both_classes
        else _DEFAULT_WEIGHTS
    )
    return build_weights_table(
        features_df.sparkSession, weights, trained=bool(has_both_classes)
    )


def score(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return a ``bad_score`` between 0 and 1 for each key."""
    return features_df.select(
        *KEY, (1 / (1 + F.exp(-linear_score(model_df)))).alias("bad_score")
    )


def evaluate_holdout(
    scores_df: DataFrame, reviews_df: DataFrame, held_out_from: date
) -> DataFrame:
    """Return one row with the holdout label count, bad label count and ROC AUC (null if undefined)."""
    holdout_df = scores_df.join(
        get_latest_labels(reviews_df.where(F.col("as_of_date") >= held_out_from)), KEY
    )
    label_count, bad_count = holdout_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bad_score", numBins=0)
    roc_auc = F.lit(
        evaluator.evaluate(holdout_df) if 0 < bad_count < label_count else None
    ).cast("double")
    return create_single_row_df(
        scores_df.sparkSession,
        label_count=label_count,
        bad_count=bad_count,
        roc_area=roc_auc,
    )
