"""Forecasts daily trading volume from each coin's history, as a baseline for validating new values.

In log space, the forecast is the coin's rolling median plus a learned correction based on the day of
the week, lagged deviations and the recent change in market cap.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.days import coin_history_window
from assayer.functions.numbers import clamp, median_of
from assayer.functions.predicates import usable_or_null, is_usable
from assayer.learning.linear import (
    INTERCEPT,
    fit_weights,
    linear_score,
    build_weights_table,
)
from assayer.model import KEY
from assayer.operators.calendar import max_date_subquery

_LOOKBACK_ROWS = 28
_LAGS = {f"deviation_{lag}": lag for lag in range(1, 8)}
_WEEKDAYS = {f"weekday_{day}": day for day in range(1, 7)}
FEATURES = [*_LAGS, *_WEEKDAYS, "cap_move"]

# Within this range, exp() returns a finite, positive double.
_LOG_RANGE = (-740, 709)


def evidence(gold_df: DataFrame, test_days: int = 28) -> DataFrame:
    """Build features for each row with an earlier usable volume. No feature uses the row's own metrics.

    ``held_out`` flags the last ``test_days`` calendar days, and ``naive_volume`` is the previous usable volume.
    """
    volume = usable_or_null("volume_usd")
    lookback_window = coin_history_window().rowsBetween(-_LOOKBACK_ROWS, -1)
    full_history_window = coin_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    history_df = gold_df.withColumns(
        {
            "naive_volume": F.last(volume, ignorenulls=True).over(full_history_window),
            "volumes": F.collect_list(F.log(volume)).over(lookback_window),
            "caps": F.collect_list(F.log(usable_or_null("market_cap_usd"))).over(
                lookback_window
            ),
        }
    )
    level = F.coalesce(_median(F.col("volumes")), F.log("naive_volume"))
    market_cap_change = _median(F.slice(F.reverse("caps"), 1, 3)) - _median(
        F.col("caps")
    )
    return (
        history_df.where(F.isnotnull("naive_volume"))
        .withColumn("level", level)
        .select(
            *KEY,
            "volume_usd",
            "naive_volume",
            "level",
            (
                F.col("as_of_date") > F.date_sub(max_date_subquery(gold_df), test_days)
            ).alias("held_out"),
            *[
                _deviation(F.try_element_at("volumes", F.lit(-lag))).alias(name)
                for name, lag in _LAGS.items()
            ],
            *[
                (F.weekday("as_of_date") == day).cast("double").alias(name)
                for name, day in _WEEKDAYS.items()
            ],
            clamp(market_cap_change, -1, 1).alias("cap_move"),
        )
    )


def train(features_df: DataFrame) -> DataFrame:
    """Fit the correction by least squares, in one pass over the rows that are not held out."""
    train_df = features_df.where(~F.col("held_out") & is_usable("volume_usd"))
    labelled_df = train_df.withColumn("label", _deviation(F.log("volume_usd")))
    estimator = LinearRegression(regParam=0.001, solver="normal")
    has_training_data = not labelled_df.isEmpty()
    weights = (
        fit_weights(estimator, labelled_df, FEATURES)
        if has_training_data
        else {INTERCEPT: 0}
    )
    return build_weights_table(features_df.sparkSession, weights, has_training_data)


def forecast(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the actual, naive and forecast volume for each held-out row."""
    prediction = F.exp(clamp(F.col("level") + linear_score(model_df), *_LOG_RANGE))
    return features_df.where("held_out").select(
        *KEY, "volume_usd", "naive_volume", prediction.alias("forecast_volume")
    )


def compute_mean_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the naive baseline and of the forecast."""
    return forecasts_df.where(is_usable("volume_usd")).agg(
        F.count("*").alias("row_count"),
        *[
            F.avg(F.abs(F.log(f"{method}_volume") - F.log("volume_usd"))).alias(
                f"{method}_error"
            )
            for method in ("naive", "forecast")
        ],
    )


def _median(values: Column) -> Column:
    return median_of(F.sort_array(values))


def _deviation(log_volume: Column) -> Column:
    return clamp(log_volume - F.col("level"), -1.2, 1.2)
