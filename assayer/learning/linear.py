"""Linear models fitted with MLlib, stored as a small weights table and applied as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.session import create_single_row_df

INTERCEPT = "intercept"

# Gradients are summed in nondeterministic order. Rounding away that floating-point noise makes refits reproducible.
_DECIMALS = 5


def fit_weights(
    estimator: Estimator, training_df: DataFrame, feature_cols: Sequence[str]
) -> dict[str, float]:
    """Fit the estimator on the ``label`` and feature columns, and return the intercept and coefficients by name."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = estimator.fit(assembled_df.select("label", "features"))
    return {INTERCEPT: model.intercept, **dict(zip(feature_cols, model.coefficients))}


def build_weights_table(
    spark: SparkSession, weights: Mapping[str, float], trained: bool
) -> DataFrame:
    """Build a single-row model table with one column per weight. ``trained`` is false for default weights."""
    rounded_weights = {
        name: round(float(weight), _DECIMALS) for name, weight in weights.items()
    }
    return create_single_row_df(spark, trained=trained, **rounded_weights)


def linear_score(model_df: DataFrame) -> Column:
    """Return the intercept plus the weighted sum of a row's features."""
    weights = model_df.drop("trained").first().asDict()
    intercept = F.lit(weights.pop(INTERCEPT))
    return sum((F.col(name) * weight for name, weight in weights.items()), intercept)
