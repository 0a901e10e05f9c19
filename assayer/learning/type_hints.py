"""Suggest a column's semantic type using naive Bayes over the tokens in its name.

The model is a table with one row per feature (``cue``) and one weight column per type, so it is trained with
an aggregation, applied with a join, and human-readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.catalog.audit import ascii_lower
from assayer.catalog.documents import columns, get_string_at_path
from assayer.catalog.standard import SEMANTIC_TYPES

# Feature present in every name; its weights encode the class priors.
_BIAS_FEATURE = "any"

# Pseudocount that smooths each feature towards the class priors, limiting the influence of rare features.
_SMOOTHING = 3

# Weights are stored as fixed-point integers so that their sums do not depend on aggregation order.
_WEIGHT_SCALE = 1_000_000


def extract_named_columns(documents_df: DataFrame) -> DataFrame:
    """Return each named column, with a ``label`` if it declares an allowed semantic type."""
    declared_type = get_string_at_path("column", "meta.semantic_type")
    columns_df = columns(documents_df).select(
        "doc_path",
        "model_pos",
        "column_pos",
        get_string_at_path("column", "name").alias("column_name"),
        F.when(declared_type.isin(SEMANTIC_TYPES), declared_type).alias("label"),
        "committed_at",
    )
    return columns_df.dropna(subset="column_name")


def train(training_df: DataFrame) -> DataFrame:
    """Compute the log lift over the class prior for each feature and semantic type, using the labelled columns."""
    labelled_df = training_df.dropna(subset="label")
    count_exprs = [
        F.count_if(F.col("label") == semantic_type).alias(semantic_type)
        for semantic_type in SEMANTIC_TYPES
    ]
    class_counts = labelled_df.agg(*count_exprs).first()

    def compute_weight(semantic_type: str) -> Column:
        prior = (class_counts[semantic_type] + 1) / (
            sum(class_counts) + len(class_counts)
        )
        posterior = (F.col(semantic_type) + _SMOOTHING * prior) / (
            F.col("seen") + _SMOOTHING
        )
        lift = F.when(F.col("cue") == _BIAS_FEATURE, posterior).otherwise(
            posterior / prior
        )
        return (F.log(lift) * _WEIGHT_SCALE).cast("long").alias(semantic_type)

    feature_counts_df = (
        labelled_df.withColumn("cue", F.explode(_extract_name_features()))
        .groupBy("cue")
        .agg(F.count("*").alias("seen"), *count_exprs)
    )
    return feature_counts_df.select("cue", *map(compute_weight, SEMANTIC_TYPES))


def suggest_types(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a ``suggested_type`` for each ``column_name``, defaulting to ``string`` if the model is empty."""
    type_scores = [
        F.struct(
            F.sum(semantic_type).alias("total"), F.lit(semantic_type).alias("kind")
        )
        for semantic_type in SEMANTIC_TYPES
    ]
    type_by_name_df = (
        df.select("column_name")
        .distinct()
        .withColumn("cue", F.explode(_extract_name_features()))
        .join(model_df, "cue")
        .groupBy("column_name")
        .agg(F.greatest(*type_scores)["kind"].alias("suggested_type"))
    )
    suggestions_df = df.join(type_by_name_df, "column_name", "left").select(
        *df.columns, "suggested_type"
    )
    return suggestions_df.fillna({"suggested_type": "string"})


def accuracy(suggestions_df: DataFrame) -> DataFrame:
    """Return one row with the number of labelled columns and the fraction whose suggestion matches the label."""
    is_correct = (F.col("suggested_type") == F.col("label")).cast("double")
    return suggestions_df.agg(
        F.count("label").alias("label_count"), F.avg(is_correct).alias("accuracy")
    )


def _extract_name_features() -> Column:
    """Extract a name's first token, last token and suffix, since naming conventions mostly affect those parts."""
    name = ascii_lower("column_name")
    patterns = {
        "first": r"^[\p{L}\p{N}]*",
        "last": r"[\p{L}\p{N}]*\z",
        "ending": r".{0,3}\z",
    }
    return F.array(
        F.lit(_BIAS_FEATURE),
        *[
            F.concat(F.lit(f"{feature}:"), F.regexp_extract(name, pattern, 0))
            for feature, pattern in patterns.items()
        ],
    )
