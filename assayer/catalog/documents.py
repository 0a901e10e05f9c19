"""Flatten contract documents into model and column rows.

Documents are JSON of the form ``{"models": [{"name", "meta", "columns": [{"name", "meta"}]}]}``. Any field may be
missing or have an unexpected type, so values are kept as variants until a job extracts a specific type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.catalog.standard import UNNAMED_COLUMN, UNNAMED_MODEL
from assayer.functions import json_values as J
from assayer.operators.ordering import last_per_key


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the row with the highest ``revision_id`` for each ``doc_path``."""
    return last_per_key(revisions, ["doc_path"], ["revision_id"])


def array_or_empty(parent: Column | str, field: str) -> Column:
    """Return the parent's ``field`` array, or an empty array if it is missing or not an array."""
    return F.coalesce(J.get_elements(parent, field), F.array())


def explode_children(
    df: DataFrame, parent: str, field: str, output_col: str
) -> DataFrame:
    """Explode the objects in the parent's ``field`` array into ``output_col``, indexed by ``<output_col>_pos``."""
    children = F.posexplode(array_or_empty(parent, field)).alias(
        f"{output_col}_pos", output_col
    )
    return df.select("*", children).where(J.is_object(output_col))


def models(documents: DataFrame) -> DataFrame:
    """Parse each document's ``body`` into one row per model, adding ``model_pos`` and the variant ``model``."""
    return explode_children(
        J.with_parsed_json(documents, "body", "document"), "document", "models", "model"
    )


def columns(documents: DataFrame) -> DataFrame:
    """Explode :func:`models` into one row per column, adding ``column_pos`` and the variant ``column``."""
    return explode_children(models(documents), "model", "columns", "column")


def get_string_at_path(value: Column | str, path: str) -> Column:
    """Return the JSON string at a dotted path, or null if it is missing or not a string."""
    return J.string(J.get_field(value, path))


def name_or_default(value: Column | str, default: str) -> Column:
    """Return a model's or column's name, or ``default`` if it is missing or not a string."""
    return F.coalesce(get_string_at_path(value, "name"), F.lit(default))


def build_column_catalog(documents: DataFrame) -> DataFrame:
    """Build a searchable catalog with one row per declared column, including column and model metadata."""
    return columns(documents).select(
        "doc_path",
        "model_pos",
        "column_pos",
        name_or_default("model", UNNAMED_MODEL).alias("model_name"),
        name_or_default("column", UNNAMED_COLUMN).alias("column_name"),
        *[
            get_string_at_path("model", f"meta.{key}").alias(key)
            for key in ("layer", "owner_team")
        ],
        *[
            get_string_at_path("column", f"meta.{key}").alias(key)
            for key in ("semantic_type", "unit")
        ],
        J.boolean(J.get_field("column", "meta.nullable")).alias("is_nullable"),
        J.number(J.get_field("column", "meta.valid_min")).alias("valid_min"),
    )


def extract_declared_rules(documents: DataFrame) -> DataFrame:
    """Extract the constraints on named columns as rules for :func:`assayer.quality.rules.apply_rules`.

    ``nullable: false`` produces a ``not_null`` rule, and a numeric ``valid_min`` produces a ``min`` rule.
    """
    is_required = ~J.boolean(J.get_field("column", "meta.nullable"))
    valid_min = J.number(J.get_field("column", "meta.valid_min"))
    rule_kinds = F.array_compact(
        F.array(F.when(is_required, "not_null"), F.when(valid_min.isNotNull(), "min"))
    )
    column_name = get_string_at_path("column", "name")
    return (
        columns(documents)
        .where(column_name.isNotNull())
        .select(
            "doc_path",
            get_string_at_path("model", "name").alias("target_table"),
            F.array(column_name).alias("target_columns"),
            F.explode(rule_kinds).alias("rule_kind"),
            valid_min.alias("valid_min"),
        )
    )
