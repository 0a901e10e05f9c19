"""Detect schema drift between consecutive contract revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.catalog.documents import array_or_empty, get_string_at_path
from assayer.functions import json_values as J
from assayer.operators.ordering import range_partition_sorted, with_previous
from assayer.session import materialize

# Column metadata keys that are tracked for changes.
_TRACKED_KEYS = ["semantic_type", "nullable", "unit"]


def detect_column_changes(revisions: DataFrame) -> DataFrame:
    """Return columns added, removed or modified between revisions, skipping revisions without a ``models`` array."""
    distinct_revisions = revisions.select("doc_path", "revision_id", "body").distinct()
    valid_revisions = materialize(
        J.with_parsed_json(distinct_revisions, "body", "document")
        .where(J.get_elements("document", "models").isNotNull())
        .select(
            "doc_path",
            "revision_id",
            _extract_column_definitions(F.col("document")).alias("new"),
        )
    )
    partitioned = range_partition_sorted(valid_revisions, ["doc_path", "revision_id"])
    revision_pairs = with_previous(
        partitioned, "old", F.col("new"), ["doc_path"], ["revision_id"]
    ).dropna(subset="old")

    # If a revision defines the same column more than once, keep the first definition by position.
    def get_first_definition(side: str) -> Column:
        return (
            F.min(F.when(F.col("side") == side, F.struct("pos", "col.meta")))
            .getField("meta")
            .alias(side)
        )

    definition_pairs = (
        revision_pairs.unpivot(
            ["revision_id", "doc_path"], ["old", "new"], "side", "definitions"
        )
        .select("*", F.posexplode("definitions"))
        .groupBy("revision_id", "doc_path", "col.model_name", "col.column_name")
        .agg(get_first_definition("old"), get_first_definition("new"))
        .dropna(subset=["model_name", "column_name"])
    )
    return definition_pairs.select(
        "*", F.inline(_diff_column_definitions(F.col("old"), F.col("new")))
    ).select(
        "revision_id",
        "model_name",
        "column_name",
        "change_kind",
        "doc_path",
        "old_value",
        "new_value",
    )


def _extract_column_definitions(document: Column) -> Column:
    """Return each column's model name, column name and tracked metadata as strings, in document order."""

    def extract_model_columns(model: Column) -> Column:
        return F.transform(
            array_or_empty(model, "columns"),
            lambda column: F.struct(
                get_string_at_path(model, "name").alias("model_name"),
                get_string_at_path(column, "name").alias("column_name"),
                F.struct(
                    [
                        _as_text(J.get_field(column, f"meta.{key}")).alias(key)
                        for key in _TRACKED_KEYS
                    ]
                ).alias("meta"),
            ),
        )

    return F.flatten(
        F.transform(array_or_empty(document, "models"), extract_model_columns)
    )


def _as_text(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.cast("string")
    )


def _diff_column_definitions(old: Column, new: Column) -> Column:
    def build_change(kind: str, old_value: Column, new_value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("change_kind"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    null_string = F.lit(None).cast("string")
    value_pairs = F.array(
        [build_change(key, old[key], new[key]) for key in _TRACKED_KEYS]
    )
    return (
        F.when(old.isNull(), F.array(build_change("added", null_string, null_string)))
        .when(new.isNull(), F.array(build_change("removed", null_string, null_string)))
        .otherwise(
            F.filter(
                value_pairs, lambda pair: ~pair.old_value.eqNullSafe(pair.new_value)
            )
        )
    )
