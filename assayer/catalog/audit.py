"""Validate contract documents (one ``doc_path`` and ``body`` per row) against the metadata standard."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.catalog.documents import (
    columns,
    array_or_empty,
    models,
    name_or_default,
    get_string_at_path,
)
from assayer.catalog.standard import (
    COLUMN_KEYS,
    MODEL_KEYS,
    SEMANTIC_TYPES,
    UNNAMED_COLUMN,
    UNNAMED_MODEL,
    UNOWNED,
)
from assayer.functions import json_values as J


def violations(documents: DataFrame) -> DataFrame:
    """Return one row per violation: ``doc_path``, ``model_name``, ``column_name``, ``rule_name`` and ``detail``."""
    return (
        _with_violations(documents)
        .select("doc_path", F.inline_outer("violations"))
        .dropna(subset="rule_name")
    )


def summarize_audit_by_project(documents: DataFrame) -> DataFrame:
    """Return total and failing document counts and pass/fail status per project (the first ``doc_path`` segment)."""
    has_violations = F.size("violations") > 0
    return (
        _with_violations(documents)
        .groupBy(F.substring_index("doc_path", "/", 1).alias("project_name"))
        .agg(
            F.count("*").alias("doc_count"),
            F.count_if(has_violations).alias("failing_docs"),
            F.min(F.when(has_violations, F.col("doc_path"))).alias(
                "first_failing_path"
            ),
        )
        .withColumn("passed", F.col("failing_docs") == 0)
    )


def summarize_catalog_audit(documents: DataFrame) -> DataFrame:
    """Return a single-row audit summary. The audit fails if the catalog is empty or has any violations."""
    totals = _with_violations(documents).agg(
        F.count("*").alias("doc_count"),
        F.count_if(F.size("violations") > 0).alias("failing_docs"),
        F.zeroifnull(F.sum(F.size("violations"))).alias("violation_count"),
    )
    return totals.withColumn(
        "passed", (F.col("doc_count") > 0) & (F.col("failing_docs") == 0)
    )


def missing_keys(subject: Column | str, required: list[str]) -> Column:
    """Return the sorted required keys missing from a model's or column's ``meta`` (all if it is not an object)."""
    present_keys = F.coalesce(F.map_keys(J.get_fields(subject, "meta")), F.array())
    return F.array_except(F.lit(sorted(required)), present_keys)


def compute_key_coverage(documents: DataFrame) -> DataFrame:
    """Count models and columns per owner team and required key, along with how many are missing that key."""

    def build_subject(kind: str, value: Column, required: list[str]) -> Column:
        return F.struct(
            F.lit(kind).alias("subject_kind"),
            F.lit(required).alias("required"),
            missing_keys(value, required).alias("missing"),
        )

    model_columns = F.filter(
        array_or_empty(F.col("model"), "columns"), lambda column: J.is_object(column)
    )
    subjects = F.array_prepend(
        F.transform(
            model_columns, lambda column: build_subject("column", column, COLUMN_KEYS)
        ),
        build_subject("model", F.col("model"), MODEL_KEYS),
    )
    return (
        models(documents)
        .select(
            F.coalesce(
                get_string_at_path("model", "meta.owner_team"), F.lit(UNOWNED)
            ).alias("owner_team"),
            F.inline(subjects),
        )
        .withColumn("meta_key", F.explode("required"))
        .groupBy("owner_team", "subject_kind", "meta_key")
        .agg(
            F.count("*").alias("subject_count"),
            F.count_if(F.array_contains("missing", F.col("meta_key"))).alias(
                "missing_count"
            ),
        )
    )


def summarize_semantic_types(documents: DataFrame) -> DataFrame:
    """Summarize semantic type usage, suggesting an allowed type when only case or surrounding spaces differ."""
    semantic_type = F.col("semantic_type")
    is_allowed = semantic_type.isin(SEMANTIC_TYPES)
    normalized = ascii_lower(F.trim(semantic_type))
    return (
        columns(documents)
        .select(
            "doc_path",
            get_string_at_path("column", "meta.semantic_type").alias("semantic_type"),
        )
        .where(semantic_type != "")
        .groupBy(semantic_type)
        .agg(
            F.count("*").alias("column_count"),
            F.count_distinct("doc_path").alias("doc_count"),
        )
        .withColumns(
            {
                "allowed": is_allowed,
                "suggestion": F.when(
                    ~is_allowed & normalized.isin(SEMANTIC_TYPES), normalized
                ),
            }
        )
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_violations(documents: DataFrame) -> DataFrame:
    """Build an array of violations per document so that all rules run in a single pass without a shuffle."""
    document = F.col("document")
    is_blank = F.col("body").rlike(r"^\s*\z")
    document_violations = F.array(
        _build_violation(~is_blank & ~J.is_object(document), "unreadable"),
        _build_violation(_is_present_non_array(document, "models"), "models_not_list"),
    )
    all_violations = F.concat(
        document_violations,
        F.flatten(F.transform(array_or_empty(document, "models"), _check_model)),
    )
    return J.with_parsed_json(documents, "body", "document").select(
        "doc_path", F.array_compact(all_violations).alias("violations")
    )


def _check_model(model: Column) -> Column:
    model_name = name_or_default(model, UNNAMED_MODEL)
    model_violations = F.array(
        *_check_meta(model, MODEL_KEYS, model_name=model_name),
        _build_violation(
            _is_present_non_array(model, "columns"),
            "columns_not_list",
            model_name=model_name,
        ),
    )
    column_violations = F.transform(
        array_or_empty(model, "columns"),
        lambda column: _check_column(column, model_name),
    )
    return F.concat(model_violations, F.flatten(column_violations))


def _check_column(column: Column, model_name: Column) -> Column:
    location = {
        "model_name": model_name,
        "column_name": name_or_default(column, UNNAMED_COLUMN),
    }
    semantic_type = J.get_field(column, "meta.semantic_type")
    # An empty string, false and zero are all treated as an unset semantic type.
    is_invalid = (
        ~J.string(semantic_type).isin("", *SEMANTIC_TYPES)
        | J.boolean(semantic_type)
        | (J.number(semantic_type) != 0)
    )
    return F.array(
        *_check_meta(column, COLUMN_KEYS, **location),
        _build_violation(
            is_invalid,
            "invalid_semantic_type",
            **location,
            detail=J.string(semantic_type),
        ),
    )


def _check_meta(subject: Column, required: list[str], **place: Column) -> list[Column]:
    missing = missing_keys(subject, required)
    return [
        _build_violation(~J.is_object(subject, "meta"), "missing_meta", **place),
        _build_violation(
            F.size(missing) > 0,
            "missing_keys",
            **place,
            detail=F.array_join(missing, ","),
        ),
    ]


def _build_violation(
    condition: Column, rule_name: str, **field_values: Column
) -> Column:
    field_values["rule_name"] = F.lit(rule_name)
    null_string = F.lit(None).cast("string")
    fields = ("model_name", "column_name", "rule_name", "detail")
    return F.when(
        condition,
        F.struct(
            *[field_values.get(field, null_string).alias(field) for field in fields]
        ),
    )


def _is_present_non_array(parent: Column, field: str) -> Column:
    return (
        J.get_elements(parent, field).isNull() & J.get_field(parent, field).isNotNull()
    )
