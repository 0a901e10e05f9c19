"""Convert raw documents, API responses and silver files into typed rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions import json_values as J
from assayer.functions.paths import (
    extract_coin_from_path,
    extract_date_from_path,
    parse_bronze_key,
)
from assayer.functions.predicates import any_null
from assayer.functions.snapshots import metric_rejection_reason, snapshot_fields
from assayer.model import FACT_COLUMNS, KEY, METRICS

BRONZE_VIEW = "bronze_staging"
SILVER_VIEW = "silver_staging"
BRONZE_COLUMNS = [*KEY, "ingested_at", *METRICS, "payload"]

# Document fields required for loads and for audit-only reads, respectively.
LOAD_FIELDS = (*METRICS, "payload", "readable")
AUDIT_FIELDS = (*METRICS, "has_payload", "readable")


def with_path_key(objects: DataFrame) -> DataFrame:
    """Add the key columns parsed from ``object_path``. Missing, empty or invalid values become null."""
    return objects.withColumns(
        {
            "coin_id": extract_coin_from_path("object_path"),
            "as_of_date": extract_date_from_path("object_path", "date"),
        }
    )


def with_canonical_key(objects: DataFrame) -> DataFrame:
    """Add the key columns from canonical object paths. The date is null for any other path, including copies."""
    return objects.withColumns(dict(zip(KEY, parse_bronze_key("object_path"))))


def with_snapshot_fields(
    df: DataFrame, fields: Sequence[str], only_if: Column | None = None
) -> DataFrame:
    """Flatten each ``body`` into the requested :func:`~assayer.functions.snapshots.snapshot_fields`.

    Malformed documents never raise. Rows that do not satisfy ``only_if`` are not parsed and are treated as invalid.
    """
    parsed = J.with_parsed_json(
        df, "body" if only_if is None else F.when(only_if, F.col("body")), "document"
    )
    field_exprs = snapshot_fields("body", "document")
    return J.with_columns_evaluated_once(
        parsed, {name: field_exprs[name] for name in fields}
    ).drop("document")


def with_response_fields(
    responses: DataFrame, fields: Sequence[str], only_if: Column | bool = True
) -> DataFrame:
    """Flatten responses with :func:`with_snapshot_fields`. Only HTTP 200 responses are parsed."""
    return with_snapshot_fields(
        responses, fields, (F.col("http_status") == 200) & only_if
    )


def with_ingest_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``ingested_at``, set to ``now`` if given and to the query's current timestamp otherwise."""
    return df.withColumn("ingested_at", F.lit(now) if now else F.current_timestamp())


def stage_bronze(
    objects: DataFrame, now: datetime | None = None, fields: Sequence[str] = LOAD_FIELDS
) -> DataFrame:
    """Add the key, ingestion time and requested typed fields to each bronze object. No rows are dropped."""
    return with_ingest_time(with_snapshot_fields(with_path_key(objects), fields), now)


def object_rejection_reason() -> Column:
    """Return the first rejection reason for a staged bronze object, or null if it can be loaded."""
    return (
        F.when(any_null(KEY), "bad_path")
        .when(~F.col("readable"), "unreadable")
        .otherwise(metric_rejection_reason())
    )


def stage_silver(silver: DataFrame) -> DataFrame:
    """Fill null key columns from ``file_path`` and cast metrics to double. Stored key values take precedence."""
    return silver.withColumns(
        {
            "coin_id": F.coalesce("coin_id", extract_coin_from_path("file_path")),
            "as_of_date": F.coalesce(
                "as_of_date", extract_date_from_path("file_path", "as_of_date")
            ),
            **{metric: F.col(metric).cast("double") for metric in METRICS},
        }
    )


def register_staging_views(
    bronze: DataFrame, silver: DataFrame, now: datetime | None = None
) -> None:
    """Register the temporary views ``bronze_staging`` and ``silver_staging`` without materializing them."""
    # Use a plain projection so that column pruning skips the fields a query does not select.
    flattened = J.with_parsed_json(bronze, "body", "document").withColumns(
        snapshot_fields("body", "document")
    )
    with_ingest_time(with_path_key(flattened), now).select(
        BRONZE_COLUMNS
    ).createOrReplaceTempView(BRONZE_VIEW)
    stage_silver(silver).select(FACT_COLUMNS).createOrReplaceTempView(SILVER_VIEW)
