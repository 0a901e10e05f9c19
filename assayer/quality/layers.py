"""Per-layer audits and cross-layer reconciliation."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.json_values import number_or_quoted, with_parsed_json
from assayer.functions.predicates import all_of, any_null, any_of
from assayer.functions.snapshots import USD_PATHS
from assayer.model import KEY, METRICS
from assayer.operators.checks import audit, failing_rows, require_checks_passed
from assayer.operators.staging import (
    AUDIT_FIELDS,
    stage_bronze,
    stage_silver,
    with_path_key,
)
from assayer.quality import suites


def audit_bronze(objects: DataFrame, now: datetime | None = None) -> DataFrame:
    """Run the bronze checks: readable documents, seven required columns and one object per key."""
    return audit(stage_bronze(objects, now, AUDIT_FIELDS), suites.BRONZE_SUITE)


def audit_silver(silver: DataFrame) -> DataFrame:
    """Run the silver checks: five required columns, a unique key and no negative prices."""
    return audit(stage_silver(silver), suites.SILVER_SUITE)


def audit_gold(gold: DataFrame) -> DataFrame:
    """Run the gold checks: a non-null, unique key."""
    return audit(gold, suites.GOLD_SUITE)


def audit_layers(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Run every layer's checks and add a ``layer`` column. ``landed`` is bronze with landing time as ingestion time."""
    landed_df = stage_bronze(bronze, fields=["has_payload"]).withColumn(
        "ingested_at", F.col("landed_at")
    )
    results = {
        "landed": audit(landed_df, suites.LANDED_SUITE),
        "bronze": audit_bronze(bronze),
        "silver": audit_silver(silver),
        "gold": audit_gold(gold),
    }
    return reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias("layer"), "*") for name, df in results.items()],
    )


def silver_failures(silver: DataFrame) -> DataFrame:
    """Return the silver rows that fail row-level checks, including advisory checks."""
    failures_df = failing_rows(
        stage_silver(silver),
        [*suites.SILVER_SUITE.row_checks, *suites.SILVER_ADVISORY_CHECKS],
    )
    bad_value = F.coalesce(
        *[F.when(F.col("subject") == metric, F.col(metric)) for metric in METRICS]
    )
    is_advisory = any_of(
        (F.col("check_name") == check.name) & (F.col("subject") == check.subject)
        for check in suites.SILVER_ADVISORY_CHECKS
    )
    return failures_df.select(
        "file_path",
        *KEY,
        "check_name",
        "subject",
        bad_value.alias("bad_value"),
        (~is_advisory).alias("blocking"),
    )


def find_duplicate_keys(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each layer's duplicate keys with their row count, file count and first file path."""
    bronze_keys_df = with_path_key(bronze).select(
        F.lit("bronze").alias("layer"), *KEY, F.col("object_path").alias("path")
    )
    return (
        bronze_keys_df.union(
            stage_silver(silver).select(F.lit("silver"), *KEY, "file_path")
        )
        .groupBy("layer", *KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("path").alias("file_count"),
            F.min("path").alias("first_path"),
        )
        .where((F.col("row_count") > 1) & ~any_null(KEY))
    )


def freshness(gold: DataFrame, coins: DataFrame, expected_day: date) -> DataFrame:
    """Check whether gold has reached ``expected_day``: one row for the table and one per tracked or stored coin."""
    tracked_df = coins.select("coin_id", F.lit(None).cast("date"))
    latest_date = F.max("as_of_date").alias("newest_day")
    coin_level_df = (
        gold.select(KEY)
        .union(tracked_df)
        .groupBy(F.lit("coin").alias("check_scope"), "coin_id")
        .agg(latest_date)
    )
    table_level_df = gold.agg(latest_date).select(
        F.lit("table"), F.lit(None), "newest_day"
    )
    lag_days = F.datediff(F.lit(expected_day), "newest_day")
    return coin_level_df.union(table_level_df).withColumns(
        {
            "days_behind": F.when(lag_days < 0, 0).otherwise(lag_days),
            "fresh": (lag_days <= 0).eqNullSafe(True),
        }
    )


def require_fresh_table(results: DataFrame) -> None:
    """Raise unless the table-level :func:`freshness` check passed. Coin-level results are ignored."""
    require_checks_passed(
        results.where(F.col("check_scope") == "table"),
        "The freshness check",
        verdict="fresh",
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return each key's row count per layer and its reconciliation status between adjacent layers.

    The layers are unioned and aggregated once, which takes one shuffle and no join.
    """
    layers = {
        "bronze": stage_bronze(bronze, fields=METRICS),
        "silver": stage_silver(silver),
        "gold": gold,
    }
    unioned_df = reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("layer"), *KEY, *METRICS)
            for name, df in layers.items()
        ],
    )
    # Values are compared only when a layer has one row for the key, so max() returns that row's value.
    per_key_df = unioned_df.groupBy(KEY).agg(
        *[
            F.count_if(F.col("layer") == layer).alias(f"{layer}_count")
            for layer in layers
        ],
        *[
            F.max(F.when(F.col("layer") == layer, F.col(metric))).alias(
                f"{layer}_{metric}"
            )
            for layer in layers
            for metric in METRICS
        ],
    )
    count_cols = [f"{layer}_count" for layer in layers]
    return per_key_df.where(~any_null(KEY)).select(
        *KEY,
        *count_cols,
        _compare_layers("bronze", "silver"),
        _compare_layers("silver", "gold"),
    )


def find_payload_mismatches(silver: DataFrame) -> DataFrame:
    """Return each stored metric that differs from the value in its row's payload."""
    value_pairs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("stored_value"),
            number_or_quoted("market_data", path).alias("payload_value"),
        )
        for metric, path in USD_PATHS.items()
    ]
    comparison_df = with_parsed_json(silver, "payload", "market_data").select(
        "file_path", F.inline(F.array(value_pairs))
    )
    return comparison_df.where(
        ~F.col("stored_value").eqNullSafe(F.col("payload_value"))
    )


def _compare_layers(source: str, target: str) -> Column:
    source_count = F.col(f"{source}_count")
    target_count = F.col(f"{target}_count")
    metrics_match = all_of(
        F.col(f"{source}_{metric}").eqNullSafe(F.col(f"{target}_{metric}"))
        for metric in METRICS
    )
    return (
        F.when(source_count + target_count == 0, "absent")
        .when(target_count == 0, "source_only")
        .when(source_count == 0, "target_only")
        .when(F.greatest(source_count, target_count) > 1, "repeated")
        .when(metrics_match, "equal")
        .otherwise("different")
        .alias(f"{source}_to_{target}")
    )
