"""Detect silver-to-gold changes inside and outside the lookback window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_of
from assayer.model import KEY, LOOKBACK_DAYS, METRICS
from assayer.operators.calendar import max_date_subquery
from assayer.operators.checks import passes_checks
from assayer.operators.incremental import in_lookback
from assayer.operators.staging import stage_silver
from assayer.quality import suites


def get_pending_changes(
    silver_df: DataFrame, gold_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return inserts and updates from valid silver rows in the lookback window, with old and new values."""
    return _diff_silver_gold(silver_df, gold_df, in_lookback(gold_df, lookback_days))


def get_missed_rows(
    silver_df: DataFrame, gold_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Like :func:`get_pending_changes`, but for rows older than the lookback window."""
    return _diff_silver_gold(
        silver_df,
        gold_df,
        F.col("as_of_date") < F.date_sub(max_date_subquery(gold_df), lookback_days),
    )


def summarize_missed_changes(
    silver_df: DataFrame, gold_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each coin's changes older than the lookback window and compute the lookback needed to cover them."""
    summary_df = (
        get_missed_rows(silver_df, gold_df, lookback_days)
        .groupBy("coin_id")
        .agg(
            F.count_if(F.col("change_kind") == "insert").alias("missing_days"),
            F.count_if(F.col("change_kind") == "update").alias("changed_days"),
            F.min("as_of_date").alias("oldest_day"),
        )
    )
    return summary_df.withColumn(
        "lookback_needed", F.datediff(max_date_subquery(gold_df), "oldest_day")
    )


def _diff_silver_gold(
    silver_df: DataFrame, gold_df: DataFrame, date_filter: Column
) -> DataFrame:
    """Compare gold with the silver rows that pass the row-level checks and have a unique key."""
    valid_df = (
        stage_silver(silver_df)
        .where(date_filter)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("row_count"),
            *[F.max(metric).alias(metric) for metric in METRICS],
        )
        .where(
            (F.col("row_count") == 1) & passes_checks(suites.SILVER_SUITE.row_checks)
        )
    )
    old_cols, new_cols = (
        [f"{prefix}_{metric}" for metric in METRICS] for prefix in ("old", "new")
    )
    existing_df = (
        gold_df.where(date_filter)
        .select(*KEY, F.lit("update"), *METRICS)
        .toDF(*KEY, "change_kind", *old_cols)
    )
    is_unchanged = all_of(
        F.col(old_col).eqNullSafe(F.col(new_col))
        for old_col, new_col in zip(old_cols, new_cols)
    )
    return (
        valid_df.withColumnsRenamed(dict(zip(METRICS, new_cols)))
        .join(existing_df, KEY, "left")
        .where(~is_unchanged)
        .fillna({"change_kind": "insert"})
        .select(*KEY, "change_kind", *old_cols, *new_cols)
    )
