"""Audit queries over a directory of input tables.

Use ``operators.checks.require_checks_passed`` to enforce a result as a quality gate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assayer.model import FACT_COLUMNS
from assayer.operators.checks import failing_rows, not_negative
from assayer.operators.staging import stage_silver
from assayer.quality import census, changes, layers, mirrors, profiles, rules, series
from assayer.sources.lake import Lake
from assayer.sources.tables import read_validation_tables, read_table, read_tables


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per bronze check over the whole layer. Any failure blocks a strict silver load."""
    return layers.audit_bronze(read_table(spark, data_dir, "bronze_objects"))


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per silver check over the whole layer. Any failure blocks a strict gold load."""
    return layers.audit_silver(read_table(spark, data_dir, "silver_rows"))


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per check in every layer, including gold and the landed source."""
    return layers.audit_layers(
        *read_tables(spark, data_dir, "bronze_objects", "silver_rows", "gold_metrics")
    )


def check_min_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full silver rows with a negative price. Any such row blocks its coin from loading into gold."""
    silver_df = stage_silver(read_table(spark, data_dir, "silver_rows"))
    return failing_rows(silver_df, not_negative("price_usd")).select(FACT_COLUMNS)


def silver_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows that fail each not-null or lower-bound check."""
    return layers.silver_failures(read_table(spark, data_dir, "silver_rows"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (coin, day) keys in bronze or silver, with the first file path for each."""
    return layers.find_duplicate_keys(
        *read_tables(spark, data_dir, "bronze_objects", "silver_rows")
    )


def gold_freshness(
    spark: SparkSession, data_dir: str, expected_day: date = date(2026, 2, 26)
) -> DataFrame:
    """Check whether gold has reached ``expected_day``, at table level and per coin."""
    return layers.freshness(
        *read_tables(spark, data_dir, "gold_metrics", "coins"), expected_day
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every key across the layers, showing where rows were lost, duplicated or changed."""
    return layers.reconcile_layers(
        *read_tables(spark, data_dir, "bronze_objects", "silver_rows", "gold_metrics")
    )


def payload_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver metrics that do not match the payload stored in the same row."""
    return layers.find_payload_mismatches(read_table(spark, data_dir, "silver_rows"))


def rule_driven_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in ``check_rules``."""
    results_df = rules.apply_rules(
        read_table(spark, data_dir, "check_rules"),
        read_validation_tables(spark, data_dir),
    )
    return results_df.select("rule_id", "failures", "verdict")


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending gold inserts and updates from valid silver rows in the lookback window."""
    return changes.get_pending_changes(
        *read_tables(spark, data_dir, "silver_rows", "gold_metrics")
    )


def lookback_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that need a full refresh because their history or corrections predate the lookback window."""
    return changes.summarize_missed_changes(
        *read_tables(spark, data_dir, "silver_rows", "gold_metrics")
    )


def gold_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each coin's published series."""
    return series.find_gap_ranges(read_table(spark, data_dir, "gold_metrics"))


def daily_row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold rows per day, flagging days with far fewer coins than the previous week's average."""
    return series.daily_row_counts(read_table(spark, data_dir, "gold_metrics"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale feeds that report the same price on three or more consecutive days."""
    return series.find_stale_prices(read_table(spark, data_dir, "gold_metrics"))


def price_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that pass the non-negative check but are outliers among the coin's neighbouring days."""
    return series.find_price_spikes(read_table(spark, data_dir, "gold_metrics"))


def mirrored_feed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coin ids linked, directly or transitively, by identical metrics on five or more days."""
    return mirrors.find_mirrored_groups(read_table(spark, data_dir, "gold_metrics"))


def metric_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each gold metric across coins."""
    return profiles.daily_quantiles(read_table(spark, data_dir, "gold_metrics"))


def sampled_bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the null rate of each bronze metric from a saved, deterministic sample."""
    objects_df = read_table(spark, data_dir, "bronze_objects")
    object_count = objects_df.count()
    sample_df = Lake.in_scratch(spark).save(
        "reports/bronze_sample", profiles.sample_objects(objects_df, object_count)
    )
    return profiles.compute_null_rates(sample_df, object_count)


def bronze_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and type in the raw documents and when it appeared, to reveal schema drift."""
    return census.profile_json_fields(read_table(spark, data_dir, "bronze_objects"))
