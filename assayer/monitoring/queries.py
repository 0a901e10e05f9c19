"""Monitoring queries for load runs and the history API, each reading from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.monitoring import revisions, runs, service
from assayer.plans.run_log import append_run_summaries, mark_backfilled
from assayer.sources.lake import Lake
from assayer.sources.tables import read_table, read_tables


def run_summary_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log of reported versus planned counts per run, and flag completed backfills."""
    lake = Lake.in_scratch(spark)
    summaries = runs.summarize_reported_runs(
        *read_tables(spark, data_dir, "load_runs", "task_attempts")
    )
    log = append_run_summaries(
        lake.table("reported_runs", day_column="logical_date"), summaries
    )
    mark_backfilled(lake, log.where("sets_flag"))
    count_cols = ["expected_dates", "bronze_processed", "silver_processed"]
    return log.select(
        "run_id", "event_name", *count_cols, "min_date", "max_date", "sets_flag"
    )


def run_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches and stages to rerun for stopped or failed runs."""
    return runs.tasks_to_resume(
        *read_tables(spark, data_dir, "load_runs", "task_attempts")
    )


def gold_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily compliance with the gold layer's 07:00 UTC SLA."""
    return runs.deadline_report(
        *read_tables(spark, data_dir, "load_runs", "task_attempts")
    )


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, hangs, retries and the resulting time lost, per stage and day."""
    return runs.stage_reliability(read_table(spark, data_dir, "task_attempts"))


def run_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known price for each run's coin as of the run's trigger time."""
    return revisions.get_prices_as_of_runs(
        *read_tables(spark, data_dir, "load_runs", "api_responses")
    )


def snapshot_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each snapshot with its validity interval."""
    return revisions.revision_history(read_table(spark, data_dir, "api_responses"))


def correction_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of price correction lags and the share within the lookback window."""
    return revisions.correction_lags(read_table(spark, data_dir, "api_responses"))


def coin_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin's requested days that got a loadable response, overall and on the first attempt."""
    return service.build_scorecard(read_table(spark, data_dir, "api_responses"))


def most_refetched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot keys that are fetched often enough to drain the API quota."""
    heavy_hitters = service.find_heavy_hitters(
        read_table(spark, data_dir, "api_responses")
    )
    return heavy_hitters.withColumnRenamed("requests", "request_estimate")


def distinct_key_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct coins and keys requested per day, per month and overall from stored daily sketches."""
    sketches = service.daily_sketches(read_table(spark, data_dir, "api_responses"))
    return service.roll_up_sketches(
        Lake.in_scratch(spark).save("request_sketches", sketches)
    )
