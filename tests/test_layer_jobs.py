import pytest
from assayer.monitoring.runs import summarize_reported_runs
from assayer.plans.run_log import append_run_summaries
from assayer.sources.tables import read_table, read_tables
from tests.helpers import (
    at,
    collect_sorted_rows,
)


def test_append_run_summaries_is_idempotent(spark, lake, small_dir):
    summaries_df = summarize_reported_runs(
        *read_tables(spark, small_dir, "load_runs", "task_attempts")
    )
    for batch_df in (summaries_df.where("sets_flag"), summaries_df, summaries_df):
        log_df = append_run_summaries(
            lake.table("log", day_column="logical_date"), batch_df
        )
    assert collect_sorted_rows(log_df, *summaries_df.columns) == collect_sorted_rows(
        summaries_df
    )
