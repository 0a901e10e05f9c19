"""Monitor load runs against their plans: completeness, tasks to resume, SLA compliance and stage reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.days import utc_day, utc_time, whole_seconds_between
from assayer.operators.ordering import last_per_key
from assayer.operators.worklist import batch_numbers, plan_extent, plan_runs
from assayer.quality.completeness import first_shortfall

# The stages of a run, in order. Only the first has one task per batch.
STAGES = [
    "ingest",
    "bronze_audit",
    "silver_write",
    "silver_audit",
    "gold_build",
    "completeness",
]

# SLA: gold must be built by this UTC hour on its logical date.
DEADLINE_HOUR = 7

_TASK_KEY = ["run_id", "stage_name", "batch_no"]


def last_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt for each task, ordered by ``try_no`` and then ``attempt_id``."""
    projected = attempts.select(
        *_TASK_KEY, "try_no", "attempt_id", "outcome", "processed"
    )
    return last_per_key(projected, _TASK_KEY, ["try_no", "attempt_id"])


def summarize_reported_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare each run's plan with the processed day counts reported by its successful tasks.

    ``sets_flag`` marks a complete multi-day run, which finishes its coin's backfill.
    """

    def sum_processed(stage: str) -> Column:
        return F.sum(F.when(F.col("stage_name") == stage, F.col("processed")))

    reported_counts = (
        last_attempts(
            attempts.where(F.col("stage_name").isin("ingest", "silver_write"))
        )
        .where(F.col("outcome") == "success")
        .groupBy("run_id")
        .agg(
            sum_processed("ingest").alias("bronze_processed"),
            sum_processed("silver_write").alias("silver_processed"),
        )
    )
    shortfall = first_shortfall("bronze_processed", "silver_processed")
    return (
        plan_runs(runs)
        .select("run_id", "coin_id", "logical_date", *plan_extent())
        .join(reported_counts, "run_id", "left")
        .fillna(0, ["bronze_processed", "silver_processed"])
        .withColumn("event_name", shortfall.otherwise("run_completeness_ok"))
        .withColumn("sets_flag", shortfall.isNull() & (F.col("expected_dates") > 1))
    )


def tasks_to_resume(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the tasks to rerun: those that have not succeeded, plus all tasks in downstream stages."""
    batches = F.when(F.col("stage_no") == 0, batch_numbers()).otherwise(
        F.array(F.lit(None))
    )
    planned = (
        plan_runs(runs)
        .select(
            "run_id",
            "day_count",
            F.posexplode(F.lit(STAGES)).alias("stage_no", "stage_name"),
        )
        .select(
            "run_id", "stage_no", "stage_name", F.explode(batches).alias("batch_no")
        )
    )
    latest = last_attempts(attempts)
    tasks = planned.join(
        latest,
        [planned[column].eqNullSafe(latest[column]) for column in _TASK_KEY],
        "left",
    ).select(
        planned["*"],
        latest.outcome.alias("last_outcome"),
        (F.zeroifnull(latest.try_no) + 1).alias("next_try"),
    )
    is_unfinished = ~F.col("last_outcome").eqNullSafe("success")
    # Each window partition holds one run's planned tasks, regardless of the number of attempts.
    first_unfinished_stage = F.min(F.when(is_unfinished, F.col("stage_no"))).over(
        Window.partitionBy("run_id")
    )
    return (
        tasks.withColumn(
            "again", is_unfinished | (F.col("stage_no") > first_unfinished_stage)
        )
        .where("again")
        .select(*_TASK_KEY, "last_outcome", "next_try")
    )


def deadline_report(
    runs: DataFrame, attempts: DataFrame, deadline_hour: int = DEADLINE_HOUR
) -> DataFrame:
    """Count coins with on-time, late or missing gold builds per logical date, and report the maximum delay."""
    gold_builds = (
        attempts.where(
            (F.col("stage_name") == "gold_build") & (F.col("outcome") == "success")
        )
        .groupBy("run_id")
        .agg(F.min("ended_at").alias("ready_at"))
    )
    deadline = utc_time("logical_date", deadline_hour)
    is_late = F.col("ready_at") > deadline
    return (
        runs.join(gold_builds, "run_id", "left")
        .groupBy("logical_date", "coin_id")
        .agg(F.min("ready_at").alias("ready_at"))
        .groupBy("logical_date")
        .agg(
            F.count("*").alias("coins_due"),
            F.count_if(~is_late).alias("on_time"),
            F.count_if(is_late).alias("late"),
            F.count_if(F.isnull("ready_at")).alias("never_ready"),
            F.max(F.when(is_late, whole_seconds_between(deadline, "ready_at"))).alias(
                "worst_delay_seconds"
            ),
        )
    )


def stage_reliability(attempts: DataFrame) -> DataFrame:
    """Aggregate outcomes, retries and durations of deduplicated attempts per UTC day and stage."""
    outcome = F.col("outcome")
    duration_seconds = whole_seconds_between("started_at", "ended_at")
    return (
        attempts.select(
            "attempt_id", "stage_name", "try_no", "started_at", "ended_at", "outcome"
        )
        .distinct()
        .groupBy(utc_day("started_at").alias("started_on"), "stage_name")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("try_no") > 1).alias("retries"),
            F.count_if(outcome == "failed").alias("failed"),
            F.count_if(outcome == "running").alias("never_ended"),
            F.avg(F.when(outcome == "success", duration_seconds)).alias(
                "mean_success_seconds"
            ),
            F.zeroifnull(F.sum(F.when(outcome == "failed", duration_seconds))).alias(
                "seconds_lost"
            ),
        )
    )
