"""Events that notify downstream consumers when a run's gold data is ready."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayer.functions.days import whole_seconds_between
from assayer.operators.incremental import upsert_by_order
from assayer.sources.lake import Lake
from assayer.sources.versioned import Table
from assayer.streaming.sinks import MicroBatch, build_lake_writer

_RUN_SCHEMA = "run_id bigint, coin_id string, logical_date date"


def open_ready_events_table(lake: Lake) -> Table:
    """Open the output table of :func:`announce_gold`, which has one event per run whose gold data is ready."""
    return lake.table(
        "gold_ready_events",
        f"{_RUN_SCHEMA}, ready_at timestamp, latency_seconds bigint",
        "logical_date",
    )


def announce_gold(lake: Lake, runs: DataFrame, attempts: DataFrame) -> DataStreamWriter:
    """Match run requests with their successful completeness checks, regardless of arrival order.

    The state store keeps each run's request and the distinct end times of its successful checks, so a micro-batch
    updates only its own runs. A late-arriving check with an earlier end time corrects the stored event.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.apply_once(
            open_ready_events_table(lake),
            lambda table: upsert_by_order(table, batch.rows, ["run_id"], ["ready_at"]),
        )

    requests_df = runs.select(
        "run_id", F.struct("coin_id", "logical_date", "triggered_at").alias("request")
    )
    completions_df = attempts.where(
        (F.col("stage_name") == "completeness") & (F.col("outcome") == "success")
    )
    ready_at = F.array_min(
        F.filter("ends", lambda ended_at: ended_at >= F.col("request.triggered_at"))
    )
    events_df = (
        requests_df.unionByName(
            completions_df.select("run_id", "ended_at"), allowMissingColumns=True
        )
        .groupBy("run_id")
        .agg(F.max("request").alias("request"), F.collect_set("ended_at").alias("ends"))
        .select("run_id", "request.*", ready_at.alias("ready_at"))
        .where(F.isnotnull("ready_at"))
        .withColumn(
            "latency_seconds", whole_seconds_between("triggered_at", "ready_at")
        )
        .drop("triggered_at")
    )
    return build_lake_writer(events_df, lake, "gold_ready", process_batch, "update")
