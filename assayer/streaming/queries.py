"""Queries that replay input tables through each streaming job, with restarts, and read back the stored output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from assayer.model import FACT_COLUMNS, FACT_SCHEMA
from assayer.operators.incremental import conform_to_schema
from assayer.sources.lake import Lake
from assayer.sources.tables import read_table
from assayer.streaming import audit, loads, runs, service
from assayer.streaming.inbox import replay


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows loaded from the bronze stream, each with its source object."""
    lake = _replay_stream(spark, data_dir, ["bronze_objects"], loads.bronze_to_silver)
    return lake.silver().read().select(*FACT_COLUMNS, "object_path", "landed_at")


def stream_silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit result for each date after streaming the silver rows."""
    return audit.open_daily_audit_table(
        _replay_stream(spark, data_dir, ["silver_rows"], audit.watch_silver)
    ).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly API health metrics: successes, throttling, errors, timeouts and latency."""
    return service.open_hourly_health_table(
        _replay_stream(spark, data_dir, ["api_responses"], service.watch_fetch_health)
    ).read()


def stream_coin_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest streamed price and its freshness lag."""
    return service.coin_freshness(
        _replay_stream(spark, data_dir, ["api_responses"], service.watch_coins)
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's bursts of failed requests from the response stream."""
    return service.failure_bursts(
        _replay_stream(spark, data_dir, ["api_responses"], service.watch_failures)
    )


def stream_gold_ready_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per run whose gold data is ready, from the run request and task attempt streams."""
    lake = _replay_stream(
        spark, data_dir, ["load_runs", "task_attempts"], runs.announce_gold
    )
    return runs.open_ready_events_table(lake).read()


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    job: Callable[..., DataStreamWriter],
) -> Lake:
    lake = Lake.in_scratch(spark)
    replay(spark, data_dir, tables, partial(job, lake))
    return lake
