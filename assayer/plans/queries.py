"""Queries that run each load job from a directory of input tables into a new lake and read back the results."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.predicates import is_finite
from assayer.model import BACKFILL_DAYS, FACT_COLUMNS, KEY, METRICS
from assayer.operators.incremental import upsert
from assayer.operators.staging import stage_silver, with_path_key, with_snapshot_fields
from assayer.plans.daily import LoadOptions, run_daily, run_load
from assayer.plans.repair import repair_gaps
from assayer.plans.run_log import mark_backfilled, with_backfill_state
from assayer.session import materialize
from assayer.sources.lake import Lake
from assayer.sources.lease import LakeBusy, writer_lease
from assayer.sources.tables import RUN_TIME, TODAY, read_table, read_tables
from assayer.sources.versioned import Table


def _count_by_day(table: Table) -> DataFrame:
    return (
        table.read()
        .groupBy(F.lit(table.version).alias("version"), "as_of_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("coin_id").alias("coin_count"),
        )
    )
