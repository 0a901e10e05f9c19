"""Recover from missed runs by backfilling only the days missing from gold."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from assayer.functions.snapshots import metric_rejection_reason
from assayer.model import KEY
from assayer.operators.checks import passes_checks
from assayer.operators.incremental import conform_to_schema
from assayer.operators.staging import (
    LOAD_FIELDS,
    with_canonical_key,
    with_ingest_time,
    with_snapshot_fields,
)
from assayer.operators.worklist import planned_days
from assayer.plans.bronze import ingest
from assayer.plans.gold import audited
from assayer.plans.silver import replace_keys
from assayer.quality import suites
from assayer.quality.series import find_gap_ranges
from assayer.session import materialize
from assayer.sources.lake import Lake, LoadResult
from assayer.sources.services import Service


def repair_gaps(
    lake: Lake, service: Service, end_date: date, now: datetime
) -> LoadResult:
    """Fetch each coin's missing days from its earliest gold date through ``end_date`` and append the valid rows.

    Each day is validated independently, no lookback window applies, and existing rows and files are left
    unchanged. Remaining gaps and their reasons are written to ``reports/open_gaps``.
    """
    gold = lake.gold()
    gaps = find_gap_ranges(gold.read(), end_date).select(
        "coin_id",
        F.col("gap_end").alias("newest_day"),
        F.col("missing_days").alias("day_count"),
    )
    ingest_result = ingest(lake, planned_days(materialize(gaps)), service, now)
    snapshots = with_snapshot_fields(
        with_canonical_key(ingest_result.batch.read()), LOAD_FIELDS
    )
    _, silver_batch = replace_keys(lake, with_ingest_time(snapshots, now))

    silver_df = silver_batch.read()
    is_valid = passes_checks(suites.SILVER_SUITE.row_checks)
    gold_batch = gold.stage(conform_to_schema(silver_df.where(is_valid), gold.schema))
    if gold_batch.days:
        gold = audited(gold.plus(gold_batch), gold_batch).publish()
    rejected_df = silver_df.where(~is_valid).select(
        *KEY, metric_rejection_reason().alias("reason")
    )
    return LoadResult(
        gold,
        gold_batch,
        lake.save("reports/open_gaps", ingest_result.left_out.unionByName(rejected_df)),
    )
