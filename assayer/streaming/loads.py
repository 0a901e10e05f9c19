"""Streaming loads of silver and gold.

The target table acts as the state: an incoming row replaces the stored row for its key only if it ranks higher.
Arrival order and batch boundaries do not matter, late data is accepted, and only files with updated rows are rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayer.functions.snapshots import metric_rejection_reason
from assayer.model import ARRIVAL_ORDER, FACT_COLUMNS, KEY, LOOKBACK_DAYS, METRICS
from assayer.operators.incremental import append, upsert_by_order, get_lookback_cutoff
from assayer.operators.staging import (
    object_rejection_reason,
    stage_bronze,
    with_response_fields,
)
from assayer.plans.silver import FOLDER_KEY, file_by_key, newest_object_first
from assayer.sources.lake import Lake
from assayer.streaming.sinks import MicroBatch, build_lake_writer

_CUTOFF_METADATA_KEY = "gold_upsert_cutoff"


def bronze_to_silver(lake: Lake, objects: DataFrame) -> DataStreamWriter:
    """Upsert the latest valid object per key into silver, and quarantine invalid objects with a rejection reason."""
    latest_first = newest_object_first()

    def process_batch(batch: MicroBatch) -> None:
        valid_df, rejected_df = _split_valid_and_rejected(batch.rows)
        batch.apply_once(
            lake.silver(),
            lambda table: upsert_by_order(
                table, file_by_key(valid_df, table), FOLDER_KEY, latest_first
            ),
        )
        batch.apply_once(
            lake.quarantine(),
            lambda table: append(table, rejected_df.select(table.schema.names)),
        )

    checked_df = _nullify_valid_bodies(
        stage_bronze(objects).withColumn("reason", object_rejection_reason())
    )
    return build_lake_writer(checked_df, lake, "bronze_to_silver", process_batch)


def gold_upsert(
    lake: Lake, responses: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataStreamWriter:
    """Upsert the latest valid response per key into gold, adding ``received_at`` and ``response_id`` columns.

    The cutoff is pinned when the job is first set up. Responses for earlier dates and those that fail validation
    are written to ``rejected_responses`` with a reason.
    """

    def process_batch(batch: MicroBatch) -> None:
        valid_df, rejected_df = _split_valid_and_rejected(batch.rows)
        facts_df = valid_df.select(*FACT_COLUMNS, *ARRIVAL_ORDER)
        batch.apply_once(
            lake.gold(),
            lambda table: upsert_by_order(
                table, facts_df, KEY, ARRIVAL_ORDER, last=True
            ),
        )
        batch.apply_once(
            lake.table("rejected_responses"),
            lambda table: append(table, rejected_df.drop(*METRICS)),
        )

    is_before_cutoff = F.col("as_of_date") < _get_pinned_cutoff(lake, lookback_days)
    reason = (
        F.when(is_before_cutoff, "too_old")
        .when(~F.col("http_status").eqNullSafe(200), "failed_request")
        .when(~F.col("valid_json"), "invalid_json")
        .otherwise(metric_rejection_reason())
    )
    parsed_df = with_response_fields(
        responses, [*METRICS, "valid_json"], only_if=~is_before_cutoff
    )
    checked_df = parsed_df.select(*responses.columns, *METRICS, reason.alias("reason"))
    return build_lake_writer(
        _nullify_valid_bodies(checked_df), lake, "gold_upsert", process_batch
    )


def _get_pinned_cutoff(lake: Lake, lookback_days: int) -> date:
    gold = lake.gold()
    if _CUTOFF_METADATA_KEY not in gold.notes:
        gold = gold.publish(
            **{
                _CUTOFF_METADATA_KEY: get_lookback_cutoff(
                    gold, lookback_days
                ).isoformat()
            }
        )
    return date.fromisoformat(gold.notes[_CUTOFF_METADATA_KEY])


def _nullify_valid_bodies(df: DataFrame) -> DataFrame:
    return df.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def _split_valid_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(F.isnull("reason")), df.where(F.isnotnull("reason"))
