"""Streaming data quality audit of silver, aggregated by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayer.functions.predicates import any_null
from assayer.model import FACT_COLUMNS, KEY
from assayer.operators.calendar import collect_distinct_dates
from assayer.operators.checks import failed_checks, count_check_failures
from assayer.operators.incremental import append_new
from assayer.operators.staging import stage_silver
from assayer.quality.suites import SILVER_DAY_SUITE
from assayer.sources.lake import Lake
from assayer.sources.versioned import Table
from assayer.streaming.sinks import MicroBatch, build_lake_writer

_COUNT_COLUMNS = ["row_count", "null_rows", "negative_prices"]


def watch_silver(lake: Lake, silver: DataFrame) -> DataStreamWriter:
    """Incrementally update the audit result for each date.

    The state store tracks previously seen keys, so each micro-batch only adds its own counts to the daily totals
    and appends its duplicate keys to ``silver_repeated_keys``.
    """

    def process_batch(batch: MicroBatch) -> None:
        df = batch.rows.where(~F.col("sighting"))
        duplicate_count = F.sum(F.when(F.col("sighting"), -1).otherwise(1)).alias(
            "repeats"
        )
        duplicates_df = (
            batch.rows.where(~any_null(KEY))
            .groupBy(KEY)
            .agg(duplicate_count)
            .where("repeats > 0")
            .select(KEY)
        )
        duplicates_table = batch.apply_once(
            _open_duplicate_keys_table(lake),
            lambda table: append_new(table, duplicates_df, KEY),
        )
        totals_df = (
            duplicates_table.read(collect_distinct_dates(df, "as_of_date"))
            .groupBy("as_of_date")
            .count()
        )
        updates = [
            count_check_failures(df, SILVER_DAY_SUITE, ["as_of_date"]),
            totals_df.withColumnRenamed("count", "repeated_keys"),
        ]
        batch.apply_once(
            open_daily_audit_table(lake),
            lambda table: table.stage(_merge_audit_results(table.read(), *updates)),
        )

    facts_df = stage_silver(silver).select(FACT_COLUMNS)
    first_seen_df = facts_df.select(*KEY, F.lit(True).alias("sighting")).dropDuplicates(
        KEY
    )
    combined_df = facts_df.withColumn("sighting", F.lit(False)).unionByName(
        first_seen_df, allowMissingColumns=True
    )
    return build_lake_writer(combined_df, lake, "silver_audit", process_batch)


def open_daily_audit_table(lake: Lake) -> Table:
    """Open the output table of :func:`watch_silver`, which has one audit result per date."""
    count_columns_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return lake.table(
        "silver_day_verdicts",
        f"as_of_date date, {count_columns_ddl}, repeated_keys bigint, passed boolean",
    )


def _open_duplicate_keys_table(lake: Lake) -> Table:
    return lake.table(
        "silver_repeated_keys", "coin_id string, as_of_date date", "as_of_date"
    )


def _merge_audit_results(audit_df: DataFrame, *updates: DataFrame) -> DataFrame:
    """Merge results by date: sum the row counts and take the maximum duplicate key count, which is cumulative."""
    for update_df in updates:
        audit_df = audit_df.unionByName(update_df, allowMissingColumns=True)
    counts_df = audit_df.groupBy("as_of_date").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.max("repeated_keys").alias("repeated_keys"),
    )
    return counts_df.withColumn("passed", F.size(failed_checks(SILVER_DAY_SUITE)) == 0)
