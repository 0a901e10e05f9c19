"""Worklist and staging queries that run against a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.snapshots import is_malformed
from assayer.model import FACT_COLUMNS, KEY, METRICS
from assayer.operators import staging
from assayer.operators.incremental import in_lookback
from assayer.sources.tables import RUN_TIME, read_table, read_tables

_LAYERS_BY_DAY = f"""
    WITH both_layers AS (
        SELECT true AS in_bronze, as_of_date, coin_id, price_usd FROM {staging.BRONZE_VIEW}
        UNION ALL
        SELECT false, as_of_date, coin_id, price_usd FROM {staging.SILVER_VIEW}
    ), coin_days AS (
        SELECT in_bronze, as_of_date, coin_id, count(*) AS row_count,
               max(price_usd) FILTER (WHERE abs(price_usd) < double('inf')) AS max_price
        FROM both_layers GROUP BY ALL
    )
    SELECT as_of_date,
           sum(if(in_bronze, row_count, 0)) AS bronze_count,
           sum(if(in_bronze, 0, row_count)) AS silver_count,
           count(coin_id) FILTER (WHERE in_bronze) AS bronze_coins,
           count(coin_id) FILTER (WHERE NOT in_bronze) AS silver_coins,
           max(max_price) FILTER (WHERE in_bronze) AS bronze_max_price,
           max(max_price) FILTER (WHERE NOT in_bronze) AS silver_max_price
    FROM coin_days GROUP BY as_of_date
"""


def bronze_staging(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Parse each raw document into a typed row and flag the malformed ones."""
    objects = read_table(spark, data_dir, "bronze_objects")
    staged = staging.stage_bronze(objects, now, [*staging.LOAD_FIELDS, "metrics_given"])
    return staged.select(
        "object_path", *staging.BRONZE_COLUMNS, is_malformed().alias("malformed")
    )


def silver_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fact columns of each silver row, filling null keys from the file path."""
    return staging.stage_silver(read_table(spark, data_dir, "silver_rows")).select(
        FACT_COLUMNS
    )


def staging_views_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the bronze and silver staging views for daily row counts, coin counts and maximum prices."""
    staging.register_staging_views(
        *read_tables(spark, data_dir, "bronze_objects", "silver_rows")
    )
    return spark.sql(_LAYERS_BY_DAY)


def path_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key from each bronze object's path without reading the document."""
    return staging.with_path_key(read_table(spark, data_dir, "bronze_objects")).select(
        "object_path", *KEY
    )


def metric_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three USD metrics from each recorded response. Missing metrics are null."""
    responses = staging.with_response_fields(
        read_table(spark, data_dir, "api_responses"), METRICS
    )
    return responses.select("response_id", *KEY, *METRICS)


def payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each recorded response's full ``market_data`` as the JSON string stored in silver for auditing."""
    responses = staging.with_response_fields(
        read_table(spark, data_dir, "api_responses"), ["payload"]
    )
    return responses.select("response_id", *KEY, "payload")


def ingest_stamp(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return each bronze object's landing time and the ingestion time assigned by a load at ``now``."""
    return staging.with_ingest_time(
        read_table(spark, data_dir, "bronze_objects").drop("body"), now
    )


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows within the lookback window of the next incremental gold load."""
    silver, gold = read_tables(spark, data_dir, "silver_rows", "gold_metrics")
    return staging.stage_silver(silver).where(in_lookback(gold)).select(FACT_COLUMNS)
