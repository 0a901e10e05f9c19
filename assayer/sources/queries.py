"""Fetch and scan queries over a directory of input tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.json_values import with_parsed_json
from assayer.functions.paths import extract_coin_from_path, extract_date_from_path
from assayer.sources.lake import Lake
from assayer.sources.tables import RUN_TIME, TODAY, read_table


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze document's path, landing time, size and inferred schema (null for invalid JSON)."""
    parsed_df = with_parsed_json(
        read_table(spark, data_dir, "bronze_objects"), "body", "document"
    )
    return parsed_df.select(
        "object_path",
        "landed_at",
        F.octet_length("body").alias("size_bytes"),
        F.schema_of_variant("document").alias("inferred_schema"),
    )


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row as stored, with its file path and the partition key parsed from that path."""
    return read_table(spark, data_dir, "silver_rows").withColumns(
        {
            "folder_coin": extract_coin_from_path("file_path"),
            "folder_day": extract_date_from_path("file_path", "as_of_date"),
        }
    )
