"""The input tables, each stored as ``<data_dir>/<name>.parquet`` and read with a declared schema."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from assayer.session import configure
from assayer.sources.file_trees import read_bronze_tree, read_silver_tree
from assayer.sources.files import HadoopFileStore
from assayer.sources.schemas import SCHEMAS

# Default date and run time for the built-in queries, set to when the input tables were recorded.
TODAY = date(2026, 3, 10)
RUN_TIME = datetime(2026, 3, 10, 6, tzinfo=timezone.utc)

# Tables that may instead be stored as one file per key, mapped to their top-level directory and reader.
_PARTITIONED_SOURCES = {
    "bronze_objects": ("bronze", read_bronze_tree),
    "silver_rows": ("silver", read_silver_tree),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory. Bronze and silver fall back to a key-partitioned layout."""
    configure(spark)
    if name in _PARTITIONED_SOURCES:
        (layer_dir, read_tree), store = _PARTITIONED_SOURCES[name], HadoopFileStore(
            spark, data_dir
        )
        if store.exists(layer_dir) and not store.exists(f"{name}.parquet"):
            return read_tree(spark, data_dir)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_validation_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the tables that validation rules and contracts can reference."""
    return {
        name: read_table(spark, data_dir, name)
        for name in ("api_responses", "silver_rows", "gold_metrics")
    }
