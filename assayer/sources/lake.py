"""The data lake: versioned tables stored under one root directory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assayer.model import FACT_SCHEMA
from assayer.session import configure, new_scratch_path
from assayer.sources.versioned import Table

LAYERS = ("bronze", "silver", "gold")

# Bronze stores each raw object with its path. as_of_date is parsed from the path, if present.
_BRONZE_SCHEMA = "object_path string, landed_at timestamp, body string, as_of_date date"

# Silver rows are stored and upserted by their folder key, which may differ from the row's own key columns.
# object_path and landed_at identify the source bronze object, when known.
_SILVER_SCHEMA = (
    f"file_path string, {FACT_SCHEMA}, ingested_at timestamp, payload string, "
    "object_path string, landed_at timestamp, folder_coin string, folder_day date"
)

_QUARANTINE_SCHEMA = (
    "object_path string, landed_at timestamp, body string, reason string"
)

_RUN_LOG_SCHEMA = (
    "run_id string, logical_date date, coin_id string, run_mode string, outcome string, "
    "failed_checks array<string>, expected_dates bigint, min_date date, max_date date, "
    "answered_days bigint, bronze_stored bigint, silver_stored bigint, verdict string"
)


class LoadResult(NamedTuple):
    """The result of a load: the published table, the loaded batch, and the excluded rows with their reasons."""

    table: Table
    batch: Table
    left_out: DataFrame


@dataclass(frozen=True)
class Lake:
    """Catalog of the tables under ``root``. Each call opens the latest version at the time of the call."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(
        self, name: str, schema: str = "", day_column: str | None = None
    ) -> Table:
        """Open a table by name. ``schema`` and ``day_column`` apply only until it is first published."""
        return Table.open(self.spark, f"{self.root}/{name}", schema, day_column)

    def bronze(self) -> Table:
        """Open the bronze table of raw documents."""
        return self.table("bronze", _BRONZE_SCHEMA, "as_of_date")

    def silver(self) -> Table:
        """Open the silver table of flattened documents and their audit payloads."""
        return self.table("silver", _SILVER_SCHEMA, "folder_day")

    def gold(self) -> Table:
        """Open the gold fact table, which has one row per coin and date."""
        return self.table("gold", FACT_SCHEMA, "as_of_date")

    def layer(self, name: str) -> Table:
        """Open one of the three :data:`LAYERS` by name."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}[name]()

    def quarantine(self) -> Table:
        """Open the table of bronze objects rejected from silver."""
        return self.table("quarantine", _QUARANTINE_SCHEMA)

    def run_log(self) -> Table:
        """Open the run log, which has one summary row per run and coin."""
        return self.table("run_log", _RUN_LOG_SCHEMA, "logical_date")

    def backfilled_coins(self) -> Table:
        """Open the table of coins whose initial backfill is complete."""
        return self.table("backfilled_coins", "coin_id string")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the published rows."""
        return self.table(name).stage(df).publish().read()
