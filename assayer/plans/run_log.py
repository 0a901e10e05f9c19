"""Persistent run state for a lake: run summaries and per-coin backfill flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators.incremental import append, append_new
from assayer.sources.lake import Lake
from assayer.sources.versioned import Table


def append_run_summaries(run_log: Table, summaries: DataFrame) -> DataFrame:
    """Append summaries that are not yet logged, matching on ``run_id`` and ``coin_id``, and return the full log."""
    return (
        append_new(run_log, summaries, ["logical_date", "run_id", "coin_id"])
        .publish()
        .read()
    )


def mark_backfilled(lake: Lake, coins: DataFrame) -> None:
    """Set the backfill flag for the given coins. Flags are never unset."""
    flags = lake.backfilled_coins()
    append(flags, coins.select("coin_id").subtract(flags.read())).publish()


def with_backfill_state(
    lake: Lake, df: DataFrame, ignoring: DataFrame | None = None
) -> DataFrame:
    """Add each coin's stored backfill flag as ``backfill_complete``. It is false for coins in ``ignoring``."""
    coins = lake.backfilled_coins().read()
    coins = coins if ignoring is None else coins.join(ignoring, "coin_id", "left_anti")
    flags = coins.withColumn("backfill_complete", F.lit(True))
    return df.join(flags, "coin_id", "left").fillna({"backfill_complete": False})
