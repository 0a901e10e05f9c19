"""Time series checks on gold: gaps, low row counts, stale prices and spikes.

Gold has one row per coin and day, so the date range bounds the size of every window partition here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.days import (
    coin_history_window,
    previous_day_value,
    day_range_window,
)
from assayer.functions.numbers import median_of
from assayer.functions.predicates import is_usable
from assayer.model import KEY
from assayer.operators.calendar import build_date_spine, max_date_subquery


def find_gap_ranges(gold_df: DataFrame, last_day: date | None = None) -> DataFrame:
    """Find each coin's missing date ranges between its first day and ``last_day`` (default: gold's latest date)."""
    keys_df = gold_df.select(
        *KEY,
        (F.lit(last_day) if last_day else max_date_subquery(gold_df)).alias("last_day"),
    )
    gap_end = F.least(
        F.date_sub(F.lead("as_of_date").over(coin_history_window()), 1), "last_day"
    )
    return (
        keys_df.withColumn("gap_end", gap_end)
        .where(F.col("gap_end") > F.col("as_of_date"))
        .select(
            "coin_id",
            F.date_add("as_of_date", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "as_of_date").alias("missing_days"),
            (F.col("gap_end") == F.col("last_day")).alias("open_ended"),
        )
    )


def daily_row_counts(gold_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Count rows and added or dropped coins per calendar day, flagging days below half the trailing average."""
    counts_df = (
        gold_df.withColumn("stayed", previous_day_value("as_of_date").isNotNull())
        .groupBy("as_of_date")
        .agg(F.count("*").alias("row_count"), F.count_if("stayed").alias("stayed"))
    )
    date_window = Window.orderBy("as_of_date")
    baseline = F.avg("row_count").over(date_window.rowsBetween(-baseline_days, -1))
    daily_df = build_date_spine(gold_df).join(counts_df, "as_of_date", "left").fillna(0)
    return daily_df.select(
        "as_of_date",
        "row_count",
        (F.col("row_count") - F.col("stayed")).alias("coins_added"),
        (F.lag("row_count", default=0).over(date_window) - F.col("stayed")).alias(
            "coins_dropped"
        ),
        baseline.alias("baseline"),
        (F.col("row_count") < baseline / 2).eqNullSafe(True).alias("is_low"),
    )


def find_stale_prices(gold_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a coin has exactly the same usable price."""
    is_unchanged = F.col("price_usd").eqNullSafe(previous_day_value("price_usd"))
    return (
        gold_df.where(is_usable("price_usd"))
        .withColumn("starts", F.when(~is_unchanged, F.col("as_of_date")))
        .withColumn("first_day", F.max("starts").over(coin_history_window()))
        .groupBy("coin_id", "first_day")
        .agg(
            F.max("as_of_date").alias("last_day"),
            F.count("*").cast("int").alias("run_days"),
            F.max("price_usd").alias("price_usd"),
        )
        .where(F.col("run_days") >= min_days)
    )


def find_price_spikes(
    gold_df: DataFrame, factor: float = 3, radius_days: int = 3, min_neighbours: int = 3
) -> DataFrame:
    """Find usable prices more than ``factor`` times above or below the median of the coin's neighbouring days."""
    neighbour_prices = [
        F.collect_list("price_usd").over(day_range_window(start, end))
        for start, end in ((-radius_days, -1), (1, radius_days))
    ]
    price = F.col("price_usd")
    median = F.col("neighbour_median")
    return (
        gold_df.where(is_usable("price_usd"))
        .withColumn("neighbours", F.sort_array(F.concat(*neighbour_prices)))
        .select(
            *KEY,
            price,
            F.size("neighbours").alias("neighbour_count"),
            median_of(F.col("neighbours")).alias("neighbour_median"),
        )
        .where(
            (F.col("neighbour_count") >= min_neighbours)
            & ((price > median * factor) | (price < median / factor))
        )
        .withColumn("price_ratio", price / median)
    )
