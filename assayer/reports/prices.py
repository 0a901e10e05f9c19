"""Per-coin price time series reports.

Gold has one row per coin and day, so rows per coin are bounded by the date range. Each report shuffles them once.
A price is *usable* if it is finite and positive.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.days import (
    coin_history_window,
    previous_day_value,
    day_range_window,
)
from assayer.functions.predicates import usable_or_null, is_finite, is_usable
from assayer.model import KEY, METRICS
from assayer.operators.ordering import with_global_row_number


def price_series(gold_df: DataFrame) -> DataFrame:
    """Return all published prices with a global row number, ordered by date and then coin."""
    return with_global_row_number(
        gold_df.select(*KEY, "price_usd"), "row_no", ["as_of_date", "coin_id"]
    )


def price_series_header(gold_df: DataFrame) -> DataFrame:
    """Summarize the price series in one row: first coin, date range, row count and coin count."""
    coin_stats_df = gold_df.groupBy("coin_id").agg(
        F.min("as_of_date").alias("first_day"),
        F.max("as_of_date").alias("last_day"),
        F.count("*").alias("rows"),
    )
    return coin_stats_df.agg(
        F.min_by("coin_id", F.struct("first_day", "coin_id")).alias("coin_id"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.count("*").alias("coin_count"),
    )


def latest_price_summary(
    gold_df: DataFrame, coins_df: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return each tracked coin's latest row with a usable price, and its change over each horizon in calendar days."""
    price = F.col("price_usd")
    changes = {
        f"change_{days}d": price / F.max(price).over(day_range_window(-days, -days)) - 1
        for days in horizons
    }
    latest_df = (
        gold_df.where(is_usable("price_usd"))
        .withColumns(
            {
                **changes,
                "newest_day": F.max("as_of_date").over(Window.partitionBy("coin_id")),
            }
        )
        .where(F.col("as_of_date") == F.col("newest_day"))
        .select(*KEY, *METRICS, *changes)
    )
    return coins_df.select("coin_id", "symbol", "coin_name").join(
        latest_df, "coin_id", "left"
    )


def forward_filled_prices(gold_df: DataFrame) -> DataFrame:
    """Forward-fill each coin's daily price from its first usable price through its last row."""
    observation = F.when(is_usable("price_usd"), F.struct("as_of_date", "price_usd"))
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("as_of_date").over(coin_history_window()), 1), "as_of_date"
    )
    return (
        gold_df.select(
            *KEY,
            F.last(observation, ignorenulls=True)
            .over(coin_history_window())
            .alias("known"),
            fill_end_date.alias("until"),
        )
        .where(F.isnotnull("known"))
        .withColumn("as_of_date", F.explode(F.sequence("as_of_date", "until")))
        .select(
            *KEY,
            "known.price_usd",
            F.datediff("as_of_date", "known.as_of_date").alias("age_days"),
        )
    )


def ohlc_candles(
    gold_df: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate rows with usable prices into open, high, low, close and volume per coin and calendar period."""
    period_starts = [
        F.struct(
            F.lit(period).alias("period_kind"),
            F.trunc("as_of_date", period).alias("period_start"),
        )
        for period in periods
    ]
    volume = F.when(
        is_finite("volume_usd") & (F.col("volume_usd") >= 0), F.col("volume_usd")
    )
    return (
        gold_df.where(is_usable("price_usd"))
        .select("*", F.inline(F.array(period_starts)))
        .groupBy("coin_id", "period_kind", "period_start")
        .agg(
            F.min_by("price_usd", "as_of_date").alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            F.max_by("price_usd", "as_of_date").alias("close_usd"),
            F.count("*").alias("day_count"),
            F.sum(volume).alias("volume_usd"),
        )
    )


def rolling_metrics(gold_df: DataFrame) -> DataFrame:
    """Compute daily returns, plus moving averages and volatility over trailing calendar-day windows."""
    price = usable_or_null("price_usd")
    window_7d, window_30d = (day_range_window(1 - days, 0) for days in (7, 30))
    return gold_df.withColumn(
        "daily_return", price / previous_day_value(price) - 1
    ).select(
        *KEY,
        "daily_return",
        F.avg(price).over(window_7d).alias("mean_price_7d"),
        F.avg(price).over(window_30d).alias("mean_price_30d"),
        F.stddev_samp("daily_return").over(window_30d).alias("volatility_30d"),
    )


def max_drawdowns(gold_df: DataFrame) -> DataFrame:
    """Return each coin's maximum drawdown with its peak, trough and recovery dates."""
    # Negate the date so that ties on price or drawdown resolve to the earliest day.
    tiebreaker = (-F.unix_date("as_of_date")).alias("earliest")
    running_peak = F.max(F.struct("price_usd", tiebreaker, "as_of_date")).over(
        coin_history_window()
    )
    drawdown = (1 - F.col("price_usd") / F.col("peak.price_usd")).alias("depth")
    max_drawdown = F.max(F.struct(drawdown, tiebreaker, "as_of_date", "peak")).over(
        Window.partitionBy("coin_id")
    )

    trough = F.col("trough")
    has_drawdown = trough.depth > 0
    has_recovered = (F.col("as_of_date") > trough.as_of_date) & (
        F.col("price_usd") >= trough.peak.price_usd
    )
    return (
        gold_df.where(is_usable("price_usd"))
        .select(*KEY, "price_usd", running_peak.alias("peak"))
        .withColumn("trough", max_drawdown)
        .groupBy("coin_id")
        .agg(
            F.max(trough.depth).alias("max_drawdown"),
            F.min(F.when(has_drawdown, trough.peak.as_of_date)).alias("peak_day"),
            F.min(F.when(has_drawdown, trough.as_of_date)).alias("trough_day"),
            F.min(F.when(has_drawdown & has_recovered, F.col("as_of_date"))).alias(
                "recovery_day"
            ),
        )
    )


def exponential_moving_averages(
    gold_df: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages ``ema_<span>`` over each coin's full history of usable prices.

    Window functions cannot express this recurrence, so sorted partitions are streamed through pandas. Each
    batch is seeded with the previous batch's last averages, so a coin's history need not fit in memory.
    """
    ema_spans = {f"ema_{span}": span for span in spans}

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seed_rows = []
        for batch in batches:
            input_pdf = batch.assign(
                **dict.fromkeys(ema_spans, batch["price_usd"])
            ).drop(columns="price_usd")
            pdf = pd.concat([*seed_rows, input_pdf], ignore_index=True)
            coin_groups = pdf["coin_id"].ne(pdf["coin_id"].shift()).cumsum()
            for name, span in ema_spans.items():
                pdf[name] = (
                    pdf[name]
                    .groupby(coin_groups)
                    .ewm(span=span, adjust=False)
                    .mean()
                    .to_numpy()
                )
            yield pdf.iloc[len(seed_rows) :]
            seed_rows = [pdf.tail(1)]

    prices_df = gold_df.where(is_usable("price_usd")).select(*KEY, "price_usd")
    schema = ", ".join(
        ["coin_id string", "as_of_date date", *[f"{name} double" for name in ema_spans]]
    )
    return (
        prices_df.repartition("coin_id")
        .sortWithinPartitions(KEY)
        .mapInPandas(compute_emas, schema)
    )
