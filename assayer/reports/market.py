"""Reports that compare coins with each other and with the market as a whole.

The row count per day grows with the number of coins, so no job here shuffles a whole day into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.days import previous_day_value
from assayer.functions.numbers import clamp
from assayer.functions.predicates import usable_or_null, is_usable
from assayer.model import KEY
from assayer.operators.calendar import build_date_spine, max_date_subquery
from assayer.operators.ordering import range_partition_sorted, with_earlier_sum

# A daily price move larger than this factor is treated as a data error.
_MAX_PLAUSIBLE_PRICE_RATIO = 3


def daily_returns(gold_df: DataFrame) -> DataFrame:
    """Compute day-over-day returns from usable prices, with a ``plausible`` flag and ``previous_cap``."""
    price = F.col("price_usd")
    previous_price = F.col("previous_price")
    return (
        gold_df.where(is_usable("price_usd"))
        .withColumns(
            {
                "previous_price": previous_day_value(price),
                "previous_cap": previous_day_value(usable_or_null("market_cap_usd")),
            }
        )
        .where(previous_price.isNotNull())
        .select(
            *KEY,
            (price / previous_price - 1).alias("daily_return"),
            (
                F.greatest(price, previous_price)
                <= _MAX_PLAUSIBLE_PRICE_RATIO * F.least(price, previous_price)
            ).alias("plausible"),
            "previous_cap",
        )
    )


def cap_ranking(gold_df: DataFrame) -> DataFrame:
    """Return each coin's daily market cap rank, market share and day-over-day rank change."""
    # Negate the market cap so that an ascending sort puts the largest first.
    caps_df = gold_df.where(is_usable("market_cap_usd")).select(
        *KEY, (-F.col("market_cap_usd")).alias("level")
    )
    partitioned_df = range_partition_sorted(caps_df, ["as_of_date", "level", "coin_id"])
    running_counts_df = with_earlier_sum(
        partitioned_df, "ahead", F.lit(1), ["as_of_date"], ["level", "coin_id"]
    )
    running_counts_df = with_earlier_sum(
        running_counts_df, "tied_ahead", F.lit(1), ["as_of_date", "level"], ["coin_id"]
    )
    totals_df = partitioned_df.groupBy("as_of_date").agg(F.sum("level").alias("total"))
    # The totals have one row per day, so they are small enough to broadcast.
    ranked_df = running_counts_df.join(F.broadcast(totals_df), "as_of_date").select(
        *KEY,
        (F.col("ahead") - F.col("tied_ahead") + 1).alias("cap_rank"),
        (F.col("level") / F.col("total")).alias("market_share"),
    )
    return ranked_df.withColumn(
        "rank_change", previous_day_value("cap_rank") - F.col("cap_rank")
    )


def top_movers(gold_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each day.

    Spark applies the rank limit within each task first, so only candidate rows are shuffled.
    """
    rank_window = Window.partitionBy("as_of_date", "direction").orderBy(
        F.abs("daily_return").desc(), "coin_id"
    )
    return (
        daily_returns(gold_df)
        .where(F.col("daily_return") != 0)
        .withColumn(
            "direction", F.when(F.col("daily_return") > 0, "gain").otherwise("loss")
        )
        .select(
            "as_of_date",
            "direction",
            F.row_number().over(rank_window).alias("place"),
            "coin_id",
            "daily_return",
        )
        .where(F.col("place") <= top_n)
    )


def cap_weighted_index(gold_df: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compound daily market returns, weighted by previous-day market cap, into an index level."""
    constituents_df = daily_returns(gold_df).where(
        F.col("plausible") & F.isnotnull("previous_cap")
    )
    daily_df = constituents_df.groupBy("as_of_date").agg(
        F.count("*").alias("member_count"),
        (
            F.sum(F.col("daily_return") * F.col("previous_cap")) / F.sum("previous_cap")
        ).alias("market_return"),
    )
    # The unpartitioned window is safe because the aggregation leaves only one row per day.
    growth = F.product(1 + F.col("market_return")).over(Window.orderBy("as_of_date"))
    return (
        build_date_spine(gold_df)
        .join(daily_df, "as_of_date", "left")
        .fillna(0)
        .withColumn("index_level", base_level * growth)
    )


def leader_correlations(
    gold_df: DataFrame, leader_count: int = 20, min_days: int = 30
) -> DataFrame:
    """Correlate each coin's plausible returns with those of the top coins by market cap on the latest date."""
    leaders_df = (
        gold_df.where(
            is_usable("market_cap_usd")
            & (F.col("as_of_date") == max_date_subquery(gold_df))
        )
        .orderBy(F.desc("market_cap_usd"), "coin_id")
        .limit(leader_count)
        .select("coin_id")
    )
    leader_returns_df = _plausible_returns(
        gold_df.join(F.broadcast(leaders_df), "coin_id", "left_semi")
    )
    # Order each pair by coin ID so that corr(a, b) exactly equals corr(b, a) when both coins are leaders.
    coin_return = F.col("daily_return")
    leader_return = F.col("leader_return")
    coin_first = F.col("coin_id") < F.col("leader_id")
    ordered_pair = {
        "x": F.when(coin_first, coin_return).otherwise(leader_return),
        "y": F.when(coin_first, leader_return).otherwise(coin_return),
    }
    # Broadcast the leader returns (at most leader_count rows per day) to preserve the window's partitioning by coin.
    return (
        _plausible_returns(gold_df)
        .join(
            F.broadcast(
                leader_returns_df.toDF("leader_id", "as_of_date", "leader_return")
            ),
            "as_of_date",
        )
        .where(F.col("coin_id") != F.col("leader_id"))
        .withColumns(ordered_pair)
        .groupBy("coin_id", "leader_id")
        .agg(
            F.count("*").alias("common_days"),
            _correlation("x", "y").alias("correlation"),
        )
        .where(F.col("common_days") >= min_days)
    )


def market_betas(gold_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a least-squares regression of each coin's plausible returns on the equal-weighted market return."""
    returns_df = _plausible_returns(gold_df)
    market_df = returns_df.groupBy("as_of_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    slope = F.try_divide(
        F.covar_pop("daily_return", "market_return"), F.var_pop("market_return")
    )
    beta = F.when(_has_variance("market_return"), slope)
    # The market returns have one row per day, so they are small enough to broadcast.
    return (
        returns_df.join(F.broadcast(market_df), "as_of_date")
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("return_days"),
            beta.alias("beta"),
            (F.avg("daily_return") - beta * F.avg("market_return")).alias("alpha"),
            F.pow(_correlation("daily_return", "market_return"), 2).alias("r_squared"),
        )
        .where(F.col("return_days") >= min_days)
    )


def _plausible_returns(gold_df: DataFrame) -> DataFrame:
    return daily_returns(gold_df).where("plausible").select(*KEY, "daily_return")


def _has_variance(column: str) -> Column:
    # Compare min and max, since floating-point error can give a constant column a tiny nonzero variance.
    return F.min(column) < F.max(column)


def _correlation(left: str, right: str) -> Column:
    pearson = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(_has_variance(left) & _has_variance(right), clamp(pearson, -1, 1))
