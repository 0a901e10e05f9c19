"""Entry points that run each report against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.reports import currencies, market, prices
from assayer.sources.tables import read_table


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price series for all coins, oldest first."""
    return prices.price_series(_read_gold(spark, data_dir))


def report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price report header, including its first coin and the date range in gold."""
    return prices.price_series_header(_read_gold(spark, data_dir))


def latest_coin_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked coin's latest price and its change over 1, 7 and 30 days."""
    return prices.latest_price_summary(
        _read_gold(spark, data_dir), read_table(spark, data_dir, "coins")
    )


def filled_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily series for charts, forward-filling gaps with the last usable price."""
    return prices.forward_filled_prices(_read_gold(spark, data_dir))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly OHLC candles."""
    return prices.ohlc_candles(_read_gold(spark, data_dir))


def rolling_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility for each coin."""
    return prices.rolling_metrics(_read_gold(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's maximum drawdown and recovery date."""
    return prices.max_drawdowns(_read_gold(spark, data_dir))


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each coin's price."""
    return prices.exponential_moving_averages(_read_gold(spark, data_dir))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by market cap each day, with market share and day-over-day rank change."""
    return market.cap_ranking(_read_gold(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(_read_gold(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cap-weighted market index, chain-linked daily as its constituents change."""
    return market.cap_weighted_index(_read_gold(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each coin's daily returns with those of the top 20 coins by market cap."""
    return market.leader_correlations(_read_gold(spark, data_dir))


def coin_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the daily market return."""
    return market.market_betas(_read_gold(spark, data_dir))


def currency_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes for every currency in the raw documents, in long format."""
    return currencies.quotes(read_table(spark, data_dir, "bronze_objects"))


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily exchange rates from the multi-currency prices in silver payloads."""
    return currencies.implied_rates(read_table(spark, data_dir, "silver_rows"))


def _read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gold_metrics")
