"""Reports on non-USD currencies, which appear in raw documents and payloads but not in the fact columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions import json_values as J
from assayer.functions.predicates import any_null
from assayer.functions.snapshots import USD_PATHS
from assayer.model import KEY, METRIC_FIELDS
from assayer.operators.ordering import with_median_input
from assayer.operators.staging import stage_silver, with_path_key
from assayer.session import materialize


def quotes(bronze_df: DataFrame) -> DataFrame:
    """Return price, market cap and volume per bronze object and currency, skipping objects with a null key."""
    currency_maps = {
        metric.removesuffix("_usd"): J.get_fields("document", f"market_data.{field}")
        for metric, field in METRIC_FIELDS.items()
    }
    currencies = F.array_distinct(
        F.concat(
            *[F.coalesce(F.map_keys(metric), F.array()) for metric in currency_maps]
        )
    )
    metric_cols = [
        J.number_or_quoted(F.try_element_at(metric, "currency")).alias(metric)
        for metric in currency_maps
    ]
    return (
        J.with_parsed_json(
            with_path_key(bronze_df).where(~any_null(KEY)), "body", "document"
        )
        .withColumns(currency_maps)
        .withColumn("currency", F.explode(currencies))
        .select("object_path", "currency", *KEY, *metric_cols)
    )


def implied_rates(silver_df: DataFrame) -> DataFrame:
    """Return the exact median, min and max implied exchange rate (price / USD price) per day and currency."""
    parsed_df = J.with_parsed_json(stage_silver(silver_df), "payload", "market_data")
    usd_price = J.number_or_quoted("market_data", USD_PATHS["price_usd"])
    prices = J.get_fields("market_data", METRIC_FIELDS["price_usd"])
    non_usd_df = (
        J.with_columns_evaluated_once(parsed_df, {"usd": usd_price})
        .where(F.isnotnull("as_of_date") & (F.col("usd") > 0))
        .select("as_of_date", "usd", F.explode(prices).alias("currency", "value"))
        .where(F.col("currency") != "usd")
    )
    valid_df = J.with_columns_evaluated_once(
        non_usd_df, {"price": J.number_or_quoted(F.col("value"))}
    ).where(F.col("price") > 0)
    rates_df = materialize(
        valid_df.select(
            "as_of_date", "currency", (F.col("price") / F.col("usd")).alias("rate")
        )
    )
    group_keys = ["as_of_date", "currency"]
    return (
        with_median_input(rates_df, "middle_rate", "rate", group_keys)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("quote_count"),
            F.median("middle_rate").alias("median_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )
