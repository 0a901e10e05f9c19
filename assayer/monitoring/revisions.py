"""Revision history and point-in-time lookups for snapshots restated by the API.

These queries process each key's responses in arrival order. They use balanced range partitions instead of
per-key windows to avoid skew, because the most requested coin can account for a large share of all responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.days import utc_day
from assayer.functions.predicates import any_null
from assayer.model import ARRIVAL_ORDER, KEY, LOOKBACK_DAYS, METRICS
from assayer.operators.ordering import (
    range_partition_sorted,
    with_earlier_max,
    with_earlier_sum,
    with_previous,
)
from assayer.operators.staging import with_response_fields


def revision_history(responses: DataFrame) -> DataFrame:
    """Return one row per snapshot version, with its validity interval and response count.

    A response starts a new version if any metric differs from the previous response.
    """
    complete = with_response_fields(responses, METRICS).where(~any_null(METRICS))
    lagged = _with_previous_values(complete, METRICS)
    is_new_version = ~F.col("previous").eqNullSafe(F.struct(*METRICS))
    flagged = lagged.withColumn("opens", is_new_version.cast("int"))
    versioned = with_earlier_sum(
        flagged, "opened_before", F.col("opens"), KEY, ARRIVAL_ORDER
    )

    # Emit each response for its own version and, if it starts that version, also for the previous one to close it.
    response_version = F.col("opened_before") + F.col("opens")
    affected_versions = F.sequence(
        F.greatest("opened_before", F.lit(1)), response_version
    )
    in_version = F.col("version_no") == response_version
    return (
        versioned.withColumn(
            "version_no", F.explode(affected_versions.cast("array<int>"))
        )
        .groupBy(*KEY, "version_no")
        .agg(
            *[
                F.max(F.when(in_version, F.col(metric))).alias(metric)
                for metric in METRICS
            ],
            F.min("received_at").alias("valid_from"),
            F.max(F.when(~in_version, F.col("received_at"))).alias("valid_to"),
            F.count_if(in_version).alias("response_count"),
        )
    )


def correction_lags(
    responses: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count price corrections by the lag in days between ``as_of_date`` and their arrival."""
    lags = (
        _with_previous_values(_filter_priced_responses(responses), ["price_usd"])
        .where(F.col("price_usd") != F.col("previous.price_usd"))
        .groupBy(F.datediff(utc_day("received_at"), "as_of_date").alias("lag_days"))
        .agg(
            F.count("*").alias("corrections"), F.count_distinct(*KEY).alias("key_count")
        )
    )
    # The unpartitioned windows are safe: there is one row per lag, so the date range bounds their size.
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags.withColumns(
        {
            "cumulative_share": F.sum("corrections").over(cumulative_window)
            / F.sum("corrections").over(total_window),
            "within_lookback": F.col("lag_days") <= lookback_days,
        }
    )


def get_prices_as_of_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest known price for each run's coin as of the run's trigger time.

    This as-of join avoids generating run-response pairs by unioning both into one timeline per coin. Each run takes
    the preceding response with the latest ``as_of_date``, then latest arrival. On timestamp ties, responses sort first.
    """
    quote = F.struct("as_of_date", *ARRIVAL_ORDER, "price_usd")
    arrivals = (
        _filter_priced_responses(responses)
        .groupBy("coin_id", F.col("received_at").alias("at"))
        .agg(F.max(quote).alias("quote"))
    )
    triggers = runs.select("coin_id", F.col("triggered_at").alias("at"), "run_id")
    timeline = range_partition_sorted(
        arrivals.unionByName(triggers, allowMissingColumns=True),
        ["coin_id", "at", "run_id"],
    )
    with_latest_quote = with_earlier_max(
        timeline, "known", F.col("quote"), ["coin_id"], ["at", "run_id"]
    )
    return with_latest_quote.where(F.isnotnull("run_id")).select(
        "run_id", "coin_id", "known.response_id", "known.as_of_date", "known.price_usd"
    )


def _filter_priced_responses(responses: DataFrame) -> DataFrame:
    return with_response_fields(responses, ["price_usd"]).where(F.col("price_usd") >= 0)


def _with_previous_values(responses: DataFrame, value_cols: list[str]) -> DataFrame:
    partitioned = range_partition_sorted(
        responses.select(*KEY, *ARRIVAL_ORDER, *value_cols).distinct(),
        KEY + ARRIVAL_ORDER,
    )
    return with_previous(
        partitioned, "previous", F.struct(*value_cols), KEY, ARRIVAL_ORDER
    )
