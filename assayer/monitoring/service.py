"""Quality and usage metrics for the history service, computed from its recorded responses.

Responses may be heavily skewed towards one coin or even one key, so everything here either
aggregates first or runs over evenly sized partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.days import utc_day
from assayer.functions.snapshots import metric_rejection_reason
from assayer.model import ARRIVAL_ORDER, KEY, METRICS
from assayer.operators.staging import with_response_fields

# 2**14 registers per sketch: 8 kB, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_scorecard(responses: DataFrame) -> DataFrame:
    """Summarize response quality per coin, including how many requested days have a loadable response."""
    classified = with_response_fields(responses, METRICS).select(
        *KEY,
        *ARRIVAL_ORDER,
        F.col("http_status").eqNullSafe(200).alias("answered"),
        metric_rejection_reason().isNull().alias("good"),
    )
    daily_stats = (
        classified.distinct()
        .groupBy(KEY)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~F.col("answered")).alias("failed_requests"),
            F.count_if(F.col("answered") & ~F.col("good")).alias("bad_documents"),
            F.bool_or("good").alias("ever_good"),
            F.min_by("good", F.struct(*ARRIVAL_ORDER)).alias("good_at_first"),
        )
    )
    return daily_stats.groupBy("coin_id").agg(
        *[
            F.sum(column).alias(column)
            for column in ("responses", "failed_requests", "bad_documents")
        ],
        F.count("*").alias("days_requested"),
        F.count_if("ever_good").alias("days_good"),
        F.count_if("good_at_first").alias("days_first_try"),
        (F.count_if("ever_good") / F.count("*")).alias("coverage"),
    )


def find_heavy_hitters(responses: DataFrame, min_share: float = 0.0003) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of all requests, with their exact counts."""
    counts = responses.groupBy(KEY).agg(F.count("*").alias("requests"))
    return counts.where(
        F.col("requests") >= min_share * responses.agg(F.count("*")).scalar()
    )


def daily_sketches(responses: DataFrame) -> DataFrame:
    """Build a bounded-size summary per UTC day: the row count and HyperLogLog sketches of coins and keys."""
    # Hash the inputs because a sketch accepts only one column and would skip an empty id.
    return responses.groupBy(utc_day("received_at").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("coin_id"), _HLL_LG_CONFIG_K).alias("coins"),
        F.hll_sketch_agg(F.xxhash64(*KEY), _HLL_LG_CONFIG_K).alias("keys"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct coins and keys per day, per month and overall, using only :func:`daily_sketches` output."""
    day = F.col("day").cast("string")
    periods = F.array(
        _period_struct("day", day),
        _period_struct("month", F.substring(day, 1, 7)),
        _period_struct("all", F.lit("all")),
    )
    return (
        sketches.select("*", F.inline(periods))
        .groupBy("period_kind", "period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("coin_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_estimate"),
        )
    )


def _period_struct(kind: str, label: Column) -> Column:
    return F.struct(F.lit(kind).alias("period_kind"), label.alias("period_label"))
