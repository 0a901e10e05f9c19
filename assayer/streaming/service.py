"""Streaming monitors for the history service. Each writes its results to a lake table.

There is no watermark, so the two jobs that deduplicate responses retain all response ids in the state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayer.functions.days import utc_day
from assayer.model import ARRIVAL_ORDER, KEY
from assayer.operators.incremental import append, replace_rows, rewrite_files
from assayer.operators.ordering import last_per_key
from assayer.operators.staging import with_response_fields
from assayer.session import cached
from assayer.sources.lake import Lake
from assayer.sources.versioned import Table
from assayer.streaming.sinks import MicroBatch, build_lake_writer

COIN_STATES_TABLE = "coin_states"

_RESPONSE_COUNT_COLUMNS = [
    "ok_count",
    "bad_json",
    "throttled",
    "timeouts",
    "other_errors",
]


def open_hourly_health_table(lake: Lake) -> Table:
    """Open the output table of :func:`watch_fetch_health`, which has one row per UTC hour."""
    count_columns_ddl = ", ".join(
        f"{name} bigint" for name in ["responses", *_RESPONSE_COUNT_COLUMNS]
    )
    return lake.table(
        "fetch_health",
        f"hour_start timestamp, {count_columns_ddl}, mean_elapsed_ms double",
    )


def watch_fetch_health(lake: Lake, responses: DataFrame) -> DataStreamWriter:
    """Aggregate deduplicated responses into hourly counts by category and hourly mean latency."""
    status = F.col("http_status")
    category = (
        F.when(F.col("valid_json"), "ok_count")
        .when(status == 200, "bad_json")
        .when(status == 429, "throttled")
        .when(status.isNull(), "timeouts")
        .otherwise("other_errors")
    )
    categorized_df = with_response_fields(responses, ["valid_json"]).select(
        *ARRIVAL_ORDER, "elapsed_ms", category.alias("kind")
    )
    hourly_df = (
        categorized_df.dropDuplicates(ARRIVAL_ORDER)
        .groupBy(F.window("received_at", "1 hour").alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            *[
                F.count_if(F.col("kind") == name).alias(name)
                for name in _RESPONSE_COUNT_COLUMNS
            ],
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
        .withColumn("hour_start", F.col("hour_start.start"))
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.apply_once(
            open_hourly_health_table(lake),
            lambda table: replace_rows(table, batch.rows, "hour_start"),
        )

    return build_lake_writer(hourly_df, lake, "fetch_health", process_batch, "update")


def watch_coins(lake: Lake, responses: DataFrame) -> DataStreamWriter:
    """Track each coin's latest response time and price. Read the results with :func:`coin_freshness`.

    Each batch appends a state row for the coins it contains; :func:`compact_coin_states` removes superseded rows.
    """
    quote = F.when(
        F.col("price_usd") >= 0, F.struct("as_of_date", *ARRIVAL_ORDER, "price_usd")
    )
    states_df = (
        with_response_fields(responses, ["price_usd"])
        .groupBy("coin_id")
        .agg(
            F.max("received_at").alias("last_received_at"), F.max(quote).alias("quote")
        )
        .select(
            "coin_id",
            "last_received_at",
            F.col("quote.as_of_date").alias("newest_day"),
            "quote.price_usd",
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        states_table = _open_coin_states_table(lake)
        batch.apply_once(
            states_table,
            lambda table: append(
                table, batch.rows.withColumn("turn", F.lit(table.version))
            ),
        )

    return build_lake_writer(states_df, lake, "coin_freshness", process_batch, "update")


def coin_freshness(lake: Lake) -> DataFrame:
    """Return each coin's latest state and its lag in days behind the latest price date across all coins."""
    latest_df = last_per_key(
        _open_coin_states_table(lake).read(), ["coin_id"], ["turn"]
    ).drop("turn")
    return latest_df.withColumn(
        "days_behind",
        F.datediff(latest_df.agg(F.max("newest_day")).scalar(), "newest_day"),
    )


def compact_coin_states(lake: Lake) -> Table:
    """Compact the states appended by :func:`watch_coins` to the latest row per coin."""
    states_table = _open_coin_states_table(lake)
    return states_table.stage(
        last_per_key(states_table.read(), ["coin_id"], ["turn"])
    ).publish()


def watch_failures(
    lake: Lake, responses: DataFrame, gap: timedelta = timedelta(minutes=15)
) -> DataStreamWriter:
    """Sessionize each coin's failed requests into bursts, with at most ``gap`` between consecutive failures.

    Each batch is pre-aggregated into tumbling windows of length ``gap``, so a coin contributes at most one row
    per window to the merge regardless of its failure count. A late-arriving failure may merge two stored
    bursts. Read the results with :func:`failure_bursts`.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.apply_once(
            _open_bursts_table(lake),
            lambda table: _upsert_failure_bursts(table, batch.rows, gap),
        )

    failures_df = responses.where(~F.col("http_status").eqNullSafe(200)).select(
        *KEY, *ARRIVAL_ORDER
    )
    return build_lake_writer(
        failures_df.dropDuplicates(ARRIVAL_ORDER), lake, "failure_bursts", process_batch
    )


def failure_bursts(lake: Lake, min_failures: int = 3) -> DataFrame:
    """Return stored bursts with at least ``min_failures`` failures, including ongoing bursts."""
    incidents_df = (
        _open_bursts_table(lake).read().where(F.col("failures") >= min_failures)
    )
    return incidents_df.withColumn("days_affected", F.size("days").cast("long")).drop(
        "days", "last_day"
    )


def _open_coin_states_table(lake: Lake) -> Table:
    schema = "coin_id string, last_received_at timestamp, newest_day date, price_usd double, turn int"
    return lake.table(COIN_STATES_TABLE, schema)


def _open_bursts_table(lake: Lake) -> Table:
    schema = (
        "coin_id string, first_failure_at timestamp, last_failure_at timestamp, failures bigint, "
        "days array<date>, last_day date"
    )
    return lake.table("failure_bursts", schema, "last_day")


def _upsert_failure_bursts(
    bursts_table: Table, failures_df: DataFrame, gap: timedelta
) -> Table:
    windowed_df = failures_df.groupBy(
        "coin_id", F.window("received_at", f"{gap.total_seconds()} seconds")
    ).agg(
        F.min("received_at").alias("first_failure_at"),
        F.max("received_at").alias("last_failure_at"),
        F.count("*").alias("failures"),
        F.collect_set("as_of_date").alias("days"),
    )
    # Compute time bounds per coin so that a late failure does not reopen another coin's bursts.
    bounds_df = failures_df.groupBy("coin_id").agg(
        (F.min("received_at") - gap).alias("earliest"),
        (F.max("received_at") + gap).alias("latest"),
    )
    (first_day,) = bounds_df.agg(utc_day(F.min("earliest"))).first()
    pruned_table = bursts_table.only(
        day for day in bursts_table.days if first_day and day >= first_day
    )
    existing_df = pruned_table.read()
    overlaps_bounds = (F.col("last_failure_at") >= F.col("earliest")) & (
        F.col("first_failure_at") <= F.col("latest")
    )
    with cached(
        existing_df.join(bounds_df, "coin_id")
        .where(overlaps_bounds)
        .select(existing_df.columns)
    ) as reopened_df:
        merged_df = _merge_bursts(
            windowed_df.drop("window").unionByName(reopened_df.drop("last_day")), gap
        )
        keys_df = reopened_df.select("coin_id", "first_failure_at")
        return rewrite_files(
            bursts_table,
            pruned_table.holding(keys_df, keys_df.columns),
            keys_df,
            merged_df,
        )


def _merge_bursts(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    coin_window = Window.partitionBy("coin_id").orderBy(
        "first_failure_at", "last_failure_at"
    )
    max_previous_end = F.max("last_failure_at").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "apart", F.col("first_failure_at") > max_previous_end + gap
        )
        .withColumn("burst", F.count_if("apart").over(coin_window))
        .groupBy("coin_id", "burst")
        .agg(
            F.min("first_failure_at").alias("first_failure_at"),
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            utc_day(F.max("last_failure_at")).alias("last_day"),
        )
        .drop("burst")
    )
