"""Load, audit and report on a lake of daily market snapshots.

Each command is one Spark application for a scheduler to call. It exits with 1 if a check or a coin failed.
"""

from __future__ import annotations

import argparse
import functools
import importlib
import logging
import os
import sys
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.catalog.audit import summarize_catalog_audit, violations
from assayer.catalog.intake import read_contract_files
from assayer.functions.paths import rebase_to_bronze_root, rebase_to_silver_root
from assayer.model import BACKFILL_DAYS, FACT_COLUMNS, LOOKBACK_DAYS
from assayer.operators.checks import AuditFailed, require_checks_passed
from assayer.operators.incremental import compact_partitions
from assayer.operators.staging import register_staging_views
from assayer.operators.worklist import plan_range, planned_days
from assayer.plans import bronze, gold, silver
from assayer.plans.daily import LoadOptions, run_daily, is_successful_run
from assayer.plans.gates import record_audit
from assayer.plans.repair import repair_gaps
from assayer.quality import layers
from assayer.reports import prices
from assayer.session import (
    SMALL_TABLES,
    build_session,
    cached,
    materialize,
    create_single_row_df,
)
from assayer.sources.fetching import Endpoint, FetchPolicy
from assayer.sources.file_trees import (
    read_bronze_tree,
    read_silver_tree,
    write_documents,
    write_silver_tree,
)
from assayer.sources.lake import LAYERS, Lake, LoadResult
from assayer.sources.lease import LakeBusy, writer_lease
from assayer.sources.published import open_gold
from assayer.sources.services import LiveService, RecordedService, Service
from assayer.sources.versioned import ConcurrentPublish
from assayer.streaming.audit import watch_silver
from assayer.streaming.inbox import read_input_stream
from assayer.streaming.loads import bronze_to_silver, gold_upsert
from assayer.streaming.runs import announce_gold
from assayer.streaming.service import (
    COIN_STATES_TABLE,
    compact_coin_states,
    watch_coins,
    watch_failures,
    watch_fetch_health,
)
from assayer.streaming.sinks import run_available_now

API_KEY_ENV_VAR = "ASSAYER_API_KEY"

_PREVIEW_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], None]

# Each streaming job, and the tables that it reads.
_STREAMS = {
    "bronze-to-silver": (bronze_to_silver, ["bronze_objects"]),
    "gold-upsert": (gold_upsert, ["api_responses"]),
    "silver-audit": (watch_silver, ["silver_rows"]),
    "fetch-health": (watch_fetch_health, ["api_responses"]),
    "coin-freshness": (watch_coins, ["api_responses"]),
    "failure-bursts": (watch_failures, ["api_responses"]),
    "gold-ready": (announce_gold, ["load_runs", "task_attempts"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("assayer").setLevel(logging.INFO)
    try:
        args.command(
            build_session(args.master, SMALL_TABLES if args.small_tables else None),
            args,
        )
    except (AuditFailed, ConcurrentPublish, LakeBusy) as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


def _as_only_writer(command: Command) -> Command:
    @functools.wraps(command)
    def leased(spark: SparkSession, args: argparse.Namespace) -> None:
        with writer_lease(Lake(spark, args.lake), command.__name__.strip("_")):
            command(spark, args)

    return leased


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the daily load. Coins that are new to the lake backfill first."""
    summaries = run_daily(
        Lake(spark, args.lake),
        _load_coins(spark, args),
        _build_service(spark, args),
        logical_day=args.day or args.today,
        today=args.today,
        backfill_days=None if args.no_backfill else args.backfill_days,
        run_id=args.run_id,
        options=LoadOptions(stop_after=args.stop_after, strict=args.strict),
    )
    if summaries is not None:
        _show_summary(
            summaries.groupBy("run_mode", "outcome", "verdict")
            .count()
            .orderBy("run_mode", "outcome")
        )
        require_checks_passed(
            summaries.select(
                "coin_id",
                "outcome",
                "failed_checks",
                is_successful_run().alias("passed"),
            ),
            "The load",
        )


@_as_only_writer
def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the days that gold lacks, and add the good ones."""
    _show_load_result(
        repair_gaps(
            Lake(spark, args.lake), _build_service(spark, args), args.until, _utc_now()
        )
    )


@_as_only_writer
def _reload_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten some coins and days from bronze again."""
    lake = Lake(spark, args.lake)
    requests = planned_days(
        plan_range(_load_coins(spark, args), args.first_day, args.last_day)
    )
    objects = (
        lake.bronze().read()
        if args.strict
        else bronze.requested_days(lake.bronze(), requests)
    )
    _show_load_result(
        silver.load_silver(lake, objects, requests, _utc_now(), args.strict)
    )


@_as_only_writer
def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all good bronze objects into silver, and set the others aside."""
    lake = Lake(spark, args.lake)
    result = silver.split_bronze(lake, lake.bronze().read(), _utc_now())
    _show_load_result(result._replace(left_out=result.left_out.drop("body")))


@_as_only_writer
def _build_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring gold up to date with the coins that pass the silver audit."""
    lake = Lake(spark, args.lake)
    if args.full_refresh:
        _show_load_result(gold.build_gold(lake, lake.silver().read(), args.strict))
    else:
        _show_load_result(
            gold.load_gold(lake, lake.silver().read(), args.lookback_days, args.strict)
        )


@_as_only_writer
def _refresh_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the changes in silver that are too old for the lookback."""
    lake = Lake(spark, args.lake)
    _show_load_result(
        gold.load_missed_rows(lake, lake.silver().read(), args.lookback_days)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files under INBOX/<table>/, from where it last stopped."""
    job, tables = _STREAMS[args.job]
    writer = job(
        Lake(spark, args.lake),
        *[read_input_stream(spark, f"{args.inbox}/{table}", table) for table in tables],
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check all history of one layer."""
    lake = Lake(spark, args.lake)
    results = record_audit(lake, args.layer, lake.layer(args.layer).read())
    _show_summary(results)
    require_checks_passed(results, f"The {args.layer} audit")


def _freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that gold has reached the expected day, and list the coins that have not."""
    lake = Lake(spark, args.lake)
    results = materialize(
        layers.freshness(
            lake.gold().read(), lake.backfilled_coins().read(), args.expected_day
        )
    )
    _write_and_preview(results.where(~F.col("fresh")), args.out)
    layers.require_fresh_table(results)


def _contracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the YAML table contracts of one or many projects. Finding none is a failure."""
    documents = materialize(read_contract_files(spark, args.root))
    _write_and_preview(
        violations(documents).orderBy("doc_path", "model_name", "column_name"), args.out
    )
    require_checks_passed(summarize_catalog_audit(documents), "The contract audit")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the caption and the daily price series of a gold table."""
    reading = open_gold(spark, args.location)
    if reading.status != "ok":
        raise AuditFailed(
            f"Gold at {args.location} is {reading.status}. {reading.error or ''}".strip()
        )
    _show_summary(prices.price_series_header(reading.rows))
    _write_and_preview(prices.price_series(reading.rows), args.out)


@_as_only_writer
def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a layer with existing data: a tree of one file per key, or Parquet for gold."""
    lake = Lake(spark, args.lake)
    if args.layer == "bronze":
        objects = read_bronze_tree(spark, args.source)
        bronze.import_bronze(
            lake,
            objects.withColumn("object_path", rebase_to_bronze_root("object_path")),
        )
    elif args.layer == "silver":
        rows = read_silver_tree(spark, args.source)
        silver.import_silver(
            lake, rows.withColumn("file_path", rebase_to_silver_root("file_path"))
        )
    else:
        gold.import_gold(lake, spark.read.parquet(args.source).select(FACT_COLUMNS))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a layer to a new folder in the form that import reads."""
    rows = Lake(spark, args.lake).layer(args.layer).read()
    if args.layer == "bronze":
        write_documents(rows.select("object_path", "body"), args.target)
    elif args.layer == "silver":
        write_silver_tree(rows, args.target)
    else:
        rows.write.parquet(args.target)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the views bronze_staging, silver_staging and gold."""
    lake = Lake(spark, args.lake)
    register_staging_views(lake.bronze().read(), lake.silver().read())
    lake.gold().read().createOrReplaceTempView("gold")
    _write_and_preview(spark.sql(args.statement), args.out)


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table's many small writes, and list the folders that no recent version uses. Deletes nothing."""
    lake = Lake(spark, args.lake)
    table = (
        compact_coin_states(lake)
        if args.table == COIN_STATES_TABLE
        else compact_partitions(lake.table(args.table))
    )
    print(*table.expired_folders(args.versions_kept), sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, such as reports.top_movers, on a folder of input tables."""
    _write_and_preview(args.name(spark, args.tables), args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayer", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--small-tables",
        action="store_true",
        help="tune Spark for up to a few gigabytes",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    day = date.fromisoformat

    def add(
        name: str, command: Callable, *shared: Callable[[argparse.ArgumentParser], None]
    ) -> Callable:
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for add_arguments in shared:
            add_arguments(sub)
        return sub.add_argument

    argument = add("load", _load, _lake_argument, _coin_arguments, _service_arguments)
    argument("--day", type=day, help="the logical day; by default today")
    argument(
        "--today",
        type=day,
        default=_utc_now().date(),
        help="by default the current UTC day",
    )
    argument("--backfill-days", type=int, default=BACKFILL_DAYS)
    argument(
        "--no-backfill",
        action="store_true",
        help="load only the logical day, also for new coins",
    )
    argument(
        "--run-id", help="by default one per logical day, so that a repeat resumes"
    )
    argument(
        "--stop-after",
        metavar="STEP",
        help="for example gold_prepare, to publish later",
    )
    argument(
        "--strict",
        action="store_true",
        help="stop unless all history of each layer passes its audit",
    )

    argument = add("repair", _repair, _lake_argument, _service_arguments)
    argument(
        "--until",
        type=day,
        default=_utc_now().date(),
        help="the last day to fill; by default today",
    )

    argument = add("reload-silver", _reload_silver, _lake_argument, _coin_arguments)
    argument("--first-day", type=day, required=True)
    argument("--last-day", type=day, required=True)
    argument(
        "--strict",
        action="store_true",
        help="stop unless all of bronze passes its audit",
    )

    add("quarantine", _quarantine, _lake_argument)

    argument = add("build-gold", _build_gold, _lake_argument)
    argument("--full-refresh", action="store_true", help="rebuild from all history")
    argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    argument(
        "--strict",
        action="store_true",
        help="stop unless all of silver passes its audit",
    )

    add("refresh-gold", _refresh_gold, _lake_argument)(
        "--lookback-days", type=int, default=LOOKBACK_DAYS
    )

    argument = add("stream", _stream, _lake_argument)
    argument("job", choices=_STREAMS)
    argument("inbox")
    argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, for example "1 minute"; else stop once caught up',
    )

    add("audit", _audit, _lake_argument)("layer", choices=LAYERS)
    add("freshness", _freshness, _lake_argument, _out_argument)(
        "expected_day", type=day
    )
    add("contracts", _contracts, _out_argument)(
        "root", help="a folder with models/ folders at any depth"
    )
    add("report", _report, _out_argument)(
        "location", help="a lake's gold folder, or plain Parquet"
    )

    argument = add("import", _import, _lake_argument)
    argument("layer", choices=LAYERS)
    argument(
        "source", help="the folder that holds bronze/ or silver/, or gold's Parquet"
    )

    argument = add("export", _export, _lake_argument)
    argument("layer", choices=LAYERS)
    argument("target")

    add("sql", _sql, _lake_argument, _out_argument)("statement")

    argument = add("maintain", _maintain, _lake_argument)
    argument("table", help="for example gold or quarantine")
    argument("--versions-kept", type=int, default=7)

    argument = add("query", _query, _out_argument)
    argument("name", type=_named_query, help="package.query")
    argument("tables", help="the folder of the input tables")
    return parser


def _lake_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lake", help="the lake's folder")


def _out_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--out",
        help="a new folder for the result as Parquet; by default in Spark's warehouse",
    )


def _coin_arguments(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--coin", action="append", help="a coin id; may be repeated")
    source.add_argument("--coins", metavar="PATH", help="Parquet with a coin_id column")


def _service_arguments(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--service-url",
        help=f"the history service; its key is read from {API_KEY_ENV_VAR}",
    )
    source.add_argument(
        "--recorded",
        metavar="PATH",
        help="Parquet of recorded responses to use instead",
    )
    parser.add_argument("--connections", type=int, default=4)
    parser.add_argument("--requests-per-second", type=float)
    parser.add_argument("--backoff-seconds", type=float, default=2)


def _named_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, query = name.partition(".")
    try:
        return getattr(importlib.import_module(f"assayer.{package}.queries"), query)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"no query is called {name}") from None


def _load_coins(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.coins:
        return spark.read.parquet(args.coins).select("coin_id").dropna().distinct()
    return create_single_row_df(spark, ids=sorted(set(args.coin))).select(
        F.explode("ids").alias("coin_id")
    )


def _build_service(spark: SparkSession, args: argparse.Namespace) -> Service:
    if args.recorded:
        return RecordedService(spark.read.parquet(args.recorded))
    policy = FetchPolicy(
        backoff_seconds=args.backoff_seconds,
        connections=args.connections,
        requests_per_second=args.requests_per_second,
    )
    return LiveService(
        Endpoint(args.service_url, os.environ.get(API_KEY_ENV_VAR)), policy
    )


def _show_load_result(result: LoadResult) -> None:
    table = result.table
    loaded = result.batch.read().count()
    print(
        f"Loaded {loaded} rows; {table.files.root} is at version {table.version}. Left out:"
    )
    _write_and_preview(result.left_out)


def _write_and_preview(rows: DataFrame, out: str | None = None) -> None:
    """Store the whole result, preview it, and say how large it is and where."""
    spark = rows.sparkSession
    folder = (
        out or f"{spark.conf.get('spark.sql.warehouse.dir')}/results/{uuid.uuid4().hex}"
    )
    with cached(rows):
        rows.write.parquet(folder)
        rows.show(_PREVIEW_ROWS, truncate=False)
        print(f"All {rows.count()} rows are in {folder}")


def _show_summary(summary: DataFrame) -> None:
    """Print all of a result whose size does not depend on the data."""
    summary.show(_PREVIEW_ROWS, truncate=False)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)
