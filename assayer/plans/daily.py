"""End-to-end load: plan, fetch, and write bronze, silver and gold, with an audit at each layer.

Coins are validated independently, so a failing coin does not block the others. Each completed step writes
a progress record under ``runs/<run id>``. Steps are idempotent, so rerunning with the same run ID resumes
after the last completed step and then loads any new or previously failed coins.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assayer.model import BACKFILL_DAYS, BATCH_SIZE, FACT_COLUMNS, KEY, LOOKBACK_DAYS
from assayer.operators.checks import CheckSuite, failed_checks, count_check_failures
from assayer.operators.ordering import last_per_key
from assayer.operators.staging import (
    LOAD_FIELDS,
    with_canonical_key,
    with_ingest_time,
    with_snapshot_fields,
)
from assayer.operators.worklist import planned_days, with_plan
from assayer.plans.bronze import publish_objects, stage_answers
from assayer.plans.gates import require_layer_audit_passed
from assayer.plans.gold import prepare_increment
from assayer.plans.run_log import (
    append_run_summaries,
    mark_backfilled,
    with_backfill_state,
)
from assayer.plans.silver import replace_keys
from assayer.quality import suites
from assayer.quality.completeness import stored_completeness
from assayer.sources.files import HadoopFileStore
from assayer.sources.lake import Lake
from assayer.sources.lease import writer_lease
from assayer.sources.services import Service
from assayer.sources.versioned import Table

_logger = logging.getLogger(__name__)

_PLAN_COLUMNS = ["coin_id", "run_mode", "newest_day", "day_count"]
_RETRY_SEPARATOR = ".retry-"

# A step may return metadata to store in its progress record.
_Step = Callable[[], dict | None]


@dataclass(frozen=True)
class LoadOptions:
    """Load configuration. ``now`` is the timestamp for written rows and defaults to the time of the call.

    Each ingest step fetches and writes ``batches_per_step`` batches per coin. Lower values lose less work in a
    crash, while higher values need fewer jobs. ``stop_after`` stops the load after the named step: ``ingest_0``,
    ``ingest_1`` and so on, ``bronze_audit``, ``silver_write``, ``silver_audit``, ``gold_prepare`` or ``gold_publish``.
    With ``strict``, each layer's full history must also pass its audit, or the whole load raises at that layer.
    """

    batch_size: int = BATCH_SIZE
    batches_per_step: int = 2
    lookback_days: int = LOOKBACK_DAYS
    now: datetime | None = None
    stop_after: str | None = None
    strict: bool = False


def run_daily(
    lake: Lake,
    coins: DataFrame,
    service: Service,
    logical_day: date,
    today: date,
    backfill_days: int | None = BACKFILL_DAYS,
    run_id: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame | None:
    """Load ``logical_day`` for coins that are already backfilled, and ``backfill_days`` of history for the rest.

    With ``backfill_days=None``, only ``logical_day`` is loaded for every coin. The default run ID is derived from
    that date, so a rerun loads only new or failed coins; pass a new ``run_id`` to reload everything. See
    :func:`run_load` for the return value.
    """
    run_id = run_id or f"scheduled-{logical_day}"
    # Ignore backfill flags set by this run so that a rerun produces the same plan.
    current_run_backfills = _read_run_summaries(lake, logical_day, run_id).where(
        (F.col("run_mode") == "backfill") & is_successful_run()
    )
    plans = with_plan(
        with_backfill_state(
            lake, coins.select("coin_id").distinct(), ignoring=current_run_backfills
        ),
        backfill=~F.col("backfill_complete") & F.lit(backfill_days is not None),
        logical_day=F.lit(logical_day),
        today=F.lit(today),
        backfill_days=F.lit(backfill_days or 0),
    )
    return run_load(lake, plans, service, logical_day, run_id, options)


def run_load(
    lake: Lake,
    plans: DataFrame,
    service: Service,
    logical_day: date,
    run_id: str,
    options: LoadOptions = LoadOptions(),
) -> DataFrame | None:
    """Execute one load plan per coin while holding the lake's exclusive writer lease.

    Any interrupted attempt of this run is resumed first. Plans that are new or that failed before this call
    then run in an additional attempt, logged as ``<run id>.retry-<n>``.

    Returns the latest summary for each requested coin, with an ``outcome`` of ``fetch_failed``, ``bronze_rejected``,
    ``silver_rejected`` or ``published``. Returns ``None`` if ``options.stop_after`` stopped the load early.
    """
    pending_plans = plans.select(_PLAN_COLUMNS)
    summaries = []
    with writer_lease(lake, run_id):
        for retry in itertools.count():
            attempt = _LoadAttempt(
                lake,
                service,
                logical_day,
                f"{run_id}{_RETRY_SEPARATOR}{retry}" if retry else run_id,
                options,
            )
            is_new, was_finished = not attempt.has_done("plan"), attempt.has_done(
                "flags"
            )
            if retry and is_new and pending_plans.isEmpty():
                break
            if not was_finished and not attempt.run(pending_plans):
                return None
            summaries.append(attempt.summaries().withColumn("retry", F.lit(retry)))
            if is_new:
                break
            processed_coins = attempt.summaries().where(
                is_successful_run() | F.lit(not was_finished)
            )
            pending_plans = pending_plans.subtract(
                attempt.result("plans").join(processed_coins, "coin_id", "left_semi")
            )
    if not retry:
        return attempt.summaries()
    latest_summaries = last_per_key(
        reduce(DataFrame.union, summaries), ["coin_id"], ["retry"]
    )
    return latest_summaries.join(plans, "coin_id", "left_semi").select(
        lake.run_log().schema.names
    )


def is_successful_run() -> Column:
    """Return a predicate matching run summaries whose coin was published with all planned days stored."""
    return (F.col("outcome") == "published") & (F.col("verdict") == "ok")


def _read_run_summaries(lake: Lake, logical_day: date, run_id: str) -> DataFrame:
    """Read the summaries of all attempts of a run."""
    matches_run = (F.col("run_id") == run_id) | F.col("run_id").startswith(
        run_id + _RETRY_SEPARATOR
    )
    return lake.run_log().read([logical_day]).where(matches_run)


class _LoadAttempt:
    """A single load attempt. Its steps share state only through storage."""

    def __init__(
        self,
        lake: Lake,
        service: Service,
        logical_day: date,
        run_id: str,
        options: LoadOptions,
    ):
        self.lake = lake
        self.service = service
        self.logical_day = logical_day
        self.run_id = run_id
        self.options = options
        self.now = options.now or datetime.now(timezone.utc)
        self.results = Lake(lake.spark, f"{lake.root}/runs/{run_id}")
        self.progress = HadoopFileStore(lake.spark, f"{self.results.root}/progress")
        self.drafts = HadoopFileStore(lake.spark, f"{self.results.root}/drafts")

    def run(self, plans: DataFrame) -> bool:
        """Run the pending steps, using ``plans`` unless plans are already stored. Return False if stopped early."""
        self._run_once("plan", partial(self._store_plans, plans))
        steps = self._steps()
        if self.options.stop_after not in (None, *steps):
            raise ValueError(
                f"Cannot stop after {self.options.stop_after}; the steps are {', '.join(steps)}"
            )
        for name, step in steps.items():
            self._run_once(name, step)
            if name == self.options.stop_after:
                return False
        return True

    def has_done(self, step: str) -> bool:
        return self.progress.exists(step)

    def result(self, name: str) -> DataFrame:
        return self.results.table(name).read()

    def summaries(self) -> DataFrame:
        return (
            self.lake.run_log()
            .read([self.logical_day])
            .where(F.col("run_id") == self.run_id)
        )

    def _steps(self) -> dict[str, _Step]:
        return {
            **{
                f"ingest_{step_index}": partial(self._ingest, step_index)
                for step_index in self._ingest_steps
            },
            "flatten": self._flatten,
            "bronze_audit": self._audit_bronze,
            **self._gate("bronze", self.lake.bronze),
            "silver_write": self._write_silver,
            "silver_audit": self._audit_silver,
            **self._gate("silver", self.lake.silver),
            "gold_prepare": lambda: {"base_version": self._gold_draft().version},
            **self._gate("gold", self._gold_draft),
            "gold_publish": lambda: {"version": self._gold_draft().publish().version},
            "completeness": self._log_completeness,
            "flags": self._set_flags,
        }

    def _gate(self, layer: str, table: Callable[[], Table]) -> dict[str, _Step]:
        if not self.options.strict:
            return {}
        return {
            f"{layer}_gate": lambda: require_layer_audit_passed(
                self.lake, layer, table().read()
            )
        }

    def _run_once(self, name: str, step: _Step) -> None:
        if not self.has_done(name):
            _logger.info("Run %s: %s", self.run_id, name)
            self.progress.create_record(name, step() or {})

    def _store_plans(self, plans: DataFrame) -> dict:
        """Persist the plans so that a restart ignores newer backfill flags and keeps the same batch boundaries."""
        observation = Observation()
        observed_plans = plans.observe(
            observation,
            F.max("day_count").alias("longest"),
            F.min(F.date_sub("newest_day", F.col("day_count") - 1)).alias("first_day"),
            F.max("newest_day").alias("last_day"),
        )
        self.results.save("plans", observed_plans)
        plan_stats = observation.get
        days_per_step = self.options.batch_size * self.options.batches_per_step
        return {
            "batch_size": self.options.batch_size,
            "days_per_step": days_per_step,
            "ingest_steps": math.ceil((plan_stats.get("longest") or 1) / days_per_step),
            "days": [
                (plan_stats.get(bound) or self.logical_day).isoformat()
                for bound in ("first_day", "last_day")
            ],
            "started_at": self.now.isoformat(),
        }

    def _ingest(self, step_index: int) -> None:
        """Fetch responses into a bronze draft and publish it. Restarts skip the fetch once the draft is recorded."""
        if not self.drafts.exists(f"bronze_{step_index}"):
            worklist = planned_days(self.result("plans"), self._settings["batch_size"])
            step_requests = worklist.where(
                F.floor(F.col("pos") / self._settings["days_per_step"]) == step_index
            )
            batch = stage_answers(
                self.lake,
                self.service.fetch(step_requests.select(*KEY, "batch_no")),
                self.now,
            )
            self.drafts.create_record(f"bronze_{step_index}", batch.describe())
        publish_objects(self.lake, self._fetched(step_index))

    def _fetched(self, step_index: int) -> Table:
        return self.lake.bronze().restore(
            self.drafts.read_record(f"bronze_{step_index}")
        )

    def _flatten(self) -> None:
        """Parse this run's bronze objects once for both the audit and the silver write.

        Objects from earlier runs are excluded so they cannot mask a failed fetch.
        """
        objects = with_canonical_key(
            reduce(Table.plus, map(self._fetched, self._ingest_steps)).read()
        )
        self.results.save(
            "flattened", with_snapshot_fields(objects, LOAD_FIELDS).drop("body")
        )

    def _audit_bronze(self) -> None:
        staged = with_ingest_time(self.result("flattened"), self.now).withColumn(
            "has_payload", F.isnotnull("payload")
        )
        coin_audits = self.result("plans").join(
            _audit_by_coin(staged, suites.BRONZE_SUITE), "coin_id", "left"
        )
        fetched_days = F.zeroifnull("row_count")
        audit_columns = {
            "answered_days": fetched_days,
            "failed_checks": F.coalesce("found", F.array()),
            "stopped": F.when(
                fetched_days < coin_audits.day_count, "fetch_failed"
            ).when(F.size("found") > 0, "bronze_rejected"),
        }
        self.results.save(
            "bronze_audit",
            coin_audits.withColumns(audit_columns).drop("row_count", "found"),
        )

    def _write_silver(self) -> dict:
        valid_df = self._of_passed_coins(self.result("flattened"), "bronze_audit")
        _, batch = replace_keys(self.lake, with_ingest_time(valid_df, self.now))
        return batch.describe()

    def _audit_silver(self) -> None:
        coin_audits = self.result("bronze_audit").join(
            _audit_by_coin(self._written_silver, suites.SILVER_SUITE), "coin_id", "left"
        )
        audit_columns = {
            "failed_checks": F.coalesce("found", "failed_checks"),
            "stopped": F.when(F.size("found") > 0, "silver_rejected").otherwise(
                coin_audits.stopped
            ),
        }
        self.results.save(
            "silver_audit",
            coin_audits.withColumns(audit_columns).drop("row_count", "found"),
        )

    def _gold_draft(self) -> Table:
        """Return the audited draft based on the current gold version, rebuilding it only if that version changed."""
        gold = self.lake.gold()
        record_name = f"gold_draft_on_{gold.version}"
        if not self.progress.exists(record_name):
            facts = self._of_passed_coins(self._written_silver, "silver_audit").select(
                FACT_COLUMNS
            )
            draft, _ = prepare_increment(gold, facts, self.options.lookback_days)
            self.progress.create_record(record_name, draft.describe())
        return gold.restore(self.progress.read_record(record_name))

    def _log_completeness(self) -> None:
        bronze = self._published_since_start(self.lake.bronze(), "landed_at")
        silver = self._published_since_start(self.lake.silver(), "ingested_at")
        summaries = stored_completeness(
            self.result("silver_audit"), "coin_id", bronze, silver
        ).withColumns(
            {
                "run_id": F.lit(self.run_id),
                "logical_date": F.lit(self.logical_day),
                "outcome": F.coalesce("stopped", F.lit("published")),
            }
        )
        run_log = self.lake.run_log()
        append_run_summaries(run_log, summaries.to(run_log.schema))

    def _set_flags(self) -> None:
        # A single-day backfill is not enough to mark a coin as backfilled.
        is_multi_day_backfill = (F.col("run_mode") == "backfill") & (
            F.col("expected_dates") > 1
        )
        mark_backfilled(
            self.lake,
            self.summaries().where(is_multi_day_backfill & is_successful_run()),
        )

    @cached_property
    def _settings(self) -> dict:
        return self.progress.read_record("plan")

    @property
    def _ingest_steps(self) -> range:
        return range(self._settings["ingest_steps"])

    def _published_since_start(self, layer: Table, timestamp_column: str) -> DataFrame:
        """Read a layer's published rows in the planned date range, excluding those written before this attempt."""
        start_date, end_date = map(date.fromisoformat, self._settings["days"])
        published_df = layer.read(
            day for day in layer.days if day and start_date <= day <= end_date
        )
        return published_df.where(
            F.col(timestamp_column)
            >= datetime.fromisoformat(self._settings["started_at"])
        )

    def _of_passed_coins(self, df: DataFrame, audit_name: str) -> DataFrame:
        # Few coins usually fail, so an anti join against them is cheaper than joining the passing coins.
        return df.join(
            self.result(audit_name).dropna(subset="stopped"), "coin_id", "left_anti"
        )

    @cached_property
    def _written_silver(self) -> DataFrame:
        return (
            self.lake.silver().restore(self.progress.read_record("silver_write")).read()
        )


def _audit_by_coin(df: DataFrame, suite: CheckSuite) -> DataFrame:
    """Return each coin's ``row_count`` and an array of its failed checks, ``found``."""
    return count_check_failures(df, suite, ["coin_id"]).select(
        "coin_id", "row_count", failed_checks(suite).alias("found")
    )
