"""Test late-arriving data, duplicates across batches, crash recovery and the cost of small batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from assayer.sources.versioned import Table
from assayer.streaming import audit, loads, runs, service
from assayer.streaming.inbox import read_input_stream
from assayer.streaming.sinks import run_available_now
from tests.helpers import (
    make_arrow_table,
    at,
    march,
    object_path,
    make_response_row,
    collect_sorted_rows,
    make_silver_row,
    make_snapshot_json,
)


def write_and_process_inputs(lake, job, **tables):
    """Write rows to each table's input directory, then recreate the job and process all available data."""
    streams = []
    for name, rows in tables.items():
        input_dir = Path(lake.root).parent / "inbox" / name
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, name),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        streams.append(read_input_stream(lake.spark, str(input_dir), name))
    run_available_now(job(lake, *streams))


def test_replay_after_crash_quarantines_once_and_ignores_older_object(
    lake, monkeypatch
):
    original_publish = Table.publish

    def crash_after_last_write(table, **metadata):
        published = original_publish(table, **metadata)
        if table.files.root.endswith("quarantine"):
            raise ConnectionError("made up for the test")
        return published

    first_batch = [
        (object_path("a", march(1)), at(9), make_snapshot_json(2.0)),
        ("stray", at(), make_snapshot_json()),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "publish", crash_after_last_write)
        write_and_process_inputs(
            lake, loads.bronze_to_silver, bronze_objects=first_batch
        )
    write_and_process_inputs(
        lake,
        loads.bronze_to_silver,
        bronze_objects=[
            (object_path("a", "2026-03-01_copy"), at(1), make_snapshot_json(3.0))
        ],
    )

    assert lake.silver().version == 2
    assert collect_sorted_rows(
        lake.silver().read().selectExpr("price_usd", "payload IS NULL")
    ) == [(2.0, False)]
    assert collect_sorted_rows(lake.quarantine().read()) == [
        ("stray", at(), make_snapshot_json(), "bad_path")
    ]


def test_batches_from_new_checkpoint_are_not_treated_as_replays(lake, tmp_path):
    def build_job_with_new_checkpoint(lake, objects_df):
        return loads.bronze_to_silver(lake, objects_df).option(
            "checkpointLocation", str(tmp_path / "new")
        )

    for job, coin in (
        (loads.bronze_to_silver, "a"),
        (build_job_with_new_checkpoint, "b"),
    ):
        write_and_process_inputs(
            lake,
            job,
            bronze_objects=[(object_path(coin, march(1)), at(), make_snapshot_json())],
        )
    assert collect_sorted_rows(lake.silver().read(), "coin_id") == [("a",), ("b",)]


def test_duplicate_in_later_batch_fails_daily_audit(lake):
    write_and_process_inputs(
        lake,
        audit.watch_silver,
        silver_rows=[make_silver_row("a", march(1)), make_silver_row("a", march(2))],
    )
    assert collect_sorted_rows(audit.open_daily_audit_table(lake).read(), "passed") == [
        (True,),
        (True,),
    ]
    write_and_process_inputs(
        lake, audit.watch_silver, silver_rows=[make_silver_row("a", march(1))]
    )
    assert collect_sorted_rows(audit.open_daily_audit_table(lake).read()) == [
        (march(1), 2, 0, 0, 1, False),
        (march(2), 1, 0, 0, 0, True),
    ]


def test_fetch_health_deduplicates_and_counts_late_responses(lake):
    first_response = make_response_row(1, "a", march(1))
    job = service.watch_fetch_health
    write_and_process_inputs(
        lake,
        job,
        api_responses=[
            first_response,
            make_response_row(2, "a", march(1), minutes=9_000),
        ],
    )
    write_and_process_inputs(
        lake,
        job,
        api_responses=[
            first_response,
            make_response_row(3, "a", march(1), status=429, minutes=59),
        ],
    )
    assert collect_sorted_rows(
        service.open_hourly_health_table(lake).read(), "hour_start", "responses"
    ) == [(at(), 2), (at(9_000), 1)]


def test_out_of_order_price_does_not_overwrite_latest_price(lake):
    first_batch = [
        make_response_row(1, "a", march(3), make_snapshot_json(3.0)),
        make_response_row(2, "b", march(5)),
    ]
    write_and_process_inputs(lake, service.watch_coins, api_responses=first_batch)
    write_and_process_inputs(
        lake,
        service.watch_coins,
        api_responses=[make_response_row(3, "a", march(2), minutes=5)],
    )
    assert collect_sorted_rows(service.coin_freshness(lake)) == [
        ("a", at(5), march(3), 3.0, 2),
        ("b", at(), march(5), 1.0, 0),
    ]


def test_late_failure_merges_two_bursts_across_midnight(lake):
    def make_failed_response(minutes, day):
        return make_response_row(
            int(minutes * 100), "a", march(day), status=None, minutes=minutes
        )

    write_and_process_inputs(
        lake,
        service.watch_failures,
        api_responses=[
            make_failed_response(-10, 1),
            make_failed_response(20, 2),
            make_failed_response(35.01, 2),
        ],
    )
    assert service.failure_bursts(lake).isEmpty()
    write_and_process_inputs(
        lake,
        service.watch_failures,
        api_responses=[make_failed_response(5, 1), make_failed_response(20, 2)],
    )
    assert collect_sorted_rows(service.failure_bursts(lake)) == [
        ("a", at(-10), at(20), 3, 2)
    ]


def test_run_has_one_ready_event_even_if_attempts_arrive_first(lake):
    def make_completeness_attempt(minutes):
        return (
            minutes,
            1,
            "completeness",
            None,
            1,
            at(minutes),
            at(minutes),
            "success",
            None,
        )

    write_and_process_inputs(
        lake,
        runs.announce_gold,
        load_runs=[],
        task_attempts=[make_completeness_attempt(-1), make_completeness_attempt(9)],
    )
    assert runs.open_ready_events_table(lake).read().isEmpty()
    write_and_process_inputs(
        lake,
        runs.announce_gold,
        load_runs=[(1, "a", march(10), at(), None, None)],
        task_attempts=[],
    )
    assert collect_sorted_rows(runs.open_ready_events_table(lake).read()) == [
        (1, "a", march(10), at(9), 540)
    ]
    write_and_process_inputs(
        lake,
        runs.announce_gold,
        load_runs=[],
        task_attempts=[make_completeness_attempt(2), make_completeness_attempt(30)],
    )
    assert collect_sorted_rows(runs.open_ready_events_table(lake).read()) == [
        (1, "a", march(10), at(2), 120)
    ]


def test_coin_states_are_appended_and_compacted_separately(lake):
    write_and_process_inputs(
        lake,
        service.watch_coins,
        api_responses=[make_response_row(1, coin, march(1)) for coin in "abc"],
    )
    files_before = set(lake.table(service.COIN_STATES_TABLE).read().inputFiles())
    write_and_process_inputs(
        lake, service.watch_coins, api_responses=[make_response_row(2, "a", march(2))]
    )
    assert files_before < set(lake.table(service.COIN_STATES_TABLE).read().inputFiles())
    assert service.compact_coin_states(lake).read().count() == 3
    assert collect_sorted_rows(
        service.coin_freshness(lake), "coin_id", "days_behind"
    ) == [("a", 0), ("b", 1), ("c", 1)]


def test_late_failure_does_not_rewrite_bursts_of_other_coins(lake):
    write_and_process_inputs(
        lake,
        service.watch_failures,
        api_responses=[make_response_row(1, "a", march(1), status=500)],
    )
    files_before = set(lake.table("failure_bursts").read().inputFiles())
    write_and_process_inputs(
        lake,
        service.watch_failures,
        api_responses=[make_response_row(2, "b", march(1), status=500, minutes=-9_000)],
    )
    assert files_before < set(lake.table("failure_bursts").read().inputFiles())
