"""Test each monitoring query against hand-computed results, covering ties, boundaries, nulls and duplicates."""

from assayer.monitoring import queries
from tests.helpers import at, march, make_response_row, make_snapshot_json

DOWNSTREAM_STAGES = [
    "bronze_audit",
    "silver_write",
    "silver_audit",
    "gold_build",
    "completeness",
]


def run(run_id, coin="a", days=None, flag=None, minutes=0):
    return (
        run_id,
        coin,
        march(10),
        at(minutes),
        {"run_backfill": None, "backfill_days": days},
        flag,
    )


def make_attempt_row(
    attempt_id,
    run_id,
    stage,
    outcome="success",
    batch=None,
    try_no=1,
    processed=None,
    ended=1,
):
    return (
        attempt_id,
        run_id,
        stage,
        batch,
        try_no,
        at(),
        None if ended is None else at(ended),
        outcome,
        processed,
    )


def make_price_response(response_id, price, day=1, minutes=0, coin="a"):
    return make_response_row(
        response_id, coin, march(day), make_snapshot_json(price), minutes=minutes
    )


def test_run_summary_log(answer):
    runs = [run(1, days=3), run(2, flag="TRUE"), run(3, flag="true "), run(4, days=-2)]
    attempts = [
        make_attempt_row(1, 1, "ingest", batch=0, processed=9),
        *[make_attempt_row(2, 1, "ingest", batch=0, try_no=2, processed=2)] * 2,
        make_attempt_row(3, 1, "ingest", batch=1, processed=1),
        make_attempt_row(4, 1, "silver_write", processed=3),
        make_attempt_row(5, 2, "ingest", batch=0, processed=1),
        make_attempt_row(6, 2, "silver_write", processed=1),
        make_attempt_row(7, 2, "silver_write", "failed", processed=1),
    ]
    columns = "run_id event_name expected_dates bronze_processed silver_processed min_date max_date sets_flag"
    assert answer(
        queries.run_summary_log, columns, load_runs=runs, task_attempts=attempts
    ) == [
        (1, "run_completeness_ok", 3, 3, 3, march(6), march(8), True),
        (2, "silver_incomplete", 1, 1, 0, march(10), march(10), False),
        (3, "bronze_incomplete", 30, 0, 0, march(-21), march(8), False),
        (4, "run_completeness_ok", 0, 0, 0, None, None, False),
    ]


def test_run_resume_plan(answer):
    runs = [run(1, days=20), run(2, days=21), run(3, days=0)]
    attempts = [
        make_attempt_row(0, run_id, stage)
        for run_id in (1, 2, 3)
        for stage in DOWNSTREAM_STAGES
    ]
    attempts += [make_attempt_row(1, run_id, "ingest", batch=0) for run_id in (1, 2)]
    attempts += [
        make_attempt_row(2, 3, "gold_build", "failed", try_no=4),
        make_attempt_row(3, 1, "ingest", "failed", batch=1),
    ]
    columns = "run_id stage_name batch_no last_outcome next_try"
    assert set(
        answer(queries.run_resume_plan, columns, load_runs=runs, task_attempts=attempts)
    ) == {
        (2, "ingest", 1, None, 1),
        *[(2, stage, None, "success", 2) for stage in DOWNSTREAM_STAGES],
        (3, "gold_build", None, "failed", 5),
        (3, "completeness", None, "success", 2),
    }


def test_gold_sla_report(answer):
    runs = [run(1, "a"), run(2, "a"), run(3, "A"), run(4, "b"), run(5, "c")]
    end_times = [(1, 900), (2, 420), (3, 421.51), (4, None), (99, 1)]
    attempts = [
        make_attempt_row(run_id, run_id, "gold_build", ended=minutes)
        for run_id, minutes in end_times
    ]
    attempts += [
        make_attempt_row(5, 5, "gold_build", "failed"),
        make_attempt_row(6, 2, "gold_build", "failed", try_no=2),
    ]
    columns = "logical_date coins_due on_time late never_ready worst_delay_seconds"
    assert answer(
        queries.gold_sla_report, columns, load_runs=runs, task_attempts=attempts
    ) == [(march(10), 4, 1, 1, 2, 90)]


def test_stage_reliability(answer):
    attempts = [make_attempt_row(1, 1, "ingest", "failed", ended=2)] * 2 + [
        make_attempt_row(2, 1, "ingest", try_no=2, ended=3)
    ]
    attempts += [
        make_attempt_row(3, 2, "ingest"),
        make_attempt_row(4, 2, "gold_build", "running", ended=None),
    ]
    columns = "stage_name attempts retries failed never_ended mean_success_seconds seconds_lost"
    assert answer(queries.stage_reliability, columns, task_attempts=attempts) == [
        ("gold_build", 1, 0, 0, 1, None, 0),
        ("ingest", 3, 1, 1, 0, 120, 120),
    ]


def test_run_known_prices(answer):
    responses = [
        make_price_response(1, 1, day=2, minutes=5),
        make_price_response(2, "0", day=2, minutes=5),
        make_price_response(3, 3, day=1, minutes=6),
    ]
    responses += [
        make_price_response(4, -4, day=3, minutes=7),
        make_price_response(5, 5, day=3, minutes=20),
    ]
    runs = [
        run(1, minutes=4),
        run(2, minutes=5),
        run(3, minutes=19),
        run(4, minutes=9_000),
        run(5, "A", minutes=30),
    ]
    columns = "run_id response_id as_of_date price_usd"
    assert answer(
        queries.run_known_prices, columns, load_runs=runs, api_responses=responses
    ) == [
        (1, None, None, None),
        (2, 2, march(2), 0),
        (3, 2, march(2), 0),
        (4, 5, march(3), 5),
        (5, None, None, None),
    ]


def test_snapshot_revision_history(answer):
    responses = [
        make_price_response(1, 1),
        make_price_response(1, 1),
        make_price_response(2, "1.0", minutes=1),
        make_price_response(3, None, minutes=2),
    ]
    responses += [
        make_price_response(5, 1, minutes=3),
        make_price_response(4, -2, minutes=3),
    ]
    columns = "version_no price_usd valid_from valid_to response_count"
    assert answer(
        queries.snapshot_revision_history, columns, api_responses=responses
    ) == [
        (1, 1, at(0), at(3), 2),
        (2, -2, at(3), at(3), 1),
        (3, 1, at(3), None, 1),
    ]


def test_correction_lag_profile(answer):
    responses = [
        make_price_response(response_id, price, day=-25)
        for response_id, price in enumerate([1, 2, -5, 2, 1])
    ]
    responses += [
        make_price_response(10, 1, day=-26),
        make_price_response(11, 2, day=-26),
        make_price_response(11, 2, day=-26),
    ]
    responses += [
        make_price_response(20, 1, day=-25, coin="b"),
        make_price_response(21, 2, day=-25, minutes=1_440, coin="b"),
    ]
    columns = "lag_days corrections key_count cumulative_share within_lookback"
    assert answer(queries.correction_lag_profile, columns, api_responses=responses) == [
        (35, 2, 1, 0.5, True),
        (36, 2, 2, 1, False),
    ]


def test_coin_source_scorecard(answer):
    responses = [
        make_price_response(1, 0),
        make_price_response(1, 0),
        make_response_row(2, "a", march(2), status=None),
        make_price_response(3, 1, day=2),
    ]
    responses += [
        make_price_response(4, -1, day=3),
        make_response_row(5, "a", march(4), "{"),
        make_response_row(6, "A", march(1), status=429),
    ]
    columns = "coin_id responses failed_requests bad_documents days_requested days_good days_first_try coverage"
    assert answer(queries.coin_source_scorecard, columns, api_responses=responses) == [
        ("A", 1, 1, 0, 1, 0, 0, 0),
        ("a", 5, 1, 2, 4, 2, 1, 0.5),
    ]


def test_most_refetched_keys(answer):
    responses = [
        make_response_row(response_id, f"once {response_id}", march(1))
        for response_id in range(9_990)
    ]
    responses += [make_response_row(0, "a", march(1), status=500)] * 4 + [
        make_response_row(0, "a", march(2))
    ] * 6
    assert answer(
        queries.most_refetched_keys,
        "coin_id as_of_date request_estimate",
        api_responses=responses,
    ) == [
        ("a", march(1), 4),
        ("a", march(2), 6),
    ]
