"""Test each report against hand-computed results, covering ties, boundaries, invalid prices and missing days."""

import json
import math

from assayer.reports import queries
from tests.helpers import at, make_fact_row, file_path, march, object_path, series

TIED_START_ROWS = [
    make_fact_row("b", march(1), None),
    make_fact_row("a", march(3), -1.0),
    make_fact_row("B", march(1), 0.0),
    make_fact_row("b", march(2)),
]


def make_price_series(coin, returns):
    """Build a coin's price series from the given daily returns, ending on day 30."""
    prices = [
        math.prod(1 + daily_return for daily_return in returns[:days])
        for days in range(len(returns) + 1)
    ]
    return series(coin, dict(enumerate(prices, 30 - len(returns))))


def test_price_report(answer):
    assert answer(
        queries.price_report,
        "row_no coin_id as_of_date price_usd",
        gold_metrics=TIED_START_ROWS,
    ) == [
        (1, "B", march(1), 0.0),
        (2, "b", march(1), None),
        (3, "b", march(2), 1.0),
        (4, "a", march(3), -1.0),
    ]


def test_report_header(answer):
    columns = "coin_id first_day last_day row_count coin_count"
    assert answer(queries.report_header, columns, gold_metrics=TIED_START_ROWS) == [
        ("B", march(1), march(3), 4, 3)
    ]
    assert answer(queries.report_header, columns, gold_metrics=[]) == [
        (None, None, None, 0, 0)
    ]


def test_latest_coin_board(answer):
    gold = (
        series("a", {0: 2, 22: 9, 23: 0, 29: 16, 30: 8, 31: math.inf})
        + series("b", {1: 0})
        + series("x", {1: 1})
    )
    coins = [(coin, coin.upper(), None, None) for coin in "ab"]
    columns = (
        "coin_id symbol as_of_date price_usd volume_usd change_1d change_7d change_30d"
    )
    assert answer(
        queries.latest_coin_board, columns, gold_metrics=gold, coins=coins
    ) == [
        ("a", "A", march(30), 8, 100, -0.5, None, 3),
        ("b", "B", None, None, None, None, None, None),
    ]


def test_filled_price_series(answer):
    gold = series("a", {1: 0, 2: 5, 4: math.nan, 5: 7, 6: None}) + series(
        "never", {1: -1}
    )
    assert answer(
        queries.filled_price_series, "as_of_date price_usd age_days", gold_metrics=gold
    ) == [
        (march(2), 5, 0),
        (march(3), 5, 1),
        (march(4), 5, 2),
        (march(5), 7, 0),
        (march(6), 7, 1),
    ]


def test_price_candles_when_month_starts_on_sunday(answer):
    daily_metrics = [(0, 4, 1), (1, 2, 10), (2, 9, -1), (3, 3, math.inf), (4, 0, 500)]
    gold = [("a", march(day), price, 1, volume) for day, price, volume in daily_metrics]
    columns = "period_kind period_start open_usd high_usd low_usd close_usd day_count volume_usd"
    assert answer(queries.price_candles, columns, gold_metrics=gold) == [
        ("month", march(-27), 4, 4, 4, 4, 1, 1),
        ("month", march(1), 2, 9, 2, 3, 3, 10),
        ("week", march(-5), 4, 4, 2, 2, 2, 11),
        ("week", march(2), 9, 9, 3, 3, 2, None),
    ]


def test_rolling_price_metrics(answer):
    gold = series("a", {1: 2, 2: 4, 3: 12, 8: 2, 31: 0, 32: 10})
    columns = "as_of_date daily_return mean_price_7d mean_price_30d volatility_30d"
    assert answer(queries.rolling_price_metrics, columns, gold_metrics=gold) == [
        (march(1), None, 2, 2, None),
        (march(2), 1, 3, 3, None),
        (march(3), 2, 6, 6, 0.707107),
        (march(8), None, 6, 5, 0.707107),
        (march(31), None, None, 6, 0.707107),
        (march(32), None, 10, 8, None),
    ]


def test_max_drawdown(answer):
    gold = series("twice", {1: 8, 2: 8, 3: 2, 4: 0, 7: 8, 8: 16, 9: 4})
    gold += (
        series("down", {1: 4, 2: 3})
        + series("up", {1: 1, 2: 1, 3: 2})
        + series("none", {1: None})
    )
    assert answer(
        queries.max_drawdown,
        "coin_id max_drawdown peak_day trough_day recovery_day",
        gold_metrics=gold,
    ) == [
        ("down", 0.25, march(1), march(2), None),
        ("twice", 0.75, march(1), march(3), march(7)),
        ("up", 0, None, None, None),
    ]


def test_smoothed_price_trend(answer):
    gold = series("a", {1: -1, 2: 351, 3: None, 9: 702}) + series("b", {9: 5})
    assert answer(
        queries.smoothed_price_trend,
        "coin_id as_of_date ema_12 ema_26",
        gold_metrics=gold,
    ) == [
        ("a", march(2), 351, 351),
        ("a", march(9), 351 + 54, 351 + 26),
        ("b", march(9), 5, 5),
    ]


def test_market_cap_ranking(answer):
    market_caps = [
        ("a", 1, 4),
        ("b", 1, 4),
        ("c", 1, 2),
        ("a", 2, 1),
        ("b", 2, math.inf),
        ("c", 2, 3),
        ("a", 4, 7),
    ]
    gold = [(coin, march(day), None, cap, None) for coin, day, cap in market_caps]
    columns = "as_of_date coin_id cap_rank market_share rank_change"
    assert answer(queries.market_cap_ranking, columns, gold_metrics=gold) == [
        (march(1), "a", 1, 0.4, None),
        (march(1), "b", 1, 0.4, None),
        (march(1), "c", 3, 0.2, None),
        (march(2), "a", 2, 0.25, -1),
        (march(2), "c", 1, 0.75, 2),
        (march(4), "a", 1, 1, None),
    ]


def test_top_movers(answer):
    end_prices = {
        **dict.fromkeys("abcdefghijk", 8),
        "z": 400,
        "flat": 4,
        "down": 1,
        "dead": 0,
    }
    gold = [
        row
        for coin, price in end_prices.items()
        for row in series(coin, {1: 4, 2: price})
    ] + series("gap", {0: 1, 2: 9})
    assert answer(
        queries.top_movers, "direction place coin_id daily_return", gold_metrics=gold
    ) == [
        ("gain", 1, "z", 99),
        *[("gain", rank, coin, 1) for rank, coin in enumerate("abcdefghi", 2)],
        ("loss", 1, "down", -0.75),
    ]


def test_market_index(answer):
    daily_metrics = [
        ("triple", 1, 1, 1),
        ("triple", 2, 3, 99),
        ("half", 1, 2, 3),
        ("half", 2, 1, 1),
        ("half", 4, 2, 1),
    ]
    daily_metrics += [
        ("wild", 1, 1, 50),
        ("wild", 2, 4, 50),
        ("no cap", 1, 1, None),
        ("no cap", 2, 2, 5),
    ]
    gold = [
        (coin, march(day), price, cap, None) for coin, day, price, cap in daily_metrics
    ]
    assert answer(
        queries.market_index,
        "as_of_date member_count market_return index_level",
        gold_metrics=gold,
    ) == [
        (march(1), 0, 0, 100),
        (march(2), 2, (2 * 1 - 0.5 * 3) / 4, 112.5),
        (march(3), 0, 0, 112.5),
        (march(4), 0, 0, 112.5),
    ]


def test_return_correlations(answer):
    gold = (
        make_price_series("a", [1, -0.5] * 15)
        + make_price_series("b", [-0.5, 1] * 15)
        + make_price_series("peg", [0] * 30)
        + make_price_series("short", [1] * 29)
    )
    assert answer(
        queries.return_correlations,
        "coin_id leader_id common_days correlation",
        gold_metrics=gold,
    ) == [
        ("a", "b", 30, -1),
        ("a", "peg", 30, None),
        ("b", "a", 30, -1),
        ("b", "peg", 30, None),
        ("peg", "a", 30, None),
        ("peg", "b", 30, None),
    ]


def test_coin_market_beta(answer):
    gold = make_price_series("a", [1, -0.5] * 15) + make_price_series(
        "steady", [1] * 30
    )
    columns = "coin_id return_days beta alpha r_squared"
    assert answer(queries.coin_market_beta, columns, gold_metrics=gold) == [
        ("a", 30, 2, -1, 1),
        ("steady", 30, 0, 1, None),
    ]
    constant_price_rows = make_price_series("peg", [0] * 30) + make_price_series(
        "short", [0] * 29
    )
    assert answer(
        queries.coin_market_beta, columns, gold_metrics=constant_price_rows
    ) == [("peg", 30, None, None, None)]


def test_currency_quotes(answer):
    market_data = {
        "current_price": {"usd": "2", "USD": -1},
        "market_cap": {"usd": 0, "xau": "n/a"},
        "total_volume": [1],
    }
    body = json.dumps({"market_data": market_data})
    objects = [
        (object_path("a", march(1)), at(), body),
        (object_path("a", "2026-02-30"), at(), body),
    ]
    objects += [(object_path("cut", march(1)), at(), body[:-1])]
    assert answer(
        queries.currency_quotes,
        "coin_id currency price market_cap volume",
        bronze_objects=objects,
    ) == [
        ("a", "USD", -1, None, None),
        ("a", "usd", 2, 0, None),
        ("a", "xau", None, None, None),
    ]


def test_implied_fx_rates(answer):
    prices = [{"usd": 2, "eur": 2}] * 2 + [
        {"usd": "1", "eur": "4", "EUR": 3, "jpy": 0},
        {"usd": 1, "eur": 9},
    ]
    payloads = [
        json.dumps({"current_price": quotes})
        for quotes in [*prices, {"usd": 0, "eur": 1}]
    ] + ["{", None]
    silver = [
        (file_path("a", march(1)), None, None, None, None, None, None, payload)
        for payload in payloads
    ]
    columns = "as_of_date currency quote_count median_rate min_rate max_rate"
    assert answer(queries.implied_fx_rates, columns, silver_rows=silver) == [
        (march(1), "EUR", 1, 3, 3, 3),
        (march(1), "eur", 4, 2.5, 1, 9),
    ]
