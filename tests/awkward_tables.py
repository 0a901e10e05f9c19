"""Small input tables covering edge cases: unusual ids, NaN, ties, duplicates and malformed documents.

All data is synthetic, including the corrupted texts, and is deterministic for a given seed.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

from assayer.catalog.standard import COLUMN_KEYS, MODEL_KEYS, SEMANTIC_TYPES

# The last two sort differently by code point and by UTF-16 code unit.
CLEAN_COINS = ["007", "7", "a b", "a%20b", "a+b", "a:b", "a/b", "", "～", "\U0001f600"]
FAULTY_COINS = ["Ab", "ab", "é", "币", "x.y", " pad "]
COINS = CLEAN_COINS + FAULTY_COINS

_FLAGS = ["true", "TRUE", "True", "true ", "false", "1", "", None]
_EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -1.5, math.nan, math.inf, -math.inf, 1e-9, 5e12]
_EDGE_CASE_VALUES = [
    None,
    "n/a",
    "",
    "1,204.50",
    "12.5",
    "1e3",
    " 5",
    "+5",
    "05",
    "NaN",
    "5d",
    True,
    [1],
    {},
    0,
    -2,
]
_MALFORMED_BODIES = [
    "",
    " \n",
    "[]",
    "null",
    "7",
    '"text"',
    "{}",
    "<html>",
    '{"a": 1} x',
    "{'a': 1}",
    "1, 2",
    '{"a": ',
]
_WRONG_TYPE_VALUES = [None, "text", "[]", "{}", 3, True, [], {}, [1, None]]
_FIELDS = ["current_price", "market_cap", "total_volume"]
_STAGES = [
    "ingest",
    "bronze_audit",
    "silver_write",
    "silver_audit",
    "gold_build",
    "completeness",
]
_TABLES = ["api_responses", "silver_rows", "gold_metrics"]
_COLUMNS = [
    "coin_id",
    "as_of_date",
    "price_usd",
    "volume_usd",
    "elapsed_ms",
    "http_status",
    "Price_USD",
    "a.b",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "coins": generator.coins(),
        "api_responses": generator.with_copies(generator.responses()),
        "bronze_objects": generator.objects(),
        "silver_rows": generator.silver(),
        "gold_metrics": generator.gold(),
        "load_runs": generator.runs(),
        "task_attempts": generator.with_copies(generator.attempts()),
        "contract_docs": generator.with_copies(generator.contracts()),
        "check_rules": generator.rules(),
        "snapshot_reviews": generator.verdicts(),
    }


def _date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


class _TableGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def mostly(self, default, alternatives: list, replacement_rate: float = 0.1):
        return self.choice(alternatives) if self.chance(replacement_rate) else default

    def fault_odds(self, coin: str) -> float:
        return 0.01 * 2 ** FAULTY_COINS.index(coin) if coin in FAULTY_COINS else 0

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def instant(self, day: date, day_offset: int = 0) -> datetime:
        """Return a timestamp drawn from a few times of day, so that ties and exact boundary values are common."""
        time_of_day = timedelta(
            minutes=self.choice([0, 405, 420, 435, 1439]),
            microseconds=self.choice([0, 0, 1, 999_999]),
        )
        return (
            datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
            + timedelta(days=day_offset)
            + time_of_day
        )

    def market_data(self, fault_rate: float):
        def make_currency_map():
            usd = self.mostly(
                self.choice([1, 2.5, "2.50", 1e11]), _EDGE_CASE_VALUES, fault_rate
            )
            currencies = self.sample(["eur", "USD", "a.b", "é"], 2)
            other_amounts = {
                name: self.mostly(self.randint(1, 9), _EDGE_CASE_VALUES)
                for name in currencies
            }
            return self.mostly(
                {**other_amounts, "usd": usd},
                [other_amounts, *_WRONG_TYPE_VALUES],
                fault_rate / 2,
            )

        extra_fields = self.choice(
            [{}, {"venues": [{"n1": None, "live": False}, [[-1e-7]], 'a": \\ 5']}]
        )
        return self.mostly(
            {**{field: make_currency_map() for field in _FIELDS}, **extra_fields},
            _WRONG_TYPE_VALUES,
            fault_rate / 2,
        )

    def document(self, fault_rate: float) -> str:
        body = json.dumps(
            {"id": "x", "market_data": self.market_data(fault_rate)},
            indent=self.choice([None, None, 1]),
        )
        return self.mostly(
            body, [*_MALFORMED_BODIES, body[:-1], body + "}", f" {body}\n"], fault_rate
        )

    def coins(self) -> list[tuple]:
        tracked_coins = [*COINS[:-1], "new"]
        return [
            (coin, self.choice(["sym", None]), coin.upper(), self.choice(_FLAGS))
            for coin in tracked_coins
        ]

    def responses(self) -> list[tuple]:
        rows = []
        for coin in COINS:
            fault_rate = self.fault_odds(coin)
            for day in _date_range(date(2026, 1, 20), 50):
                statuses = [200] + self.choices(
                    [200, 200, 429, 500, None], k=self.choice([0, 0, 1, 6])
                )
                for status in self.mostly(statuses, [[], [404]], fault_rate):
                    received_at = self.instant(
                        day,
                        self.mostly(
                            0, [1, 2, 35, 36, -1], 0.1 if len(statuses) > 1 else 0.01
                        ),
                    )
                    body = self.mostly(
                        self.document(fault_rate), [None], fault_rate / 4
                    )
                    rows.append(
                        (
                            coin,
                            day,
                            received_at,
                            status,
                            self.mostly(self.randint(1, 99), [None]),
                            body,
                        )
                    )
        return [
            (response_id, *row)
            for response_id, row in enumerate(self.sample(rows, len(rows)), start=-5)
        ]

    def objects(self) -> list[tuple]:
        objects_by_path = {}
        for coin in COINS:
            for day in _date_range(date(2026, 2, 12), 26):
                bad_dates = [
                    f"{day}_copy",
                    f"{day}_old",
                    "2026-02-30",
                    day.strftime("%d-%m-%Y"),
                    "",
                    "2027-01-01",
                ]
                for partition_date in self.mostly(
                    [day], [[], self.sample(bad_dates, 2), [day, *bad_dates[:2]]]
                ):
                    coin_dir = self.mostly(f"coin={coin}", ["upload"], 0.02)
                    objects_by_path[
                        f"bronze/market/{coin_dir}/date={partition_date}/raw.json"
                    ] = (self.instant(day), self.document(0.15))
        return [(path, *fields) for path, fields in objects_by_path.items()]

    def silver(self) -> list[tuple]:
        rows = []
        for coin in COINS:
            for day in _date_range(date(2026, 1, 15), 48):
                fault_rate = self.fault_odds(coin) * (day.day % 2)
                for file_stem in self.mostly(
                    ["data"], [["data", "data_1"], ["data", "data"] * 2], fault_rate
                ):
                    path = f"silver/history/coin={coin}/as_of_date={day}/{file_stem}.parquet"
                    row = (
                        self.mostly(
                            path,
                            [
                                "silver/history/restore/data.parquet",
                                path.replace("-0", "-9"),
                            ],
                            fault_rate,
                        ),
                        self.mostly(coin, [None, "ab"], fault_rate),
                        self.mostly(day, [None, day - timedelta(days=2)], fault_rate),
                        self.mostly(self.instant(day), [None], 0.3),
                        *[
                            self.mostly(
                                self.choice([1.0, 2.5]), _EDGE_CASE_NUMBERS, fault_rate
                            )
                            for _ in _FIELDS
                        ],
                        self.mostly(
                            json.dumps(self.market_data(0.1)),
                            [None, *_MALFORMED_BODIES],
                        ),
                    )
                    rows += [row] * self.mostly(1, [2, 3], fault_rate / 2)
        return rows

    def gold(self) -> list[tuple]:
        days = _date_range(date(2025, 12, 20), 69)
        feeds = [
            [
                (self.uniform(1, 3), float(self.randint(1, 4)), self.uniform(1, 9))
                for _ in days
            ]
            for _ in COINS
        ]
        feeds[1] = [(1.0, 5.0, 2.0)] * len(days)
        feeds[2] = [(self.choice([1.0, 1.0, 1.0, 3.0, 9.5]), 2.5, 1.0) for _ in days]
        rows = []
        for coin_index, coin in enumerate(COINS[1:], start=1):
            copied_indices = self.sample(
                range(len(days)), self.choice([0, 4, 5, 7, 30])
            )
            for day_index in range(
                self.choice([0, 0, 9]), len(days) - self.choice([0, 0, 12])
            ):
                metrics = feeds[
                    coin_index - (day_index in copied_indices and coin_index > 3)
                ][day_index]
                if day_index != 40 and not self.chance(self.fault_odds(coin)):
                    fault_rate = self.fault_odds(coin)
                    rows.append(
                        (
                            coin,
                            days[day_index],
                            *[
                                self.mostly(value, _EDGE_CASE_NUMBERS, fault_rate)
                                for value in metrics
                            ],
                        )
                    )
        return [
            *rows,
            ("never priced", days[3], None, 1.0, None),
            ("once", days[5], 2.0, 2.0, 2.0),
        ]

    def runs(self) -> list[tuple]:
        def make_run_config():
            return self.choice([True, False, None]), self.choice(
                [None, -2, 0, 1, 2, 20, 21, 45]
            )

        days = self.choices(_date_range(date(2026, 2, 16), 10), k=150)
        return [
            (
                run_id,
                self.choice(COINS[::2]),
                day,
                self.instant(day, self.mostly(0, [-3, 1, 5], 0.3)),
            )
            + (self.mostly(make_run_config(), [None], 0.3), self.choice(_FLAGS))
            for run_id, day in enumerate(days)
        ]

    def attempts(self) -> list[tuple]:
        rows = []
        for run_id in range(5, 155):
            for stage in _STAGES:
                for batch_no in self.mostly(
                    [0, 1] if stage == "ingest" else [None], [[], [0], [None, 7]], 0.2
                ):
                    for try_no in self.mostly([1], [[1, 2], [2, 2, 1]], 0.2):
                        started_at = self.instant(date(2026, 2, 16), self.randint(0, 9))
                        outcome = self.mostly("success", ["failed", "running"])
                        processed_count = self.choice([None, 0, 1, 1, 1, 2, 20])
                        ended_at = self.mostly(started_at, [None])
                        rows.append(
                            (
                                run_id,
                                stage,
                                batch_no,
                                try_no,
                                started_at,
                                ended_at,
                                outcome,
                                processed_count,
                            )
                        )
        return [
            (attempt_id, *row)
            for attempt_id, row in enumerate(self.sample(rows, len(rows)))
        ]

    def misshapen(self, fields: dict, fault_rate: float):
        corrupted_fields = {
            key: self.mostly(value, _WRONG_TYPE_VALUES, fault_rate)
            for key, value in fields.items()
            if not self.chance(fault_rate)
        }
        return self.mostly(corrupted_fields, _WRONG_TYPE_VALUES, fault_rate / 2)

    def contract(self, fault_rate: float) -> str:
        def make_column():
            meta = dict(
                zip(
                    COLUMN_KEYS,
                    [
                        "count",
                        self.chance(0.5),
                        "USD",
                        self.choice([0, 1, 2.5, 50, "0", None]),
                    ],
                )
            )
            edge_case_types = [" Date ", "İdentifier", "", 0, 0.5, False]
            meta["semantic_type"] = self.mostly(
                self.choice(SEMANTIC_TYPES), edge_case_types, fault_rate * 3
            )
            return self.misshapen(
                {
                    "name": self.choice(_COLUMNS),
                    "meta": self.misshapen(meta, fault_rate),
                },
                fault_rate,
            )

        def make_model():
            model_index = self.randrange(90)
            meta = {
                **dict.fromkeys(MODEL_KEYS),
                "owner_team": self.choice(["a", "A", ""]),
                "layer": "gold",
            }
            meta["pii"] = self.mostly(False, [True, True, "true", 1], 0.15)
            meta["upstream_models"] = [
                f"m{model_index - offset}"
                for offset in self.sample([1, 2, 3], self.randint(0, 2))
            ]
            cyclic_refs = [[f"m{model_index}", 5], [f"m{model_index - 4}", None]]
            meta["downstream_models"] = self.mostly(
                [f"m{model_index + 1}"], cyclic_refs, model_index / 600
            )
            columns = [make_column() for _ in range(self.randint(0, 4))]
            name = self.mostly(f"m{model_index}", _TABLES, 0.25)
            return self.misshapen(
                {
                    "name": name,
                    "meta": self.misshapen(meta, fault_rate),
                    "columns": columns,
                },
                fault_rate,
            )

        body = json.dumps(
            self.misshapen(
                {"models": [make_model() for _ in range(self.randint(1, 5))]},
                fault_rate,
            )
        )
        return self.mostly(body, _MALFORMED_BODIES, fault_rate)

    def contracts(self) -> list[tuple]:
        paths = [
            "bare.yml",
            "/rooted.yml",
            *[f"p{i % 25}/models/f{i}/schema.yml" for i in range(60)],
        ]
        return [
            (
                doc_id,
                self.choice(paths),
                self.instant(date(2025, 11, 1), self.randint(0, 60)),
                self.contract(self.choice([0, 0.1])),
            )
            for doc_id in range(200)
        ]

    def rules(self) -> list[tuple]:
        def sample_columns():
            return self.mostly(
                self.choices(_COLUMNS[:6], k=self.choice([1, 1, 2])),
                [None, [], [None], _COLUMNS[-2:]],
            )

        return [
            (rule_id, self.mostly(self.choice(_TABLES), ["coins", "GOLD_METRICS"]))
            + (
                self.choice(["not_null", "unique", "min", "min", "Min"]),
                sample_columns(),
            )
            + (
                self.mostly(
                    self.choice([0.0, 1.0, 2.5, 50.0]), _EDGE_CASE_NUMBERS, 0.3
                ),
            )
            for rule_id in range(150)
        ]

    def verdicts(self) -> list[tuple]:
        days = self.choices(_date_range(date(2025, 12, 15), 40), k=60)
        return [
            (
                review_id,
                self.choice(COINS),
                day,
                self.instant(day),
                self.choice([True, False, None]),
            )
            for review_id, day in enumerate(days)
        ]
