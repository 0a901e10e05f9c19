import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from assayer.functions import json_values as J
from assayer.operators.staging import with_snapshot_fields
from tests.helpers import make_df, collect_sorted_rows, make_snapshot_json


def read(spark, texts, extractor):
    parsed_df = J.with_parsed_json(
        make_df(spark, list(enumerate(texts)), "place int, text string"),
        "text",
        "value",
    )
    return [
        value
        for _, value in collect_sorted_rows(
            parsed_df.select("place", extractor(F.col("value")))
        )
    ]


def is_json(text):
    try:
        json.loads(text, parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return True


def test_json_validation_matches_strict_parser(spark):
    # Synthetic inputs: almost-valid JSON and random mutations of a valid document.
    texts = [
        "",
        " ",
        "NaN",
        "[1,]",
        "{'a': 1}",
        "1 2",
        "1,2",
        "[1] ]",
        "01",
        "1.",
        '"\t"',
        "﻿{}",
        "/**/1",
        "tru",
    ]
    texts += [
        f'{make_snapshot_json()},"end:5f0c1d9e"] junk',
        "[" * 5_000,
        f"[{'{},' * 2_000}]",
        f'["{"a" * 60_000}",]',
    ]
    texts += ["null", " 7\r\n", '{"a": 1, "a": 2}', "1E+400", '""']
    valid_json = '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\"\\u00e9"}}'
    rng = random.Random(0)
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:offset]
            + rng.choice(["", *'{}[],:"\\ 0e.-\n'])
            + valid_json[offset + rng.choice([0, 1, 99]) :]
        )
    assert read(spark, texts, F.isnotnull) == list(map(is_json, texts))


def test_number_or_quoted_requires_json_number_syntax(spark):
    accepted = {
        "2": 2.0,
        '"12.5"': 12.5,
        "-1e-7": -1e-7,
        '"1E+3"': 1000.0,
        "1e999": math.inf,
        '"1e999"': math.inf,
    }
    invalid_strings = [
        "n/a",
        "",
        "1,204.50",
        " 5",
        "5\n",
        "+5",
        "05",
        "5d",
        "NaN",
        "Infinity",
    ]
    rejected = [*map(json.dumps, invalid_strings), "true", "[1]"]
    assert read(spark, [*accepted, *rejected], J.number_or_quoted) == [
        *accepted.values()
    ] + [None] * len(rejected)


def test_numbers_parse_without_precision_loss(spark):
    rng = random.Random(0)
    numbers = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(2000)]
    assert read(spark, list(map(repr, numbers)), J.number_or_quoted) == numbers


def test_strings_are_not_coerced_to_other_json_types(spark):
    texts = ['"true"', "true", '"1"', "1", '"{}"', "{}", "null"]
    assert read(spark, texts, J.string) == ["true", None, "1", None, "{}", None, None]
    assert read(spark, texts, J.boolean) == [None, True, None, None, None, None, None]
    assert read(spark, texts, J.number) == [None, None, None, 1.0, None, None, None]
    assert read(spark, texts, J.is_object) == [
        False,
        False,
        False,
        False,
        False,
        True,
        False,
    ]


def test_payload_exactly_matches_market_data_used_for_metrics(spark):
    def parse_lossless(text):
        return json.loads(text, parse_float=Fraction, parse_constant=int)

    bodies = [
        '{"market_data": {"current_price": {"usd": 1}}, "market_data": {"current_price": {"usd": 2}}}',
        '{"market_data": {"current_price": {"usd": 120450000.123456789012345678}}}',
        '{"market_data": {"current_price": {"usd": 1e999}, "Infinity": ["Infinity", -1e999, "\\"Infinity"]}}',
    ]
    actual = collect_sorted_rows(
        with_snapshot_fields(
            make_df(spark, [(body,) for body in bodies], "body string"),
            ["price_usd", "payload"],
        )
    )
    assert sorted(price for _, price, _ in actual) == [
        2.0,
        120450000.12345679,
        math.inf,
    ]
    assert [parse_lossless(payload) for _, _, payload in actual] == [
        parse_lossless(body)["market_data"] for body, _, _ in actual
    ]


@pytest.mark.parametrize(
    "text",
    [json.dumps({"a": "b", "n" * 60_000: 1}), "[" * 1_000 + "]" * 1_000, "1" * 1_100],
    ids=["name", "depth", "digits"],
)
def test_document_exceeding_parser_limits_raises_unless_skip_is_enabled(spark, text):
    with pytest.raises(Exception, match=J.SKIP_OVERSIZED):
        read(spark, [text], F.isnotnull)
    lenient_session = spark.newSession()
    lenient_session.conf.set(J.SKIP_OVERSIZED, "true")
    assert read(lenient_session, [text], F.isnotnull) == [False]
