"""All credentials here are made up for the tests."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayer.llm.secret_scan import max_window_entropy, scan_secrets
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import documents, get_executed_plan, generate_text, runs_python

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ALPHANUMERIC = string.digits + string.ascii_letters


def known_shapes(text):
    matches = [
        (match.start(), 0, "assign", match.end())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) > 11
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(spark, rows, **options):
    results = collect_sorted_rows(scan_secrets(documents(spark, rows), **options))
    return [
        [(span["kind"], span["start"], span["end"]) for span in secrets]
        for _, secrets in results
    ]


def generate_key(seed, alphabet, length=40):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_pattern_rules_match_reference_regex_search(spark):
    fragments = [
        "ToKen",
        "api_key",
        "APIKEY",
        "secret",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "QWERTY7",
        "😀",
        "\n",
    ]
    fragments += ["0a1b2c3d", "x.y/z", "=", "password="]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(400)
    ]
    texts += [
        "token=secret: abcdefghijklmnop",
        "AKIA" + "Q" * 13,
        "AKIA" + "Q" * 14,
        "f" * 15,
        "f" * 16,
    ]
    expected = list(map(known_shapes, texts))
    assert {kind for matches in expected for kind, *_ in matches} == {
        "assign",
        "access",
        "hex",
    }
    assert spans(spark, texts, classes=()) == expected


def test_max_window_entropy_matches_brute_force(spark):
    def compute_entropy(window):
        return -sum(
            count / 12 * math.log2(count / 12) for count in Counter(window).values()
        )

    keys = [
        generate_key(seed, ALPHANUMERIC[: 1 + seed % 30], 12 + seed % 50)
        for seed in range(90)
    ]
    entropy_df = make_df(spark, [(key,) for key in keys], "key string").select(
        "key", max_window_entropy(F.col("key"), ALPHANUMERIC, 12)
    )
    for key, max_entropy in collect_sorted_rows(entropy_df):
        assert max_entropy == pytest.approx(
            max(
                compute_entropy(key[start : start + 12])
                for start in range(len(key) - 11)
            ),
            abs=1e-5,
        )


def test_detects_random_keys_of_each_character_class_even_when_padded(spark):
    alphabets = {
        "hex": "0123456789ABCDEF",
        "upper": ALPHANUMERIC[:10] + ALPHANUMERIC[36:],
        "lower": ALPHANUMERIC[:36],
    }
    alphabets["mixed"] = ALPHANUMERIC + "+/"
    cases = [
        (name, generate_key(seed, alphabet))
        for name, alphabet in alphabets.items()
        for seed in range(50)
    ]
    cases.append(("mixed", "A" * 200 + generate_key(0, ALPHANUMERIC) + "A" * 200))
    actual = spans(spark, [f"é {key}." for _, key in cases], rules=())
    assert all(
        (f"entropy_{name}", 2, 2 + len(key)) in secrets
        for (name, key), secrets in zip(cases, actual)
    )


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "getUserProfileByAccountKey",
        "docs/v2/Quick-Start_Guide/zebra",
        ALPHANUMERIC,
    ]
    false_positives.append(f"sha512-{generate_key(1, ALPHANUMERIC)}")
    assert all(spans(spark, false_positives, rules=(), allow_list=()))
    assert not any(
        spans(spark, [*false_positives, generate_text(0, 2_000), "ab12" * 20], rules=())
    )
    assert spans(spark, ["password = example_example"]) == [[("assign", 0, 26)]]


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    rows = [
        (None, "a" * 16),
        (None, "a" * 16),
        (1, None),
        (2, ""),
        (3, f"😀{'b' * 16}" * 30_000),
    ]
    *short_doc_spans, long_doc_spans = spans(spark, rows)
    assert short_doc_spans == [[("hex", 0, 16)], [("hex", 0, 16)], [], []]
    assert long_doc_spans == [("hex", 17 * i + 1, 17 * i + 17) for i in range(30_000)]
    assert spans(spark, []) == []
    scan_df = scan_secrets(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert not runs_python(scan_df) and "Exchange" not in get_executed_plan(scan_df)
