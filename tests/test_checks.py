import math

import pytest

from assayer.model import KEY
from assayer.operators.checks import (
    AuditFailed,
    RowCheck,
    CheckSuite,
    audit,
    failing_rows,
    not_negative,
    not_null,
    repeated_keys,
    require_checks_passed,
)
from assayer.quality.layers import freshness, require_fresh_table
from assayer.quality.rules import apply_rules
from tests.helpers import make_fact_row, make_df, march, collect_sorted_rows

SUITE = CheckSuite([*not_null("coin_id", "price_usd"), *not_negative("price_usd")], KEY)


@pytest.fixture
def faulty(spark):
    rows = [make_fact_row("a", march(1))] * 3 + [make_fact_row(None, march(5))] * 2
    rows += [make_fact_row("a", march(2), 0.0), make_fact_row("a", march(3), -0.01)]
    rows += [make_fact_row("a", march(4), None), make_fact_row("b", march(4), math.nan)]
    return make_df(spark, rows, "gold_metrics")


def test_audit_counts_failures_per_check(faulty):
    assert collect_sorted_rows(audit(faulty, SUITE)) == [
        ("not_negative", "price_usd", 1, False),
        ("not_null", "coin_id", 2, False),
        ("not_null", "price_usd", 1, False),
        ("unique", "key", 1, False),
    ]


def test_duplicate_key_check_ignores_keys_containing_nulls(faulty):
    assert collect_sorted_rows(repeated_keys(faulty, KEY)) == [("a", march(1), 3)]


def test_row_check_accepts_custom_predicate(faulty):
    check = RowCheck("isn't free", "price", "price_usd = 0")
    assert collect_sorted_rows(
        failing_rows(faulty, [check]), "as_of_date", "check_name"
    ) == [(march(2), "isn't free")]
    assert collect_sorted_rows(audit(faulty, CheckSuite([check]))) == [
        ("isn't free", "price", 1, False)
    ]


def test_require_checks_passed_reports_failed_check_and_accepts_empty_table(faulty):
    with pytest.raises(AuditFailed, match="not_negative"):
        require_checks_passed(audit(faulty, SUITE), "The audit")
    require_checks_passed(audit(faulty.limit(0), SUITE), "The audit")


def test_freshness_fails_for_stale_or_empty_table_but_not_stale_coin(faulty):
    gold_df = faulty.dropna(subset="coin_id")
    require_fresh_table(
        freshness(
            gold_df,
            make_df(gold_df.sparkSession, [("never loaded",)], "coin_id string"),
            march(4),
        )
    )
    for df, day in ((gold_df, march(5)), (gold_df.limit(0), march(1))):
        with pytest.raises(AuditFailed):
            require_fresh_table(freshness(df, gold_df, day))


def test_failure_counts_are_exact_for_thousands_of_min_rules(spark, uncoalesced):
    values = [(i % 97 / 2,) for i in range(500)]
    rules = [(rule_id, "t", "min", ["x"], rule_id / 40 - 1) for rule_id in range(2_100)]
    result_df = apply_rules(
        make_df(spark, rules, "check_rules"), {"t": make_df(spark, values, "x double")}
    )
    expected = [(rule[0], sum(x < rule[-1] for (x,) in values)) for rule in rules]
    assert collect_sorted_rows(result_df, "rule_id", "failures") == expected
