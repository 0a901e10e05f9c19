"""Compare the approximate queries with exact results."""

import bisect
import math

import pytest

from assayer.monitoring.queries import distinct_key_rollup
from assayer.quality.queries import metric_quantile_profile, sampled_bronze_audit
from assayer.sql_parts import BRONZE
from tests.comparison import run_sql
from tests.helpers import collect_sorted_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_key = {}
    for row in run_sql("FROM gold_metrics", data_dir).to_pylist():
        for metric in ("price_usd", "market_cap_usd", "volume_usd"):
            values_by_key.setdefault((row["as_of_date"], metric), []).append(
                row[metric]
            )
    actual = collect_sorted_rows(metric_quantile_profile(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(values_by_key)
    for day, metric, value_count, skipped_count, *quantiles in actual:
        finite_values = sorted(
            value
            for value in values_by_key[day, metric]
            if value is not None and math.isfinite(value)
        )
        assert (value_count, skipped_count) == (
            len(finite_values),
            len(values_by_key[day, metric]) - len(finite_values),
        )
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect.bisect_left(finite_values, value) + 1
            max_rank = bisect.bisect_right(finite_values, value)
            tolerance = 1 + 0.002 * value_count
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * value_count
                <= max_rank + tolerance
            )


def test_distinct_counts_from_daily_sketches_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        """
        SELECT label, count(*), count(DISTINCT coin_id), count(DISTINCT (coin_id, as_of_date))
        FROM (SELECT *, unnest([strftime(received_at, '%Y-%m-%d'), strftime(received_at, '%Y-%m'), 'all']) AS label
              FROM api_responses)
        GROUP BY label ORDER BY label
        """,
        data_dir,
    )
    actual = collect_sorted_rows(
        distinct_key_rollup(spark, data_dir).drop("period_kind")
    )
    for row, expected in zip(
        actual, (tuple(row.values()) for row in exact_counts.to_pylist()), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sampled_audit_is_deterministic_and_exact_for_small_inputs(spark, data_dir):
    null_rate_sql = ", ".join(
        f"avg(({metric} IS NULL)::INT)"
        for metric in ("market_cap_usd", "price_usd", "volume_usd")
    )
    total, *exact_rates = (
        run_sql(f"WITH {BRONZE} SELECT count(*), {null_rate_sql} FROM bronze", data_dir)
        .to_pylist()[0]
        .values()
    )
    actual = collect_sorted_rows(sampled_bronze_audit(spark, data_dir))
    assert actual == collect_sorted_rows(sampled_bronze_audit(spark, data_dir))
    for (_, object_count, sample_size, null_rate), expected in zip(
        actual, exact_rates, strict=True
    ):
        assert object_count == total
        assert (
            sample_size == total if total <= 10_000 else 10_000 <= sample_size <= 12_000
        )
        assert null_rate == pytest.approx(
            expected, abs=1e-12 if sample_size == total else 0.02
        )
