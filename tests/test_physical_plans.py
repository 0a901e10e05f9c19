"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from assayer.model import METRICS
from assayer.operators.staging import with_response_fields
from assayer.quality import queries as quality
from assayer.reports import queries as reports
from assayer.sources.tables import read_table
from tests.helpers import NO_BROADCAST_CONF, settings


@pytest.fixture
def plan(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        with settings(spark, NO_BROADCAST_CONF):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_json_is_parsed_once_regardless_of_downstream_filters(spark, small_dir, plan):
    responses_df = with_response_fields(
        read_table(spark, small_dir, "api_responses"), METRICS
    )
    physical_plan = plan(
        responses_df.dropna(subset=METRICS)
        .where("price_usd > 0 AND coin_id = 'a'")
        .select(METRICS)
    )
    assert physical_plan.count("parseJson") == 1
    assert (
        "EqualTo(coin_id,a)" in physical_plan
        and "elapsed_ms" not in physical_plan
        and "Python" not in physical_plan
    )


@pytest.mark.parametrize("query", [quality.bronze_audit, quality.silver_audit])
def test_audit_scans_layer_once(spark, small_dir, plan, query):
    physical_plan = plan(query(spark, small_dir))
    assert (
        count_nodes(physical_plan, "Scan") == 1
        and "payload:string" not in physical_plan
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.layer_reconciliation,
        quality.stale_price_runs,
        quality.price_spike_audit,
        reports.rolling_price_metrics,
        reports.filled_price_series,
        reports.max_drawdown,
        reports.price_candles,
        reports.smoothed_price_trend,
    ],
)
def test_query_uses_single_shuffle(spark, small_dir, plan, query):
    assert count_nodes(plan(query(spark, small_dir)), "Exchange") == 1
