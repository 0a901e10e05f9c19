"""Test properties that small, unordered comparisons miss: row order, symmetry and groups spanning partitions."""

import pytest

from assayer.catalog import queries as catalog
from assayer.catalog import sql as catalog_sql
from assayer.monitoring import queries as monitoring
from assayer.monitoring import sql as monitoring_sql
from assayer.reports import queries as reports
from assayer.reports import sql as reports_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.helpers import (
    make_fact_row,
    march,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed tables and return their directory.

    Half of the responses share one key, all revisions belong to one file, and most coins share a date and market cap.
    """
    tables = generate_edge_case_tables(seed=1)
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        api_responses=[
            (row[0], "007", march(1), *row[3:]) if row[0] % 2 else row
            for row in tables["api_responses"]
        ],
        load_runs=tables["load_runs"],
        contract_docs=[
            (row[0], "one/schema.yml", *row[2:]) for row in tables["contract_docs"]
        ],
        gold_metrics=tables["gold_metrics"]
        + [make_fact_row(f"crowd{i}", march(-5)) for i in range(1_000)],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            monitoring.snapshot_revision_history,
            monitoring_sql.SNAPSHOT_REVISION_HISTORY,
        ),
        (monitoring.correction_lag_profile, monitoring_sql.CORRECTION_LAG_PROFILE),
        (monitoring.run_known_prices, monitoring_sql.RUN_KNOWN_PRICES),
        (catalog.contract_drift, catalog_sql.CONTRACT_DRIFT),
        (reports.market_cap_ranking, reports_sql.MARKET_CAP_RANKING),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_skewed_group_split_across_partitions_matches_sql(
    spark, hot_dir, uncoalesced, query, sql
):
    assert_matches_sql(query(spark, hot_dir), sql, hot_dir)


def test_price_report_is_sorted_by_date_and_coin(spark, awkward_dir, uncoalesced):
    rows = reports.price_report(spark, awkward_dir).collect()
    keys = [(row.as_of_date, row.coin_id) for row in rows]
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
    assert keys == sorted(keys)


def test_moving_averages_continue_across_arrow_batches(spark, awkward_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        trend_df = reports.smoothed_price_trend(spark, awkward_dir)
        assert_matches_sql(trend_df, reports_sql.SMOOTHED_PRICE_TREND, awkward_dir)


def test_correlations_between_leaders_are_exactly_symmetric(spark, medium_dir):
    rows = collect_sorted_rows(reports.return_correlations(spark, medium_dir))
    correlations = {(coin, leader): value for coin, leader, _, value in rows}
    leader_pairs = [pair for pair in correlations if pair[::-1] in correlations]
    assert leader_pairs and all(
        correlations[pair] == correlations[pair[::-1]] for pair in leader_pairs
    )
