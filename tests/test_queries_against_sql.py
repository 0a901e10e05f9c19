"""Test that every query with reference SQL matches it on realistic, edge-case and empty tables."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.helpers import settings

PACKAGES = [
    "plans",
    "streaming",
    "sources",
    "operators",
    "quality",
    "monitoring",
    "catalog",
    "reports",
]
SQL_NAMES = {
    "staging_views_sql": "LAYERS_BY_DAY",
    "check_min_bound": "NEGATIVE_PRICE_ROWS",
}

# Approximate queries, schema inference and the rate-limited fetch are tested separately.
WITHOUT_SQL = {
    "bronze_scan",
    "distinct_key_rollup",
    "metric_quantile_profile",
    "sampled_bronze_audit",
}


def get_query_sql_pairs(package):
    queries, sql = (
        importlib.import_module(f"assayer.{package}.{module}")
        for module in ("queries", "sql")
    )
    return {
        name: (query, getattr(sql, SQL_NAMES.get(name, name.upper())))
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
        and not name.startswith("_")
        and name not in WITHOUT_SQL
    }


QUERY_SQL_PAIRS = {
    name: pair
    for package in PACKAGES
    for name, pair in get_query_sql_pairs(package).items()
}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle.

    The session time zone has a large, fractional-hour UTC offset, which must not affect any result.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare(name):
        query, sql = QUERY_SQL_PAIRS[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with settings(
        spark, {"spark.sql.session.timeZone": "America/St_Johns"}
    ), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
