import os
from pathlib import Path

import pytest

from assayer.session import SMALL_TABLES, build_session
from assayer.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import collect_sorted_rows, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        **SMALL_TABLES,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), [])
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that even small inputs are spread across several tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given tables.

    The helper returns the selected columns as sorted rows, with doubles rounded.
    """

    def run_query(query, columns, **tables):
        rows = collect_sorted_rows(
            query(spark, write_tables(tmp_path, **tables)), *columns.split()
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query
