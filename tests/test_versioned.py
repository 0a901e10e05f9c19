from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from assayer.operators.incremental import append
from assayer.sources.files import HadoopFileStore
from assayer.sources.published import open_gold
from tests.helpers import make_arrow_table, make_fact_row, march

ROWS = [
    make_fact_row(None, None),
    make_fact_row("007", march(1)),
    make_fact_row("a b/%20:币", march(2)),
]


def test_table_opens_at_latest_version(lake):
    for expected_version in range(20):
        assert lake.gold().version == expected_version
        lake.gold().publish()


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    file_store = HadoopFileStore(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        for trial in range(15):
            results = list(
                pool.map(
                    file_store.create_record,
                    [f"races/{trial}"] * 8,
                    [{"writer": n} for n in range(8)],
                )
            )
            assert results.count(True) == 1
            assert file_store.read_record(f"races/{trial}")["writer"] == results.index(
                True
            )


def test_corrupt_metric_column_makes_gold_unreadable(spark, tmp_path):
    path = tmp_path / "gold.parquet"
    pq.write_table(
        make_arrow_table(
            [make_fact_row("a", march(1), float(price)) for price in range(5_000)],
            "gold_metrics",
        ),
        path,
    )
    # Simulate corruption by overwriting the start of the price column's first data page.
    with path.open("r+b") as file:
        file.seek(pq.read_metadata(path).row_group(0).column(2).data_page_offset)
        file.write(b"\xff" * 200)
    assert open_gold(spark, str(path)).status == "unreadable"
