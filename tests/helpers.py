"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.session import new_scratch_path
from assayer.sources.schemas import SCHEMAS

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def march(day: int) -> date:
    """Return the given day of March 2026; values of 0 and below roll back into February."""
    return date(2026, 3, 1) + timedelta(days=day - 1)


def at(minutes: float = 0, day: int = 10) -> datetime:
    return datetime(2026, 3, day, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def make_snapshot_json(
    price: object = 1.0, market_cap: object = 10.0, volume: object = 100.0
) -> str:
    market_data = {
        "current_price": {"usd": price},
        "market_cap": {"usd": market_cap},
        "total_volume": {"usd": volume},
    }
    return json.dumps({"market_data": market_data})


def object_path(coin: str, day: object) -> str:
    return f"bronze/market/coin={coin}/date={day}/raw.json"


def file_path(coin: str, day: object, file_stem: str = "data") -> str:
    return f"silver/history/coin={coin}/as_of_date={day}/{file_stem}.parquet"


def make_silver_row(coin: str, day: date, price: float | None = 1.0) -> tuple:
    return file_path(coin, day), coin, day, at(), price, 10.0, 100.0, "{}"


def make_fact_row(
    coin: str | None, day: date | None, price: float | None = 1.0
) -> tuple:
    return coin, day, price, 10.0, 100.0


def series(coin: str, prices_by_day: dict[int, float | None]) -> list[tuple]:
    """Build a coin's gold rows from prices keyed by day of March."""
    return [
        make_fact_row(coin, march(day), price) for day, price in prices_by_day.items()
    ]


def make_response_row(
    response_id: int,
    coin: str,
    day: date,
    body: str | None = make_snapshot_json(),
    status: int | None = 200,
    minutes: float = 0,
) -> tuple:
    return response_id, coin, day, at(minutes), status, 10, body


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the directories of materialized tables that have not been released."""
    return set(
        Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent.glob(
            "rows-*"
        )
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
