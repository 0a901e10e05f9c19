"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import json
import math
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that schemas and rows match, ignoring row order and tolerating floating-point summation error."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [
        map(
            _normalize_json if field.name == "payload" else lambda value: value,
            table[field.name].to_pylist(),
        )
        for field in fields_floats_last
    ]
    return sorted(zip(*columns), key=lambda row: list(map(_sort_key, row)))


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(
            json.loads(text, parse_int=Fraction, parse_float=Fraction),
            sort_keys=True,
            default=repr,
        )
    except (TypeError, ValueError):
        return text


def _sort_key(value: object) -> tuple:
    return (0, 0) if value is None else (1, 0) if value != value else (2, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
