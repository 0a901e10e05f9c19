"""Helpers for the dates that a table covers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_date_subquery(df: DataFrame) -> Column:
    """Return the latest ``as_of_date`` in ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(F.max("as_of_date")).scalar()


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[date | None]:
    """Collect the distinct dates in ``df`` to the driver; the date range bounds the result size."""
    return [day for (day,) in df.select(date_column).distinct().collect()]


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest ``as_of_date`` in ``df``, including missing days."""
    date_range = df.agg(
        F.sequence(F.min("as_of_date"), F.max("as_of_date")).alias("days")
    )
    return date_range.select(F.explode("days").alias("as_of_date"))
