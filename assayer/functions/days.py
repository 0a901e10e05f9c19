"""UTC date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_time(day: Column | str, hour: int) -> Column:
    """Return the timestamp at the start of the given UTC hour on a date."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * _SECONDS_PER_DAY + hour * 3_600
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def coin_history_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by date.

    Intended for tables with one row per coin and date, where the number of dates bounds the partition size.
    """
    return Window.partitionBy("coin_id").orderBy("as_of_date")


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-coin range window between two calendar-day offsets, regardless of gaps in the data."""
    return (
        Window.partitionBy("coin_id")
        .orderBy(F.unix_date("as_of_date"))
        .rangeBetween(start_offset, end_offset)
    )


def previous_day_value(value: Column | str) -> Column:
    """Return the coin's value on the previous calendar day, or null if that day has no row."""
    is_consecutive = F.lag("as_of_date").over(coin_history_window()) == F.date_sub(
        "as_of_date", 1
    )
    return F.when(is_consecutive, F.lag(value).over(coin_history_window()))
