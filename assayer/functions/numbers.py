"""Numeric helpers that are robust to outliers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_of(sorted_values: Column) -> Column:
    """Return the exact median of a sorted array, or null if it is empty."""
    size = F.size(sorted_values)
    low, high = (
        F.get(sorted_values, F.floor(position / 2).cast("int"))
        for position in (size - 1, size)
    )
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, treating null as 0."""
    return F.least(
        F.greatest(F.zeroifnull(value), F.lit(float(low))), F.lit(float(high))
    )
