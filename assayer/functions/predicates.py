"""Reusable column predicates."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def is_finite(column: str) -> Column:
    """Check whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < math.inf


def is_usable(column: str) -> Column:
    """Check whether a metric is finite and positive, and therefore safe to use in ratios and logarithms."""
    return (F.col(column) > 0) & is_finite(column)


def usable_or_null(column: str) -> Column:
    """Return the metric if it is finite and positive, otherwise null."""
    return F.when(is_usable(column), F.col(column))
