"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan: O(n log n), versus O(n^2) for repeated appends."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, index: x + F.coalesce(F.get(sums, index - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda power: F.pow(2, power).cast("int")),
            values,
            add_shifted,
        )

    return bind_once(numbers, scan)
