"""Order-dependent operations for groups too large for a single task.

A window function processes each group in one task. To handle skew, this module range-partitions the rows
into evenly sized partitions (*slices*), so a large group can span multiple tasks. Each partition is
processed independently and then adjusted by the prefix aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayer.session import checkpoint, materialize

SLICE = "slice_no"
SLICE_POS = "slice_pos"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_SKETCH_ACCURACY = 10_000
_MEDIAN_MARGIN = 4 / _SKETCH_ACCURACY


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending ``order``, nulls first. Uses partial aggregation to limit skew."""
    return _deduplicate_by_key(rows, key, F.min_by, order)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ascending ``order``, nulls first."""
    return _deduplicate_by_key(rows, key, F.max_by, order)


def descending_sort_key(number: Column) -> Column:
    """Build an ascending sort key that orders NaN first, then numbers descending, then nulls."""
    return F.struct(number.isNull(), ~F.isnan(number), -number)


def range_partition_sorted(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``order``, adding the partition ID ``slice_no`` and row offset ``slice_pos``.

    ``order`` should not have large groups of ties. Range boundaries are sampled, so the result is
    materialized to keep the partitioning stable across reads.
    """
    return materialize(_sort_into_slices(rows, order))


def with_earlier_sum(
    sliced: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value`` over the preceding rows of each group, or 0 for the first row.

    ``sliced`` must be the unfiltered output of :func:`range_partition_sorted` on the ``group`` and ``order``
    columns. The ``group`` columns must not be null.
    """
    local_sum = F.sum(value).over(
        _slice_window(group, order).rowsBetween(*_PRECEDING_ROWS)
    )
    df = _with_prefix_aggregate(sliced, name, local_sum, value, group, F.sum)
    return df.withColumn(name, F.zeroifnull(name) + F.zeroifnull("carried")).drop(
        "carried"
    )


def with_earlier_max(
    sliced: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Like :func:`with_earlier_sum`, but add the maximum preceding non-null value, or null if there is none."""
    local_max = F.max(value).over(
        _slice_window(group, order).rowsBetween(*_PRECEDING_ROWS)
    )
    df = _with_prefix_aggregate(sliced, name, local_max, value, group, F.max)
    return df.withColumn(name, F.greatest(name, "carried")).drop("carried")


def with_previous(
    sliced: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Like :func:`with_earlier_sum`, but add the previous row's value (lag), or null for a group's first row."""
    local_lag = F.lag(value).over(_slice_window(group, order))
    df = _with_prefix_aggregate(
        sliced, name, local_lag, F.struct(*order, value.alias("value")), group, F.max
    )
    previous = F.when(F.col(SLICE_POS) == 0, F.col("carried.value")).otherwise(
        F.col(name)
    )
    return df.withColumn(name, previous).drop("carried")


def with_global_row_number(
    rows: DataFrame, name: str, order: Sequence[str]
) -> DataFrame:
    """Add consecutive row numbers starting at 1 and return the rows in that order, using one distributed sort."""
    sliced = checkpoint(_sort_into_slices(rows, order))
    # The window and the broadcast hold one row per partition, and the join does not shuffle the sorted rows.
    preceding_count = F.sum("count").over(Window.orderBy(SLICE)) - F.col("count")
    offsets = (
        sliced.groupBy(SLICE)
        .count()
        .select(SLICE, (preceding_count + 1).alias("start"))
    )
    row_number = F.col("start") + F.col(SLICE_POS)
    return sliced.join(F.broadcast(offsets), SLICE).select(
        row_number.alias(name), *rows.columns
    )


def with_median_input(
    rows: DataFrame, name: str, value: str, group: Sequence[str]
) -> DataFrame:
    """Add a low-cardinality copy of ``value`` that preserves the exact median of each group.

    Spark's exact median collects a group's distinct values in one task. A quantile sketch gives bounds on
    the median that allow for its maximum error. Clamping to those bounds leaves about one in a thousand
    values distinct without changing the median. ``rows`` is read twice.
    """
    median_bounds = F.percentile_approx(
        value, [0.5 - _MEDIAN_MARGIN, 0.5 + _MEDIAN_MARGIN], _SKETCH_ACCURACY
    )
    group_bounds = materialize(rows.groupBy(*group).agg(median_bounds.alias("bracket")))
    clamped = F.least(F.greatest(value, F.col("bracket")[0]), F.col("bracket")[1])
    return (
        rows.join(group_bounds, list(group))
        .withColumn(name, F.when(F.isnotnull(value), clamped))
        .drop("bracket")
    )


def _sort_into_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    # The lower 33 bits of the ID hold the row offset within the partition.
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumns({SLICE: F.spark_partition_id(), SLICE_POS: position})


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Callable,
    order: Sequence[Column | str],
) -> DataFrame:
    non_key_struct = F.struct(*[column for column in rows.columns if column not in key])
    deduplicated = rows.groupBy(*key).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(*key, "picked.*").select(rows.columns)


def _slice_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(SLICE, *group).orderBy(*order)


def _with_prefix_aggregate(
    sliced: DataFrame,
    name: str,
    local_result: Column,
    value: Column,
    group: Sequence[str],
    agg_func: Callable,
) -> DataFrame:
    """Add ``local_result`` as ``name``, and aggregate ``value`` over the group's prior partitions as ``carried``."""
    # Only a partition's first group can continue from the previous one, so both broadcasts hold a row per partition.
    boundary_groups = sliced.where(F.col(SLICE_POS) == 0).select(*group)
    prefix_window = (
        Window.partitionBy(*group).orderBy(SLICE).rowsBetween(*_PRECEDING_ROWS)
    )
    prefix_aggregates = (
        sliced.join(F.broadcast(boundary_groups), list(group), "left_semi")
        .groupBy(SLICE, *group)
        .agg(agg_func(value).alias("carried"))
        .withColumn("carried", agg_func("carried").over(prefix_window))
        .where(F.isnotnull("carried"))
    )
    return sliced.withColumn(name, local_result).join(
        F.broadcast(prefix_aggregates), [SLICE, *group], "left"
    )
