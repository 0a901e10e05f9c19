"""Data quality checks declared as rows of a table rather than in code.

Rules stay distributed regardless of their number. Only their distinct *shapes* (table, kind and set of
columns) are collected to the driver, and the table schemas bound the number of shapes.

All rule kinds are evaluated the same way. Every violation and every rule gets a numeric *level*, and a rule's
failures are the violations with the same shape and a lower level. For ``min``, the levels are the value and the
bound. Nulls and duplicate keys get a level of negative infinity, so they fail every rule of their shape.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from assayer.functions.predicates import any_null, any_of, is_finite
from assayer.operators.checks import repeated_keys
from assayer.operators.ordering import range_partition_sorted, with_earlier_sum
from assayer.session import materialize


def apply_rules(
    rules_df: DataFrame, tables: Mapping[str, DataFrame], finite_bounds: bool = True
) -> DataFrame:
    """Add ``failures`` and a ``verdict`` of ``pass``, ``fail`` or ``invalid`` to each rule.

    A rule has a ``target_table``, ``target_columns``, and a ``rule_kind``:

    - ``not_null`` counts rows with a null in any of the columns;
    - ``unique`` counts duplicate keys, ignoring keys that contain a null;
    - ``min`` counts rows with any of the columns below ``valid_min``.

    A rule with an unknown table, column or kind, or that lacks what its kind requires, is marked invalid without
    affecting other rules. With ``finite_bounds``, a ``min`` rule with an infinite bound is also invalid.
    """
    columns = F.sort_array(F.array_distinct("target_columns"))
    shape_key = F.concat_ws("/", "target_table", "rule_kind", columns)
    keyed_rules_df = materialize(
        rules_df.withColumns(
            {
                "shape": F.when(_is_valid_rule(tables, finite_bounds), shape_key),
                "level": F.when(
                    F.col("rule_kind") == "min", F.col("valid_min")
                ).otherwise(0.0),
            }
        )
    )
    valid_rules_df = keyed_rules_df.where(F.isnotnull("shape"))
    shapes_df = valid_rules_df.groupBy(
        "shape", "target_table", "rule_kind", columns.alias("columns")
    ).agg(F.min("level").alias("lowest"), F.max("level").alias("highest"))
    failure_counts_df = _count_below_bounds(
        valid_rules_df.select("shape", "level").distinct(),
        _count_violations(shapes_df.collect(), tables),
    )
    verdict = (
        F.when(F.isnull("shape"), "invalid")
        .when(F.col("failures") == 0, "pass")
        .otherwise("fail")
    )
    return keyed_rules_df.join(failure_counts_df, ["shape", "level"], "left").select(
        *rules_df.columns, "failures", verdict.alias("verdict")
    )


def _is_valid_rule(tables: Mapping[str, DataFrame], finite_bounds: bool) -> Column:
    has_bound = (
        is_finite("valid_min") if finite_bounds else F.col("valid_min") <= math.inf
    )

    def target_columns_in(allowed_cols: list[str]) -> Column:
        unknown_cols = F.array_except(
            "target_columns", F.lit(allowed_cols).cast("array<string>")
        )
        return (F.size("target_columns") > 0) & (F.size(unknown_cols) == 0)

    def is_valid_for_table(df: DataFrame) -> Column:
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        is_valid_min_rule = (
            (F.col("rule_kind") == "min") & target_columns_in(numeric_cols) & has_bound
        )
        return is_valid_min_rule | (
            F.col("rule_kind").isin("not_null", "unique")
            & target_columns_in(df.columns)
        )

    return any_of(
        (F.col("target_table") == name) & is_valid_for_table(df)
        for name, df in tables.items()
    )


def _count_violations(
    shapes: list[Row], tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Count violations by shape and level.

    One scan of a table covers all its ``not_null`` and ``min`` rules; each unique key needs another scan.
    """
    violation_dfs = [
        repeated_keys(tables[shape.target_table], shape.columns).select(
            F.lit(shape.shape), F.lit(-math.inf)
        )
        for shape in shapes
        if shape.rule_kind == "unique"
    ]
    for name, table_df in tables.items():
        levels = [
            _row_violation_level(shape)
            for shape in shapes
            if shape.target_table == name and shape.rule_kind != "unique"
        ]
        if levels:
            violation_dfs.append(
                table_df.select(F.inline(F.array(levels))).where(F.isnotnull("level"))
            )
    return [
        df.toDF("shape", "level")
        .groupBy("shape", "level")
        .agg(F.count("*").alias("offences"))
        for df in violation_dfs
    ]


def _row_violation_level(shape: Row) -> Column:
    if shape.rule_kind == "not_null":
        level = F.when(any_null(shape.columns), -math.inf)
    else:
        # Values below the lowest bound fail every rule, so only values between bounds need distinct levels.
        min_value = F.least(
            *[F.col(column).cast("double") for column in shape.columns], F.lit(math.inf)
        )
        level = F.when(min_value < shape.lowest, -math.inf).when(
            min_value < shape.highest, min_value
        )
    return F.struct(F.lit(shape.shape).alias("shape"), level.alias("level"))


def _count_below_bounds(
    bounds_df: DataFrame, violation_dfs: list[DataFrame]
) -> DataFrame:
    """Count violations strictly below each bound with a prefix sum. Bounds sort before violations on ties."""
    bound_markers_df = bounds_df.withColumn("offences", F.lit(0).cast("long"))
    sorted_df = range_partition_sorted(
        reduce(DataFrame.unionByName, violation_dfs, bound_markers_df),
        ["shape", "level", "offences"],
    )
    cumulative_df = with_earlier_sum(
        sorted_df, "failures", F.col("offences"), ["shape"], ["level", "offences"]
    )
    return cumulative_df.where(F.col("offences") == 0).select(
        "shape", "level", "failures"
    )
