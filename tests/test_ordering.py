import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assayer.operators import ordering
from tests.helpers import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("uncoalesced")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about half of its rows in one group, in the middle of the sort order."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["g20", f"g{rng.randrange(40)}"]),
            step,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for step in range(2_000)
    ]
    return make_df(spark, rows, "name string, step int, value bigint")


def test_range_partitioning_balances_skewed_group(skewed):
    partitioned_df = ordering.range_partition_sorted(skewed, ["name", "step"])
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                partitioned_df.groupBy(ordering.SLICE).count()
            )
        )
        < 2_000 / 5
    )


def test_range_partitioned_results_match_window_functions(skewed):
    result_df = ordering.range_partition_sorted(skewed, ["name", "step"])
    transforms = {
        "sum": ordering.with_earlier_sum,
        "max": ordering.with_earlier_max,
        "lag": ordering.with_previous,
    }
    for name, transform in transforms.items():
        result_df = transform(result_df, name, F.col("value"), ["name"], ["step"])
    group_window = Window.partitionBy("name").orderBy("step")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.lag("value").over(group_window),
    )
    assert collect_sorted_rows(
        result_df, *skewed.columns, "sum", "max", "lag"
    ) == collect_sorted_rows(expected_df)


def test_rows_are_numbered_without_gaps(skewed):
    numbered_rows = collect_sorted_rows(
        ordering.with_global_row_number(skewed, "number", ["name", "step"])
    )
    assert numbered_rows == [
        (row_number, *row)
        for row_number, row in enumerate(collect_sorted_rows(skewed), 1)
    ]


def test_numbered_rows_are_ordered_without_extra_sort(skewed, capsys):
    numbered_df = ordering.with_global_row_number(skewed, "number", ["name", "step"])
    assert [row.number for row in numbered_df.collect()] == list(range(1, 2_001))
    assert [row.number for row in numbered_df.take(3)] == [
        1,
        2,
        3,
    ] and numbered_df.rdd.getNumPartitions() > 1
    numbered_df.explain()
    assert "rangepartitioning" not in capsys.readouterr().out


def test_clamping_preserves_exact_median_and_reduces_cardinality(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 1_001, 120_000)
    }
    df = make_df(
        spark,
        [(size, x) for size, values in groups.items() for x in values],
        "size int, x double",
    )
    clamped_df = ordering.with_median_input(df.repartition(7), "middle", "x", ["size"])
    actual = collect_sorted_rows(
        clamped_df.groupBy("size").agg(F.median("middle"), F.count_distinct("middle"))
    )
    assert [median for _, median, _ in actual] == [
        statistics.median(values) for values in groups.values()
    ]
    assert max(distinct_count for _, _, distinct_count in actual) < 150


def test_descending_sort_key_orders_nan_first_and_null_last(spark):
    df = make_df(
        spark,
        list(enumerate([math.nan, math.inf, 1.0, -math.inf, None])),
        "place int, x double",
    )
    assert [
        row.place
        for row in df.orderBy(ordering.descending_sort_key(F.col("x"))).collect()
    ] == [0, 1, 2, 3, 4]
