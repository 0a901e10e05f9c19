import random

import pytest

from assayer.quality import mirrors
from assayer.quality.mirrors import find_mirrored_groups
from assayer.quality.sql import MIRRORED_FEED_GROUPS
from assayer.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.helpers import (
    make_fact_row,
    make_df,
    march,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("tile_size", [2, 20, 1_024])
def test_skewed_and_transitive_feed_groups_match_all_pairs_comparison(
    spark, tmp_path, tile_size
):
    rng = random.Random(0)
    mirrored_rows = [
        make_fact_row(f"copy{coin}", march(day), 9.0)
        for coin in range(40)
        for day in range(12)
    ]
    sparse_rows = [
        make_fact_row(f"{coin}patchy", march(day), 9.0)
        for coin in range(80)
        for day in rng.sample(range(20), 7)
    ]
    partial_rows = [
        make_fact_row(f"{coin}gappy", march(day), 9.0)
        for coin in range(50)
        for day in rng.sample(range(20), 10 + coin % 9)
    ]
    mixed_price_rows = [
        make_fact_row(f"{coin}mixed", march(day), rng.choice([2.0, 3.0, 4.0]))
        for coin in range(60)
        for day in range(7)
    ]
    chained_rows = [
        make_fact_row(f"chain{coin}", march(day), 20.0 + (coin + day % 2) // 2)
        for coin in range(25)
        for day in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        gold_metrics=mirrored_rows
        + partial_rows
        + sparse_rows
        + mixed_price_rows
        + chained_rows,
    )
    result_df = find_mirrored_groups(
        read_table(spark, data_dir, "gold_metrics"), tile_size=tile_size
    )
    assert_matches_sql(result_df, MIRRORED_FEED_GROUPS, data_dir)


def test_nearly_complete_mirrors_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_pair_dfs = []
    original_tile_pairs = mirrors._tile_pairs
    rng = random.Random(1)
    monkeypatch.setattr(
        mirrors,
        "_tile_pairs",
        lambda *args: tile_pair_dfs.append(original_tile_pairs(*args))
        or tile_pair_dfs[-1],
    )
    rows = [
        make_fact_row(f"c{coin:03}", march(day), 9.0)
        for coin in range(600)
        for day in rng.sample(range(40), 35)
    ]
    result_df = find_mirrored_groups(make_df(spark, rows, "gold_metrics"), tile_size=20)
    assert collect_sorted_rows(
        result_df.groupBy("group_id", "group_size", "link_count").count()
    ) == [("c000", 600, 599, 600)]
    assert tile_pair_dfs[0].isEmpty()
