"""Detect mirrored feeds: coin ids for which the API returned identical metrics.

Two coins are *linked* if all their metrics are equal on enough days. One feed can be duplicated across a large
share of all ids, so linked pairs are counted without materializing the full list of pairs:

1. An *observation* is one day's metric values. When several coins share one, it is identified by the day and
   its *anchor*, the smallest of their coin ids.
2. Coins with identical sets of shared observations are deduplicated into one *profile*.
3. Profiles with so many of one anchor's observations that any two must overlap enough form a *clique*, whose
   anchor is stored in ``home``. All members of a clique are linked, so their links are counted by aggregation.
4. The remaining pairs are compared exactly. An anchor's profiles are hashed into *tiles* of bounded size, and a
   task compares two tiles, returning only a count per profile and enough edges to keep the groups connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_of, is_usable
from assayer.model import METRICS
from assayer.operators.graph import connected_components
from assayer.session import materialize, register_module_by_value

register_module_by_value(__name__)

_COLUMNS_PER_PRODUCT = 4_096


def find_mirrored_groups(
    gold: DataFrame, min_days: int = 5, tile_size: int = 1_024
) -> DataFrame:
    """Return each linked coin's connected component (smallest coin id and size) and its direct link count."""
    # Key on a hash of the shared observations, since the full list would make a large key.
    members_df = materialize(
        _build_shared_metric_profiles(gold, min_days).withColumn(
            "digest", F.sha2(F.to_json("shared"), 256)
        )
    )
    profile_aggs = [
        F.min("coin_id").alias("profile"),
        F.count("*").alias("size"),
        F.first("shared").alias("shared"),
    ]
    profiles = materialize(
        _with_clique_anchor(
            materialize(members_df.groupBy("digest").agg(*profile_aggs)), min_days
        )
    )
    matches_df = materialize(
        _tile_pairs(profiles, min_days, tile_size).mapInArrow(
            partial(_compare_tiles, min_days=min_days),
            "profile string, root string, partners bigint",
        )
    )
    matches_df = matches_df.union(_link_clique_members(profiles))
    edges_df = matches_df.select(
        F.col("profile").alias("source"), F.col("root").alias("target")
    )
    linked_df = (
        profiles.join(
            matches_df.groupBy("profile").agg(F.sum("partners").alias("partners")),
            "profile",
            "left",
        )
        .join(
            connected_components(edges_df).toDF("profile", "component"),
            "profile",
            "left",
        )
        .withColumn("group_id", F.coalesce("component", "profile"))
        .withColumn("link_count", F.col("size") - 1 + F.zeroifnull("partners"))
        .where(F.col("link_count") > 0)
    )
    group_sizes_df = linked_df.groupBy("group_id").agg(
        F.sum("size").alias("group_size")
    )
    groups_df = linked_df.join(group_sizes_df, "group_id").select(
        "digest", "group_id", "group_size", "link_count"
    )
    return (
        members_df.select("coin_id", "digest").join(groups_df, "digest").drop("digest")
    )


def _build_shared_metric_profiles(gold: DataFrame, min_days: int) -> DataFrame:
    """Collect the sorted days of each coin's shared observations, grouped by anchor.

    Coins with fewer than ``min_days`` shared observations are dropped. The date range bounds the list size.
    """
    observation_cols = ["as_of_date", *METRICS]
    usable_df = gold.where(all_of(map(is_usable, METRICS)))
    anchors_df = usable_df.groupBy(observation_cols).agg(
        F.min("coin_id").alias("anchor"), F.count("*").alias("coins")
    )
    return (
        usable_df.join(anchors_df.where(F.col("coins") > 1), observation_cols)
        .groupBy("coin_id", "anchor")
        .agg(F.sort_array(F.collect_list(F.unix_date("as_of_date"))).alias("days"))
        .groupBy("coin_id")
        .agg(F.sort_array(F.collect_list(F.struct("anchor", "days"))).alias("shared"))
        .where(F.size(F.flatten("shared.days")) >= min_days)
    )


def _with_clique_anchor(profiles: DataFrame, min_days: int) -> DataFrame:
    """Add ``home``, the anchor of the profile's clique, or null if it has none.

    Two subsets of sizes k and l of an anchor's n observations overlap in at least k + l - n.
    """
    profile_anchors_df = profiles.select("profile", F.inline("shared")).withColumn(
        "held", F.size("days")
    )
    anchor_days_df = profile_anchors_df.select("anchor", F.explode("days").alias("day"))
    anchor_counts_df = anchor_days_df.groupBy("anchor").agg(
        F.size(F.collect_set("day")).alias("figures")
    )
    candidates_df = profile_anchors_df.join(anchor_counts_df, "anchor").where(
        2 * F.col("held") >= F.col("figures") + min_days
    )
    clique_anchors_df = candidates_df.groupBy("profile").agg(
        F.min_by("anchor", F.struct(-F.col("held"), "anchor")).alias("home")
    )
    return profiles.join(clique_anchors_df, "profile", "left")


def _link_clique_members(profiles: DataFrame) -> DataFrame:
    cliques_df = profiles.groupBy("home").agg(
        F.min("profile").alias("root"), F.sum("size").alias("coins")
    )
    return profiles.join(cliques_df, "home").select(
        "profile", "root", (F.col("coins") - F.col("size")).alias("partners")
    )


def _tile_pairs(profiles: DataFrame, min_days: int, tile_size: int) -> DataFrame:
    """Return one row per anchor and unordered tile pair, containing the profiles of both tiles.

    Two profiles are compared under their smallest common anchor, so a profile is pruned from an anchor if it
    has too few observations across that anchor and larger ones. Profiles in the anchor's most frequent clique
    get dedicated tiles with negative ids, which are never paired with each other.
    """
    remaining_days = F.size(
        F.flatten(F.slice("shared.days", F.col("pos") + 1, F.size("shared")))
    )
    candidates_df = profiles.select(
        "*", F.posexplode("shared.anchor").alias("pos", "anchor")
    ).where(remaining_days >= min_days)
    clique_member_count = F.when(F.isnotnull("home"), F.col("count")).otherwise(0)
    anchor_stats_df = (
        candidates_df.groupBy("anchor", "home")
        .count()
        .groupBy("anchor")
        .agg(
            F.sum("count").alias("crowd"),
            F.max_by("home", F.struct(clique_member_count, "home")).alias("commonest"),
            F.ceil(F.max(clique_member_count) / tile_size).alias("home_tiles"),
            F.ceil((F.sum("count") - F.max(clique_member_count)) / tile_size).alias(
                "tiles"
            ),
        )
    )
    in_top_clique = F.col("home") == F.col("commonest")
    profile_hash = F.xxhash64("profile")
    first_paired_tile = F.when(in_top_clique, 0).otherwise(-F.col("home_tiles"))
    return (
        candidates_df.join(anchor_stats_df.where("crowd > 1 AND tiles > 0"), "anchor")
        .withColumn(
            "tile",
            F.when(in_top_clique, -1 - F.pmod(profile_hash, "home_tiles")).otherwise(
                F.pmod(profile_hash, "tiles")
            ),
        )
        .repartition("anchor", "tile")
        .withColumn(
            "other", F.explode(F.sequence(first_paired_tile, F.col("tiles") - 1))
        )
        .groupBy("anchor", F.sort_array(F.array("tile", "other")).alias("pair"))
        .agg(
            F.collect_list(F.struct("profile", "size", "home", "tile", "shared")).alias(
                "profiles"
            )
        )
        # Hashing can leave a tile empty. Drop its pairs so the other tile is not compared with itself again.
        .where(F.size(F.array_except("pair", "profiles.tile")) == 0)
        .select("anchor", "profiles")
    )


def _compare_tiles(
    chunks: Iterator[pa.RecordBatch], min_days: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for anchor, profile_list in zip(
            chunk.column("anchor"), chunk.column("profiles")
        ):
            profiles = profile_list.values
            adjacency = _build_adjacency_matrix(profiles, anchor.as_py(), min_days)
            link_counts = np.einsum(
                "ij,j->i", adjacency, profiles.field("size").to_numpy()
            )
            profile_ids = profiles.field("profile")
            result = {
                "profile": profile_ids,
                "root": profile_ids.take(_find_component_roots(adjacency)),
                "partners": link_counts,
            }
            yield pa.RecordBatch.from_pydict(result).filter(pa.array(link_counts > 0))


def _build_adjacency_matrix(
    profiles: pa.StructArray, anchor: str, min_days: int
) -> np.ndarray:
    """Build a tile pair's symmetric adjacency matrix, keeping links whose smallest common anchor is ``anchor``."""
    profile_indices, observation_ids, anchor_signs = _flatten_shared_metrics(
        profiles.field("shared"), anchor
    )
    tile_ids = profiles.field("tile").to_numpy()
    left = np.flatnonzero(tile_ids == tile_ids.min())
    right = np.flatnonzero(tile_ids == tile_ids.max())
    overlap_below, overlap_at, overlap_above = (
        _count_overlaps(
            profile_indices[anchor_signs == sign],
            observation_ids[anchor_signs == sign],
            len(profiles),
            left,
            right,
        )
        for sign in (-1, 0, 1)
    )
    adjacency = np.zeros((len(profiles), len(profiles)), dtype=bool)
    adjacency[np.ix_(left, right)] = (
        (overlap_below == 0)
        & (overlap_at > 0)
        & (overlap_at + overlap_above >= min_days)
    )
    np.fill_diagonal(adjacency, False)
    clique_ids = (
        profiles.field("home").dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    adjacency &= (clique_ids[:, None] != clique_ids) | (clique_ids < 0)
    return adjacency | adjacency.T


def _flatten_shared_metrics(
    shared: pa.ListArray, anchor: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each observation's profile index, integer id, and how its anchor compares to ``anchor`` (-1, 0 or 1)."""
    anchors, days = shared.flatten().flatten()
    day_counts = days.value_lengths().to_numpy()
    profile_indices = np.repeat(
        np.arange(len(shared)), shared.value_lengths().to_numpy()
    ).repeat(day_counts)
    encoded = anchors.dictionary_encode()
    anchor_codes = encoded.indices.to_numpy().astype(np.int64).repeat(day_counts)
    anchor_signs = np.array(
        [
            (coin_id > anchor) - (coin_id < anchor)
            for coin_id in encoded.dictionary.to_pylist()
        ]
    )
    return (
        profile_indices,
        (anchor_codes << 32) | days.flatten().to_numpy().view(np.uint32),
        anchor_signs[anchor_codes],
    )


def _count_overlaps(
    rows: np.ndarray,
    columns: np.ndarray,
    num_rows: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the nonzero columns each ``left`` row shares with each ``right`` row of a sparse binary matrix."""
    unique_columns, columns = np.unique(columns, return_inverse=True)
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(unique_columns), _COLUMNS_PER_PRODUCT):
        in_block = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        block = np.zeros(
            (num_rows, min(len(unique_columns) - start, _COLUMNS_PER_PRODUCT)),
            dtype=np.float32,
        )
        block[rows[in_block], columns[in_block] - start] = 1
        counts += block[left] @ block[right].T
    return counts


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
