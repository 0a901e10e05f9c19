"""Group near-duplicate documents using SuperMinHash LSH, exact Jaccard verification and union-find.

Documents with identical shingle sets are deduplicated first. Documents that share a band form a *bucket*. The
groups account for every link within a bucket without materializing all of its pairs:

1. Compare each member with the bucket's most central member. This links most near-duplicates in linear time.
2. In buckets that still span several groups, prune members that share too few shingles with all other groups
   combined to form a link. This eliminates buckets caused by shared boilerplate, also in linear time.
3. Compare the remaining members exactly, in tiles of bounded size that return only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.batches import (
    RaggedArray,
    CachedBroadcast,
    iter_chunks,
    map_texts,
    text_or_empty,
)
from assayer.llm.bloom import BloomFilter, split_by_id_membership
from assayer.llm.superminhash import compute_band_keys
from assayer.llm.union_find import FOREST_SCHEMA, find_roots, find_roots_local
from assayer.llm.words import lookup_hashes, shingle_sets, split_on_whitespace
from assayer.session import materialize, materialize_with_metric


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their word shingle sets have a Jaccard similarity of at least ``percent``.

    The default bands miss a pair at 80% similarity with probability (1 - 0.8^4)^32, or 5 in 100 million, and more
    similar pairs far less often. Each side of a tile holds about ``tile_documents`` documents or ``tile_shingles``
    shingles, whichever limit is reached first; these two settings bound memory use and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 4
    tile_documents: int = 256
    tile_shingles: int = 250_000

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(split_on_whitespace(texts).hashes(), self.shingle_words)

    def reached(self, overlap, size, other_size):
        """Return whether two sets sharing ``overlap`` shingles meet the threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text shorter than a
    shingle counts as one shingle. Rows with a null or blank text or a null id are never linked and are kept.
    Duplicate rows get the same result, and an id with several texts can link through any of them.
    An empty input returns an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(docs, similarity))
    unique_sketches = materialize(
        sketches.where(F.isnotnull("doc_id") & (F.col("size") > 0))
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    groups = _with_group(
        unique_sketches.select("digest", "node"),
        _link_buckets(docs, unique_sketches, similarity),
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("group", "doc_id"))
    return sketches.join(groups, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`group_near_duplicates`, with all columns and no duplicate rows.

    Kept documents with a unique id need no shuffle, and :func:`split_by_id_membership` avoids it for most of them.
    """
    id_stats = (
        group_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicate_ids, count = materialize_with_metric(
        id_stats.where(~F.col("kept") | (F.col("rows") > 1)), F.count("*")
    )
    unaffected, candidates = split_by_id_membership(docs, duplicate_ids, count)
    dropped_ids = duplicate_ids.where(~F.col("kept")).select("doc_id")
    retained = candidates.join(
        dropped_ids, candidates["doc_id"] == dropped_ids["doc_id"], "left_anti"
    )
    return unaffected.union(retained.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, 128-bit ``digest`` and LSH ``bands`` of each row's shingle set."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        bands = compute_band_keys(
            sets, similarity.bands, similarity.rows_per_band
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [sets.sizes(), digests, bands], ["size", "digest", "bands"]
        )

    sketch = map_texts(
        sketch_batch, "struct<size: long, digest: binary, bands: array<long>>"
    )
    return docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _link_buckets(
    docs: DataFrame, unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` that is connected to a smaller id, with the ``root`` of its component."""
    members, count = _find_bucket_members(unique_sketches)
    sets = _load_shingle_sets(
        docs, BloomFilter.of(members, F.xxhash64("node"), count), similarity
    )
    roots = find_roots(_links_to_centres(members, sets, similarity))

    unresolved, count = _filter_multi_group_buckets(
        _with_group(members.where("node != centre").drop("centre"), roots)
    )
    if count:
        unresolved, count = _filter_multi_group_buckets(
            _filter_link_candidates(unresolved, sets, similarity)
        )
    if not count:
        return roots
    return find_roots(roots.union(_links_in_tiles(unresolved, sets, similarity)))


def _find_bucket_members(unique_sketches: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of each non-singleton ``band`` bucket with its ``centre``, and the row count.

    A document's centrality (``pull``) is the total size of its buckets. The highest value identifies the text that
    the others are variants of, so most buckets in a group pick the same centre and yield few distinct pairs.
    """
    entries = unique_sketches.select("node", "size", F.explode("bands").alias("band"))
    buckets = materialize(entries.groupBy("band").count().where("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        entries.join(buckets, "band").select(
            "band", "node", "size", centrality.alias("pull")
        )
    )
    centres = materialize(
        members.groupBy("band").agg(_of_most_central("node").alias("centre"))
    )
    return materialize_with_metric(members.join(centres, "band"), F.count("*"))


def _of_most_central(col_name: str) -> Column:
    return F.max_by(col_name, F.struct("pull", "node"))


def _load_shingle_sets(
    docs: DataFrame, node_filter: BloomFilter, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the full ``shingles`` of nodes that pass the filter. Filtering in the scan avoids shuffling text."""
    broadcast_filter = CachedBroadcast(docs.sparkSession, node_filter)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.take(broadcast_filter.value.passing(batch["key"].to_numpy()))
            for chunk in iter_chunks(rows["text"]):
                shingles = similarity.sets(rows["text"][chunk]).to_arrow()
                yield pa.record_batch(
                    {"node": rows["doc_id"][chunk], "shingles": shingles}
                )

    keyed_docs = docs.select(
        "doc_id", F.xxhash64("doc_id").alias("key"), text_or_empty().alias("text")
    )
    node_shingles = keyed_docs.mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )
    return materialize(node_shingles.where(F.size("shingles") > 0).distinct())


def _links_to_centres(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.where("node != centre").select("node", "centre").distinct()
    pair_sets = pairs.join(sets, "node").join(sets.toDF("centre", "central"), "centre")
    overlap = F.size(F.array_intersect("shingles", "central"))
    return pair_sets.where(
        similarity.reached(overlap.cast("long"), F.size("shingles"), F.size("central"))
    ).select("node", "centre")


def _with_group(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("group", F.coalesce("root", "node"))
        .drop("root")
    )


def _filter_multi_group_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return members of multi-group buckets with their ``least_size`` and ``core`` group, and the bucket count."""
    members = materialize(members.select("band", "node", "size", "pull", "group"))
    buckets = members.groupBy("band").agg(
        (F.min("group") != F.max("group")).alias("mixed"),
        F.min("size").alias("least_size"),
        _of_most_central("group").alias("core"),
    )
    multi_group_buckets, count = materialize_with_metric(
        buckets.where("mixed"), F.count("*")
    )
    return members.join(multi_group_buckets, "band"), count


def _filter_link_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could meet the threshold, given their cross-group shingles and the bucket's smallest set."""
    nodes = members.select("node", "group").distinct().join(sets, "node")
    postings = nodes.select("node", "group", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("crosses")
    )
    cross_group_shingles = materialize(shingle_stats.where("crosses").select("shingle"))
    overlaps = (
        postings.join(cross_group_shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )
    best_case_size = F.greatest("least_size", "shared")
    return members.join(overlaps, "node").where(
        similarity.reached(F.col("shared"), F.col("size"), best_case_size)
    )


def _links_in_tiles(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between groups by comparing each bucket's non-core members against all its members, tile by tile."""
    is_non_core = F.col("group") != F.col("core")
    load = F.greatest(
        F.col("size") / similarity.tile_shingles, F.lit(1 / similarity.tile_documents)
    )
    grids = members.groupBy("band").agg(
        F.ceil(F.sum(F.when(is_non_core, load))).alias("height"),
        F.ceil(F.sum(load)).alias("width"),
    )

    def assign_tile(is_probe: bool, row: Column, column: Column) -> Column:
        return F.struct(
            F.lit(is_probe).alias("asks"), row.alias("row"), column.alias("column")
        )

    def index_range(dimension: str) -> Column:
        return F.sequence(F.lit(0), F.col(dimension) - 1)

    probe_tiles = F.transform(
        index_range("width"),
        lambda j: assign_tile(True, F.pmod(F.xxhash64("node"), "height"), j),
    )
    build_tiles = F.transform(
        index_range("height"),
        lambda i: assign_tile(False, i, F.pmod(F.xxhash64("node"), "width")),
    )
    tiles = F.inline(
        F.when(is_non_core, F.concat(probe_tiles, build_tiles)).otherwise(build_tiles)
    )
    tile_members = (
        members.join(materialize(grids), "band")
        .join(sets, "node")
        .select("band", "group", "shingles", tiles)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(
            tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])), similarity
        )

    return tile_members.groupBy("band", "row", "column").applyInArrow(
        compare_tile, FOREST_SCHEMA
    )


def _find_spanning_links(
    probe_side: pa.Table, build_side: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    build_sets = RaggedArray.from_arrow(build_side["shingles"])
    build_groups = build_side["group"].to_numpy()
    vocabulary, build_indices = np.unique(build_sets.values, return_inverse=True)
    probe_sets = RaggedArray.from_arrow(probe_side["shingles"])
    positions, vocab_indices = lookup_hashes(probe_sets.values, vocabulary)
    shared_shingles = RaggedArray(
        vocab_indices, np.searchsorted(positions, probe_sets.offsets)
    )
    links = [np.empty((2, 0), np.int64)]
    for group, size, probe_indices in zip(
        probe_side["group"].to_pylist(), probe_sets.sizes(), shared_shingles
    ):
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[probe_indices] = True
        overlap = np.add.reduceat(
            in_probe[build_indices], build_sets.offsets[:-1], dtype=np.int64
        )
        linked_groups = np.unique(
            build_groups[similarity.reached(overlap, size, build_sets.sizes())]
        )
        links.append(np.stack([np.full_like(linked_groups, group), linked_groups]))
    return find_roots_local(*np.hstack(links))
