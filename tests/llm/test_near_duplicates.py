import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayer.llm import bloom, near_duplicates
from assayer.llm.batches import RaggedArray
from assayer.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from assayer.llm.superminhash import compute_signatures
from assayer.llm.union_find import find_roots
from tests.helpers import NO_BROADCAST_CONF, make_df, collect_sorted_rows, settings
from tests.llm.corpora import (
    documents,
    mutate_text,
    generate_text,
    shingles,
    measure_shuffle_bytes,
    find_connected_components,
)


def brute_force_deduplicate(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_connected_components(list(range(len(texts))), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def signed(sets, signature_size):
    return compute_signatures(
        RaggedArray.of_sizes(np.concatenate(sets), np.array(list(map(len, sets)))),
        signature_size,
    )


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    singleton_signatures = signed(np.split(elements, 400), 32)
    assert (np.sort(singleton_signatures >> 48, axis=1) == np.arange(32)).all()
    sizes = (1, 2, 7, 50, 400)
    assert (
        signed([elements[:size] for size in sizes], 32)
        == [singleton_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**64, (1_000, 40), np.uint64)
    estimates = (
        signed(list(elements[:, :30]), 128) == signed(list(elements[:, 10:]), 128)
    ).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.5 * 0.5 / 128
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_union_find_merges_chain_star_and_random_graphs_across_tasks(
    spark, links_per_task
):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 300)
    edges = [*pairwise(nodes[:100]), *((nodes[100], leaf) for leaf in nodes[100:200])]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(70)]
    expected = sorted(
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            find_roots(make_df(spark, edges, "a long, b long"), links_per_task)
        )
        == expected
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4), SimilarityConfig(5, tile_documents=7)],
    ids=["plain", "small tiles"],
)
def test_groups_match_brute_force_pairwise_comparison(spark, similarity):
    base = generate_text("base", 150)
    passage = generate_text("passage", 80)
    words = generate_text("slide", 900).split()
    texts = [mutate_text(base, seed, seed % 8) for seed in range(80)]
    texts += [f"{passage} {generate_text(seed, 4 + seed % 25)}" for seed in range(80)]
    texts += [
        " ".join(words[start : start + 100])
        for start in range(0, 800, 9)
        if start % 130 > 8
    ]
    texts += [
        mutate_text(
            mutate_text(generate_text(cluster, 90), variant // 2, 2), variant, 1
        )
        for cluster in range(15)
        for variant in range(6)
    ]
    random.Random(3).shuffle(texts)
    groups_df = group_near_duplicates(documents(spark, texts), similarity)
    assert collect_sorted_rows(groups_df) == brute_force_deduplicate(
        texts, similarity.shingle_words
    )


def test_tiled_comparison_finds_all_edges_missed_by_worst_case_centers(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "_of_most_central",
        lambda value: F.min_by(value, F.struct("pull", "node")),
    )
    texts = [
        mutate_text(generate_text(seed % 3, 100 + seed % 7), seed, seed % 5)
        for seed in range(60)
    ]
    groups_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(tile_documents=4)
    )
    assert collect_sorted_rows(groups_df) == brute_force_deduplicate(texts, 5)


def test_documents_sharing_boilerplate_are_kept_without_tiled_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_links_in_tiles")
    texts = [
        f"{generate_text('passage', 80)} own{seed} {generate_text(seed, 20)}"
        for seed in range(1_500)
    ]
    assert group_near_duplicates(documents(spark, texts)).where("kept").count() == 1_500


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    long_text = generate_text(0, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Two words"),
        (5, "two\nWORDS "),
        (6, "É a"),
        (7, "é a"),
    ]
    rows += [
        (8, "a b c d e f g h"),
        (9, "a b c d e f g"),
        (10, "a b c d e f"),
        (8, "a b c d e f g h"),
    ]
    rows += [
        (11, long_text),
        (12, f"{long_text} and more"),
        (13, f"{long_text} {generate_text(1, 20_000)}"),
        (None, "two words"),
    ]
    docs_df = documents(spark, rows)
    actual = collect_sorted_rows(
        group_near_duplicates(docs_df, SimilarityConfig(4)),
        "doc_id",
        "component_id",
        "kept",
    )
    assert [row[:2] for row in actual if not row[2]] == [
        (5, 4),
        (9, 8),
        (12, 11),
    ] and len(actual) == len(rows)
    deduplicated_df = drop_near_duplicates(docs_df, SimilarityConfig(4))
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        13,
    ]


def test_id_with_multiple_texts_matches_on_any_non_empty_text(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    rows = [
        (1, first),
        (1, ""),
        (2, mutate_text(first, 0, 5)),
        (2, ""),
        (3, f"{first} end"),
        (3, second),
    ]
    rows.append((4, f"{second} end"))
    actual = collect_sorted_rows(
        group_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [(1, 1), (1, 1), (2, 2), (2, 2), (3, 1), (3, 1), (4, 1)]


def test_dropping_few_duplicates_avoids_full_shuffle(spark):
    texts = [generate_text(seed % 390, 150) for seed in range(400)]
    with settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(documents(spark, texts))
        assert 0 < measure_shuffle_bytes(deduplicated_df) < 0.1 * sum(map(len, texts))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, texts[:390])
    )


@pytest.mark.parametrize("limit", ["MAX_BYTES", "MAX_USEFUL_KEYS"])
def test_result_is_unchanged_when_dropped_ids_exceed_bloom_filter_capacity(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(bloom, limit, 8)
    rows = [(doc_id, generate_text(doc_id % 60, 30)) for doc_id in range(100)] + [
        (None, "no id"),
        (7, generate_text(7, 30)),
    ] * 2
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_sorted_rows(documents(spark, rows[:60] + rows[-2:-1]))


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
