import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayer.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tests.helpers import NO_BROADCAST_CONF, collect_sorted_rows, settings
from tests.llm.corpora import documents, runs_python, measure_shuffle_bytes

SOURCES = ["web"] * 1_500 + ["books"] * 300 + ["code"] * 150 + [None] * 50
ROWS = [
    (doc_id, "word " * (1 + doc_id % 9), source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = sum(
    (Counter({source: len(text.split())}) for _, text, source in ROWS), Counter()
)
TOTAL_TOKENS = sum(TOKENS_BY_SOURCE.values())


def sample_and_check_mixture(spark, **config_kwargs):
    """Plan a mixture, assert its invariants, and return the sampled rows and source weights."""
    config = MixtureConfig(block_documents=40, **config_kwargs)
    samples = plan_mixture(documents(spark, ROWS), config).collect()
    weights = {row.source: row.weight for row in samples}
    raw_weights = {
        source: token_count ** samples[0].exponent
        for source, token_count in TOKENS_BY_SOURCE.items()
    }
    assert weights == pytest.approx(
        {
            source: value / sum(raw_weights.values())
            for source, value in raw_weights.items()
        }
    )
    sample_counts = Counter(row.doc_id for row in samples)
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    for source, weight in weights.items():
        quota = weight * config.budget * TOTAL_TOKENS
        assert sum(
            row.n_tokens for row in samples if row.source == source
        ) == pytest.approx(quota, abs=5)
        assert all(
            abs(sample_counts[doc_id] - quota / TOKENS_BY_SOURCE[source]) < 1
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        )
    return samples, weights


def test_weights_meet_target_entropy_and_sources_are_interleaved(spark, uncoalesced):
    samples, weights = sample_and_check_mixture(
        spark, target_entropy=0.85, max_epochs=50
    )
    assert -sum(
        weight * math.log(weight, 4) for weight in weights.values()
    ) == pytest.approx(0.85, abs=1e-6)
    first_quarter = [row for row in samples if row.progress < 0.25]
    for source, weight in weights.items():
        assert sum(
            row.n_tokens for row in first_quarter if row.source == source
        ) == pytest.approx(weight * TOTAL_TOKENS / 4, abs=6)


def test_max_epochs_overrides_target_entropy(spark):
    samples, weights = sample_and_check_mixture(
        spark, target_entropy=1.0, max_epochs=3, budget=1.5
    )
    assert weights[None] * 1.5 * TOTAL_TOKENS / TOKENS_BY_SOURCE[None] == pytest.approx(
        3, abs=1e-5
    )
    ordered_samples = [
        row
        for row in sorted(samples, key=lambda row: row.progress)
        if row.source is None
    ]
    first, second, third = (
        [row.doc_id for row in ordered_samples if row.epoch == epoch]
        for epoch in range(3)
    )
    assert (
        sorted(first) == sorted(second) == sorted(third)
        and first != second
        and len(ordered_samples) == 150
    )


@pytest.mark.parametrize(("entropy", "exponent"), [(0.1, 1.0), (1.0, 0.0)])
def test_exponent_reaches_bounds_at_extreme_target_entropy(spark, entropy, exponent):
    assert (
        sample_and_check_mixture(spark, target_entropy=entropy, max_epochs=50)[0][
            0
        ].exponent
        == exponent
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, ROWS)
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            plan_mixture(
                docs_df.repartition(num_partitions),
                MixtureConfig(budget=0.3, seed=seed),
                F.length("text"),
            ),
            "doc_id",
        )
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize(
    ("budget", "joins"), [(0.3, {}), (2.5, {}), (1.0, NO_BROADCAST_CONF)]
)
def test_mixed_documents_match_mixture_plan(spark, budget, joins):
    docs_df = documents(spark, ROWS + ROWS[-1:] * 90)
    config = MixtureConfig(budget=budget, block_documents=40)
    with settings(spark, joins):
        assert collect_sorted_rows(
            mix_documents(docs_df, config), "doc_id"
        ) == collect_sorted_rows(plan_mixture(docs_df, config), "doc_id")


def test_mixing_shuffles_only_blocks_at_quota_boundaries(spark):
    rows = [(doc_id, text * 100, source) for doc_id, text, source in ROWS]
    mixed_df = mix_documents(documents(spark, rows), MixtureConfig(block_documents=40))
    assert (
        0
        < measure_shuffle_bytes(mixed_df)
        < 0.1 * sum(len(text) for _, text, _ in rows)
    )


def test_handles_edge_cases_and_preserves_columns_without_python_udfs(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (None, "x", ""),
        (3, "x y", None),
        (3, "x y", None),
        (4, "x " * 90_000, "a"),
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix_documents(docs_df, MixtureConfig(max_epochs=1))
    assert mixed_df.columns == docs_df.columns and collect_sorted_rows(
        mixed_df
    ) == collect_sorted_rows(documents(spark, rows[2:]))
    assert not runs_python(mixed_df)
    assert (
        mix_documents(documents(spark, [])).isEmpty()
        and plan_mixture(documents(spark, rows[:2])).isEmpty()
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(max_epochs=1, budget=2)
