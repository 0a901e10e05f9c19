"""The junk texts here are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from assayer.llm.positive_unlabelled import (
    estimate_prior,
    fit_non_negative_pu,
    predict_log_odds,
)
from assayer.llm.quality import fit_quality, score_quality
from assayer.llm.text_statistics import STATISTICS, text_statistics
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text


def web_text(seed):
    text = generate_text(seed, 40 + seed % 200)
    return {
        0: text.upper(),
        1: text.replace(" ", " ~~ "),
        2: generate_text(seed, 3) * 40,
    }.get(seed % 10, text)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    true_labels = rng.random(4_000) < prior
    positive = rng.normal(1.2, 1, (2_000, 4))
    unlabelled = rng.normal(np.where(true_labels, 1.2, -1.2)[:, None], 1, (4_000, 4))
    estimated_prior = estimate_prior(positive, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean(
            (
                predict_log_odds(
                    unlabelled,
                    fit_non_negative_pu(positive, unlabelled, estimated_prior),
                )
                > 0
            )
            == true_labels
        )
        > 0.97
    )


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    positive, unlabelled = np.random.default_rng(2).normal(size=(2, 40, 300))
    weights = fit_non_negative_pu(positive, unlabelled, 0.5)
    negative_class_losses = [
        np.logaddexp(0, predict_log_odds(examples, weights)).mean()
        for examples in (unlabelled, positive)
    ]
    assert negative_class_losses[0] - 0.5 * negative_class_losses[1] > -0.05


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = (
        dict(zip(STATISTICS, row))
        for row in text_statistics(pa.array(["Go go go! #1\nend.", ""]))
    )
    assert (stats["capitals"], stats["symbols"], stats["line breaks"]) == (1 / 18,) * 3
    assert (stats["repeated words"], stats["words that end in a sign"]) == (1 / 6,) * 2
    assert stats["short words"] == 4 / 6 and set(empty_stats.values()) == {0}


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    trusted_df = documents(
        spark, [generate_text(-seed, 40 + seed % 200) for seed in range(1, 401)]
    )
    corpus_df = documents(
        spark, [*map(web_text, range(600)), None, "", *[web_text(0)] * 300]
    )
    model = fit_quality(trusted_df, corpus_df, sample_documents=500)
    assert model.prior == pytest.approx(0.7, abs=0.06)

    unseen_scores = collect_sorted_rows(
        score_quality(
            documents(spark, [(seed, web_text(seed)) for seed in range(1_000, 1_200)]),
            model,
        )
    )
    assert (
        np.mean([(score >= 0.5) == (seed % 10 > 2) for seed, score in unseen_scores])
        > 0.97
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (None, "a b"),
        (3, f"{generate_text(0, 200)} {generate_text(1, 50_000).upper()}"),
    ]
    null_id_score, duplicate_score, null_text_score, empty_score, long_score = (
        score
        for _, score in collect_sorted_rows(
            score_quality(documents(spark, edge_cases), model)
        )
    )
    assert (
        null_id_score == duplicate_score
        and 0 <= null_text_score == empty_score <= 1
        and long_score < 0.5
    )


def test_prior_and_weights_reflect_full_corpus(spark):
    trusted_df = documents(
        spark, [generate_text(-seed, 40 + seed % 200) for seed in range(1, 301)]
    )
    high_quality_df = documents(
        spark, [generate_text(seed, 40 + seed % 200) for seed in range(800)]
    )
    low_quality_df = documents(
        spark,
        [generate_text(seed, 40 + seed % 200).upper() for seed in range(1_000, 2_600)],
    )
    # Ensure the 300 texts with the lowest hashes include no low-quality text.
    low_quality_df = low_quality_df.where("xxhash64(text) > 0")
    model = fit_quality(
        trusted_df, high_quality_df.union(low_quality_df), sample_documents=300
    )
    assert model.prior == pytest.approx(0.5, abs=0.06)
    unseen_df = documents(
        spark, [generate_text(5_000, 120), generate_text(5_001, 120).upper()]
    )
    assert [
        score >= 0.5
        for _, score in collect_sorted_rows(score_quality(unseen_df, model))
    ] == [True, False]


def test_model_is_untrained_without_positive_examples(spark):
    model = fit_quality(documents(spark, []), documents(spark, ["one", "two"]))
    assert model.weights is None and collect_sorted_rows(
        score_quality(documents(spark, ["text"]), model)
    ) == [(0, 0.5)]
    assert score_quality(documents(spark, []), model).isEmpty()
