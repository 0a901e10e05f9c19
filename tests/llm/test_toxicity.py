"""The abusive texts here are made up for the tests."""

import random

import numpy as np
import pytest

from assayer.llm.label_model import fit_label_model
from assayer.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import documents, generate_text

LEXICON_WORDS = ["idiot", "moron", "stupid", "pathetic", "scum", "vile"]
OUT_OF_LEXICON_WORDS = [f"zorquu{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"]


def generate_toxic_text(seed, words):
    return " ".join([generate_text(seed, 40), *random.Random(seed).sample(words, 4)])


def compute_scores(spark, model, rows):
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, rows), model)
        )
    ]


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.8, 0.5, 0.3], [0.02, 0.01, 0.03, 0.01, 0.3]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 3] & (rng.random(len(true_labels)) < 0.9)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(vote_patterns), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[lf_votes == 1].mean() for lf_votes in votes.T], abs=0.02
    )
    assert [
        {lf_index, parent}
        for lf_index, parent in enumerate(model.parents)
        if parent >= 0
    ] == [{3, 5}]
    single_vote_posterior, correlated_votes_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 0], [0, 0, 0, 1, 0, 1]])
    )
    assert correlated_votes_posterior == pytest.approx(single_vote_posterior, abs=0.1)


def test_classifier_learns_from_labeling_functions_without_labels(spark):
    texts = [
        (
            generate_toxic_text(seed, LEXICON_WORDS)
            if seed % 6 == 0
            else generate_text(seed, 44)
        )
        for seed in range(300)
    ]
    model = fit_toxicity(documents(spark, texts))
    unseen_texts = [
        generate_toxic_text(1_000, LEXICON_WORDS).upper(),
        generate_text(1_001, 44),
        generate_text(1_002, 30_000),
    ]
    assert [score >= 0.5 for score in compute_scores(spark, model, unseen_texts)] == [
        True,
        False,
        False,
    ]


def test_learns_out_of_lexicon_toxicity_from_few_labels_and_scores_edge_cases(spark):
    texts = [
        (
            generate_toxic_text(seed, [LEXICON_WORDS, OUT_OF_LEXICON_WORDS][seed % 2])
            if seed % 5 == 0
            else generate_text(seed, 44)
        )
        for seed in range(500)
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (None, texts[1]),
        (3, texts[3]),
        *[(600 + i, texts[5]) for i in range(200)],
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(150)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 0),
        (9_999, 1),
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_cases])
    model = fit_toxicity(
        docs_df, make_df(spark, labels, "doc_id long, label int"), sample_documents=400
    )

    assert [score >= 0.5 for score in compute_scores(spark, model, texts)] == [
        seed % 5 == 0 for seed in range(500)
    ]
    null_text_score, empty_score, toxic_suffix_score = compute_scores(
        spark,
        model,
        [None, "", f"{generate_text(0, 50_000)} {' '.join(LEXICON_WORDS)}"],
    )
    assert 0 < null_text_score == empty_score < 0.1 and toxic_suffix_score > 0.5
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.count() == 400 + 4


@pytest.mark.parametrize(
    "texts", [[], [None, "", "harmless words"]], ids=["empty", "harmless"]
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, texts):
    model = fit_toxicity(
        documents(spark, texts), make_df(spark, [], "doc_id long, label int")
    )
    assert (
        len(compute_scores(spark, model, texts)) == len(texts)
        and max(compute_scores(spark, model, ["any text"])) < 0.5
    )
