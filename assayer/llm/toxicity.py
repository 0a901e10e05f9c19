"""Score toxicity using weak supervision.

Lexicon and pattern labeling functions (LFs) vote on every document. A generative label model estimates each LF's
reliability from the votes. Its posterior labels train a linear classifier on words and stems, which scores the texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import map_texts
from assayer.llm.label_model import LabelModel, fit_label_model, sigmoid
from assayer.llm.sampling import SAMPLE_DOCUMENTS, sample_labelled, sample_texts
from assayer.llm.terms import TermSample, select_terms, lookup_term_indices
from assayer.llm.toxic_voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    induce_lexicons,
    lexicon_terms,
)
from assayer.session import materialize

MAX_LABELING_FUNCTIONS = 24
MAX_TERMS = 2_000

_L1_PENALTY = 0.3
_L2_PENALTY = 0.01
_NUM_ITERATIONS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, their label model, and a linear classifier (``terms``, ``weights`` and ``bias``)."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty texts have no terms and score lowest."""

        def score_batch(texts: pa.Array) -> pa.Array:
            term_indices = lookup_term_indices(texts, self.terms)
            return pa.array(
                sigmoid(
                    self.bias + term_indices.sums(self.weights[term_indices.values])
                )
            )

        return map_texts(score_batch, "double", text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_documents: int = SAMPLE_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the label model on the votes for all documents, then train the classifier on its posterior labels.

    The optional ``labels`` (``doc_id``, ``label``) are used to induce extra lexicons and anchor the label model.
    Known labels override the posterior; null and conflicting labels are ignored. The classifier is trained on up
    to ``sample_documents`` labelled texts and as many unlabelled ones, deduplicated, using at most ``max_terms``
    terms. If no labeling function matches (e.g. on empty input), the model classifies nothing as toxic.
    """
    terms = {name: lexicon_terms(words) for name, words in lexicons.items()}
    unlabelled = docs.select(
        F.xxhash64("text").alias("key"),
        F.lit(None).cast("double").alias("target"),
        "text",
    )
    labelled = unlabelled.limit(0)
    if labels is not None:
        labelled = materialize(
            sample_labelled(docs, labels, sample_documents).withColumnRenamed(
                "label", "target"
            )
        )
        terms |= induce_lexicons(select_terms(labelled, max_terms))
    lfs = LabelingFunctions(terms, patterns)
    label_model = _fit_label_model_from_votes(unlabelled.unionByName(labelled), lfs)

    def predict_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_unpack_votes(lfs.ballots(texts), lfs)))

    sample = sample_texts(docs, sample_documents).withColumn(
        "target", map_texts(predict_posterior, "double")
    )
    term_sample = select_terms(sample.unionByName(labelled), max_terms)
    weights, bias = _fit_classifier(term_sample)
    return ToxicityModel(
        lfs, label_model, term_sample.terms[weights > 0], weights[weights > 0], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` based only on its text. Null and duplicate ids are kept."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score() < threshold)


def _unpack_votes(vote_masks: np.ndarray, lfs: LabelingFunctions) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(len(lfs.names)) & 1


def _fit_label_model_from_votes(docs: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    """Fit the label model on counts per distinct vote bitmask, so the number of LFs bounds the rows collected."""
    if len(lfs.names) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELING_FUNCTIONS} voters are allowed, induced ones included; merge some lexicons."
        )
    vote_mask = map_texts(lambda texts: pa.array(lfs.ballots(texts)), "long").alias(
        "ballot"
    )
    vote_counts = (
        docs.select(vote_mask, "target").groupBy("ballot", "target").count().toArrow()
    )
    vote_counts = vote_counts.sort_by(
        [("ballot", "ascending"), ("target", "ascending")]
    )
    vote_masks, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    return fit_label_model(_unpack_votes(vote_masks, lfs), counts, known_labels)


def _fit_classifier(sample: TermSample) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression on soft labels using coordinate descent.

    Weights are constrained to be non-negative, so adding benign text cannot mask abuse. Regularization keeps the
    weights of benign terms at zero, so length alone does not increase the score.
    """
    targets = sample.targets
    postings = list(sample.documents)
    bias = float(np.log((targets.sum() + 0.1) / ((1 - targets).sum() + 1)))
    weights = np.zeros(len(postings))
    margins = np.full(len(targets), bias)
    # Update the highest-precision terms first, so terms that merely co-occur with them get no weight.
    order = np.argsort(
        [-targets[rows].sum() / (len(rows) + 5) for rows in postings], kind="stable"
    )
    for _ in range(_NUM_ITERATIONS if postings else 0):
        for term in order:
            rows, weight = postings[term], weights[term]
            step = _newton_step(
                margins[rows], targets[rows], _L1_PENALTY + _L2_PENALTY * weight
            )
            weights[term] = max(weight + step, 0.0)
            margins[rows] += weights[term] - weight
        step = _newton_step(margins, targets, 0.0)
        bias, margins = bias + step, margins + step
    return weights, bias


def _newton_step(
    margins: np.ndarray, targets: np.ndarray, penalty_gradient: float
) -> float:
    predicted = sigmoid(margins)
    step = ((targets - predicted).sum() - penalty_gradient) / (
        predicted @ (1 - predicted) + _L2_PENALTY
    )
    return max(-2.0, min(2.0, float(step)))
