"""A generative label model for weak supervision, based on Ratner et al., "Data Programming" (2016).

Each labelling function (LF) fires at a rate that depends on the latent label and at most one other LF. The
dependencies form a Chow-Liu forest, so correlated LFs are not double-counted. Expectation maximisation (EM) fits the
rates and the forest to the counts of distinct vote patterns, which are the only corpus statistics it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_FITS = 3
_EM_ITERATIONS = 30
_PSEUDO_COUNT = 0.5
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``prior``: the prior probability of label 1.
    ``parents``: the index of the LF that each LF depends on, or -1 if none.
    ``rates``: the probability of firing, indexed by LF, label, and whether the parent fired.
    ``accuracies``: for each LF, the probability of label 1 given that it fires.
    ``correlations``: the residual correlations between LFs after conditioning on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``votes``, a binary matrix with one column per LF."""
        rates = self.rates[
            np.arange(len(self.parents)), :, _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(
            np.where(votes[:, :, None] == 1, rates, 1 - rates)
        ).sum(axis=1)
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[:, 1]
            - log_likelihoods[:, 0]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit to distinct rows of ``votes`` and their ``counts``. ``labels`` holds each row's label, or NaN if unknown.

    Labels are optional: an LF that fires is initially assumed to be mostly correct. Known labels stay fixed during
    the fit and, however few, are upweighted to carry at least as much total weight as the unlabelled rows.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if is_labelled.any() and not is_labelled.all():
        weights[is_labelled] *= max(
            1.0, weights[~is_labelled].sum() / weights[is_labelled].sum()
        )
    parents = np.full(votes.shape[1], -1)
    # Reinitialize EM for each fit, using the dependencies found by the previous one: a fit that has treated
    # correlated votes as independent evidence would never recover.
    for _ in range(_NUM_FITS):
        posteriors = 1 - 0.99 * 0.3 ** votes.sum(axis=1)
        for _ in range(_EM_ITERATIONS):
            model = _m_step(
                votes, weights, np.where(is_labelled, labels, posteriors), parents
            )
            posteriors = model.posterior(votes)
        parents = _maximum_spanning_forest(np.abs(model.correlations))
    return model


def _m_step(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray, parents: np.ndarray
) -> LabelModel:
    soft_counts = np.stack([weights * (1 - posteriors), weights * posteriors])
    label_counts = soft_counts.sum(axis=1)
    fire_counts = soft_counts @ votes
    # Shrink rates towards the LF's marginal rate, so an LF or parent state with no data does not affect the posterior.
    marginal_rates = (fire_counts.sum(axis=0) + _PSEUDO_COUNT) / (
        label_counts.sum() + 2 * _PSEUDO_COUNT
    )
    rates_by_label = (fire_counts + _PSEUDO_COUNT * marginal_rates) / (
        label_counts[:, None] + _PSEUDO_COUNT
    )

    covariance = sum(
        (votes - rate).T * weight @ (votes - rate)
        for weight, rate in zip(soft_counts, rates_by_label)
    )
    scale = np.sqrt(np.diag(covariance) + _PSEUDO_COUNT)
    correlations = covariance / np.outer(scale, scale)

    parent_states = np.stack(
        [1 - _parent_votes(votes, parents), _parent_votes(votes, parents)]
    )
    totals = np.einsum("lr,prv->vlp", soft_counts, parent_states)
    hits = np.einsum("lr,prv->vlp", soft_counts, parent_states * votes)
    rates = (hits + _PSEUDO_COUNT * rates_by_label.T[:, :, None]) / (
        totals + _PSEUDO_COUNT
    )
    prior = (label_counts[1] + _PSEUDO_COUNT) / (label_counts.sum() + 2 * _PSEUDO_COUNT)
    accuracies = (fire_counts[1] + _PSEUDO_COUNT * prior) / (
        fire_counts.sum(axis=0) + _PSEUDO_COUNT
    )
    return LabelModel(
        prior, parents, np.clip(rates, 1e-12, 1 - 1e-12), accuracies, correlations
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Build a maximum spanning tree with Prim's algorithm, dropping edges below ``_MIN_CORRELATION``."""
    parents = np.full(len(edge_weights), -1)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        candidate_edges = np.where(visited[:, None] & ~visited, edge_weights, -1.0)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child] = (
            parent if candidate_edges[parent, child] >= _MIN_CORRELATION else -1
        )
        visited[child] = True
    return parents
