"""Train a linear classifier from positive and unlabelled (PU) examples. Each matrix row is a feature vector.

Unlabelled examples are only accessed through sums, so they do not have to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from assayer.llm.label_model import sigmoid

StatisticFn = Callable[[np.ndarray], np.ndarray]
# Sums a statistic over batches of unlabelled examples: those in fold 0 or 1, or all of them for None.
AggregateFn = Callable[[StatisticFn, int | None], np.ndarray]
# A mean loss, its gradient and its Hessian.
_Risk = tuple[float, np.ndarray, np.ndarray]

_L2_PENALTY = 1e-4
_TOLERANCE = 1e-7


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, aggregate: AggregateFn | None = None
) -> float:
    """Estimate the fraction of positives in the unlabelled data with the best-bin estimator of Garg et al. (2021).

    Above a high enough score nearly all unlabelled examples are positive, so the prior is the ratio of the
    unlabelled and positive tail fractions. The threshold with the lowest upper confidence bound is used. The
    examples are split into two folds, each scored by a classifier trained only on the other.

    If ``aggregate`` is given, all of its examples are used, and ``unlabelled`` only warm-starts the optimiser.
    """
    weights = [
        _fit(positive[1 - fold :: 2], unlabelled, aggregate, 1.0, 0.0, 1 - fold)
        for fold in (0, 1)
    ]
    thresholds = np.sort(
        np.concatenate(
            [predict_log_odds(positive[fold::2], weights[fold]) for fold in (0, 1)]
        )
    )

    def compute_histogram(fold: int) -> np.ndarray:
        def count_per_bin(features: np.ndarray) -> np.ndarray:
            bins = np.searchsorted(
                thresholds, predict_log_odds(features, weights[fold]), "right"
            )
            return np.bincount(bins, minlength=len(thresholds) + 1)

        return (aggregate or _make_local_aggregator(unlabelled))(count_per_bin, fold)

    cum_counts = np.cumsum(compute_histogram(0) + compute_histogram(1))
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = 1 - cum_counts[:-1] / cum_counts[-1]
    margin = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * count))
        for count in (len(thresholds), cum_counts[-1])
    )
    best = ((unlabelled_tail + margin) / positive_tail).argmin()
    return float(np.clip(unlabelled_tail[best] / positive_tail[best], 0.01, 0.99))


def fit_non_negative_pu(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    aggregate: AggregateFn | None = None,
) -> np.ndarray:
    """Minimise the non-negative risk of Kiryo et al. (2017) under the logistic loss.

    The negative-class risk is the risk of classifying the unlabelled examples as negative, minus the contribution
    of the positives among them. It only drops below zero through overfitting, so it is clamped at zero. See
    :func:`estimate_prior` for ``aggregate``.
    """
    return _fit(positive, unlabelled, aggregate, prior, prior)


def predict_log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive class. The last weight is the bias."""
    return features @ weights[:-1] + weights[-1]


def _fit(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    aggregate: AggregateFn | None,
    pos_weight: float,
    prior: float,
    fold: int | None = None,
) -> np.ndarray:
    """Fit with positives weighted by ``pos_weight``, assuming a fraction ``prior`` of the unlabelled data is positive.

    With a prior of zero this is plain logistic regression, which ranks examples like the true classifier.
    """

    def fit_from(
        initial_weights: np.ndarray, aggregate_unlabelled: AggregateFn
    ) -> np.ndarray:
        def compute_risks(weights: np.ndarray) -> tuple[_Risk, _Risk]:
            loss, gradient, hessian = as_negative = _negative_class_risk(
                _make_local_aggregator(positive), weights
            )
            as_positive = (
                pos_weight * (loss - centroid @ weights),
                pos_weight * (gradient - centroid),
                pos_weight * hessian,
            )
            unlabelled_risk = _negative_class_risk(aggregate_unlabelled, weights, fold)
            return as_positive, tuple(
                term - prior * pos_term
                for term, pos_term in zip(unlabelled_risk, as_negative)
            )

        return _minimise(compute_risks, initial_weights)

    centroid = np.append(positive.mean(axis=0), 1)
    weights = fit_from(np.zeros(len(centroid)), _make_local_aggregator(unlabelled))
    # Round away floating-point noise that depends on summation order.
    return (fit_from(weights, aggregate) if aggregate else weights).round(6)


def _make_local_aggregator(examples: np.ndarray) -> AggregateFn:
    return lambda statistic, fold: statistic(
        examples if fold is None else examples[fold::2]
    )


def _negative_class_risk(
    aggregate: AggregateFn, weights: np.ndarray, fold: int | None = None
) -> _Risk:
    def compute_batch_sums(features: np.ndarray) -> np.ndarray:
        rows = np.column_stack([features, np.ones(len(features))])
        scores = predict_log_odds(features, weights)
        probs = sigmoid(scores)
        scaled = rows * np.sqrt(probs * (1 - probs))[:, None]
        return np.concatenate(
            [
                [len(rows), np.logaddexp(0, scores).sum()],
                probs @ rows,
                (scaled.T @ scaled).ravel(),
            ]
        )

    sums = aggregate(compute_batch_sums, fold)
    num_weights = len(weights)
    means = sums[1:] / max(sums[0], 1)
    return (
        means[0],
        means[1 : num_weights + 1],
        means[num_weights + 1 :].reshape(num_weights, num_weights),
    )


def _minimise(
    compute_risks: Callable[[np.ndarray], tuple[_Risk, _Risk]], weights: np.ndarray
) -> np.ndarray:
    """Minimise the sum of the positive risk, the negative risk clamped at zero, and a small ridge penalty.

    The objective is convex, so any starting point reaches the same minimum, and Newton's method needs few passes over
    the data. Each step weights the negative risk by the largest ``multiplier`` in [0, 1] that keeps it non-negative.
    """
    ridge = np.append(np.full(len(weights) - 1, _L2_PENALTY), 0)

    def objective(point: np.ndarray, pos_risk: _Risk, neg_risk: _Risk) -> float:
        return pos_risk[0] + max(neg_risk[0], 0) + ridge @ point**2 / 2

    (pos_risk, neg_risk), multiplier = compute_risks(weights), 1.0
    while True:
        gradient = pos_risk[1] + ridge * weights
        hessian = (
            pos_risk[2] + multiplier * neg_risk[2] + _L2_PENALTY * np.eye(len(weights))
        )
        pos_step, neg_step = np.linalg.solve(
            hessian, -np.column_stack([gradient, neg_risk[1]])
        ).T
        multiplier = np.clip(
            (neg_risk[0] + neg_risk[1] @ pos_step)
            / max(-neg_risk[1] @ neg_step, 1e-30),
            0,
            1,
        )
        step = pos_step + multiplier * neg_step
        expected_decrease = (
            max(neg_risk[0], 0)
            - max(neg_risk[0] + neg_risk[1] @ step, 0)
            - gradient @ step
        )
        current_loss = objective(weights, pos_risk, neg_risk)
        while expected_decrease > _TOLERANCE:
            pos_risk, neg_risk = compute_risks(weights + step)
            if (
                objective(weights + step, pos_risk, neg_risk)
                <= current_loss - expected_decrease / 100
            ):
                break
            step = step / 2
            expected_decrease = expected_decrease / 2
        else:
            return weights
        weights = weights + step
