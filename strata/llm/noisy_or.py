"""Multiple-instance learning with a leaky noisy-or model.

Based on Viola, Platt and Zhang, "Multiple instance boosting for object detection" (2005). Each
instance is positive with a logistic probability p, and a bag is positive unless all its instances
are negative: P = 1 - (1 - leak) * product of (1 - p). Only bags have labels.

The leak term accounts for positive bags that no instance explains. Without it, those bags would
inflate every instance's score, and a sufficiently large bag would always be positive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Baseline log-odds of an instance, before feature weights are added.
BIAS = -10.0

# Maximum distance between two instances in a bag for them to count as neighbors.
_CONTEXT_WINDOW = 8

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.15
_PRIOR_PRECISION = 0.02


class Bags(NamedTuple):
    """Sparse representation of bags, their instances and their features.

    ``feature[i]`` belongs to ``instance[i]``, and instance j is at position ``place[j]`` in
    ``bag[j]``. Instances are sorted by bag and position; those without features are omitted.
    """

    feature: np.ndarray
    instance: np.ndarray
    bag: np.ndarray
    place: np.ndarray
    size: int


def add_context_feature(bags: Bags, feature_id: int) -> Bags:
    """Add ``feature_id`` to each instance that has a neighbor within the context window."""
    pair_starts = np.flatnonzero(
        (np.diff(bags.bag) == 0) & (np.diff(bags.place) <= _CONTEXT_WINDOW)
    )
    neighbor_ids = np.union1d(pair_starts, pair_starts + 1)
    return bags._replace(
        feature=np.concatenate([bags.feature, np.full(len(neighbor_ids), feature_id)]),
        instance=np.concatenate([bags.instance, neighbor_ids]),
    )


def instance_hazards(bags: Bags, weights: np.ndarray) -> np.ndarray:
    """Return each instance's hazard, -log(1 - p). Hazards are additive under noisy-or."""
    log_odds = BIAS + np.bincount(bags.instance, weights[bags.feature], len(bags.bag))
    return np.logaddexp(0, log_odds)


def bag_probabilities(bags: Bags, hazards: np.ndarray, leak: float) -> np.ndarray:
    """Return the probability that each bag is positive."""
    return -np.expm1(np.log1p(-leak) - np.bincount(bags.bag, hazards, bags.size))


def select_features(
    bags: Bags, labels: np.ndarray, n_features: int, min_score: float
) -> list[int]:
    """Select features that still predict positive labels given any single stronger feature.

    Uses the conditional criterion from Fleuret, "Fast binary feature selection with conditional
    mutual information" (2004). It keeps features that often co-occur but drops those that only
    appear alongside another, such as rare words in a heavily duplicated bag. ``min_score`` is the
    minimum log-likelihood ratio for selection, and ties go to the lower feature id.
    """
    bag_ids, feature_ids = np.divmod(
        np.unique(bags.bag[bags.instance] * n_features + bags.feature), n_features
    )
    is_positive = labels[bag_ids]

    def score_features(bag_mask: np.ndarray) -> np.ndarray:
        base_rate = (labels[bag_mask].sum() + 0.5) / (bag_mask.sum() + 1)
        in_subset = bag_mask[bag_ids]
        support = np.bincount(feature_ids[in_subset], minlength=n_features) + 1e-9
        pos_rate = (
            np.bincount(feature_ids[in_subset & is_positive], minlength=n_features)
            / support
        )
        pos_rate = np.clip(pos_rate, base_rate, 1 - 1e-12)
        gain = pos_rate * np.log(pos_rate / base_rate) + (1 - pos_rate) * np.log(
            (1 - pos_rate) / (1 - base_rate)
        )
        return support * gain

    selected = []
    scores = score_features(np.ones(bags.size, bool))
    while scores.max(initial=0) >= min_score:
        selected.append(int(scores.argmax()))
        has_feature = (
            np.bincount(bag_ids[feature_ids == selected[-1]], minlength=bags.size) > 0
        )
        scores = np.minimum(
            scores, score_features(has_feature) + score_features(~has_feature)
        )
        scores[selected[-1]] = 0
    return selected


def subset_features(bags: Bags, selected: list[int], n_features: int) -> Bags:
    """Restrict the bags to the selected features, reindexed in the given order."""
    new_ids = np.full(n_features, -1)
    new_ids[selected] = range(len(selected))
    mask = new_ids[bags.feature] >= 0
    retained, instance_ids = np.unique(bags.instance[mask], return_inverse=True)
    return Bags(
        new_ids[bags.feature[mask]],
        instance_ids,
        bags.bag[retained],
        bags.place[retained],
        bags.size,
    )


def fit(
    bags: Bags, labels: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak probability by regularized maximum likelihood.

    Weights are optimized with Adam under a weak Gaussian prior with mean ``initial_weights``. The
    leak is updated by EM.
    """
    weights, leak = initial_weights, 0.01
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        hazards = instance_hazards(bags, weights)
        label_prob_ratio = labels / bag_probabilities(bags, hazards, leak)
        logit_gradient = (label_prob_ratio - 1)[bags.bag] * -np.expm1(-hazards)
        gradient = np.bincount(
            bags.feature, logit_gradient[bags.instance], len(weights)
        )
        gradient = gradient + _PRIOR_PRECISION * (initial_weights - weights)
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-9)
        )
        weights = np.maximum(
            weights + _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction, 0
        )
        leak = (leak * label_prob_ratio.sum() + 0.5) / (bags.size + 2)
    return weights, float(leak)
