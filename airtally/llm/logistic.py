"""L1-regularized logistic regression over sparse features, for datasets that fit in memory."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 60
_MIN_GAIN = 0.002
_MAX_STEP = 1.0
_MIN_CURVATURE = 1e-9
_MIN_LOG_ODDS = -30.0


class SparseFeature(NamedTuple):
    """The row indices and values of a feature's nonzero entries."""

    rows: np.ndarray
    values: np.ndarray | float = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: Sequence[SparseFeature],
    labels: np.ndarray,
    train_mask: np.ndarray,
    l1_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the L1-penalized log loss on the rows in `train_mask`.

    Uses coordinate descent with damped Newton steps. The penalty keeps the weights of uninformative features at
    exactly zero, so a long text does not accumulate noise from its many terms.
    """
    if not labels[train_mask].any():
        return _MIN_LOG_ODDS, np.zeros(len(features))
    columns = [
        SparseFeature(np.flatnonzero(train_mask)),
        *(_mask_feature(feature, train_mask) for feature in features),
    ]
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(labels))
    cost = np.inf
    for _ in range(_MAX_SWEEPS):
        for index, (rows, values) in enumerate(columns):
            predicted = sigmoid(log_odds[rows])
            curvature = np.sum(values**2 * predicted * (1 - predicted)) + _MIN_CURVATURE
            unpenalized = (
                weights[index] - np.sum(values * (predicted - labels[rows])) / curvature
            )
            thresholded = (
                np.sign(unpenalized) * max(abs(unpenalized) - l1_penalty / curvature, 0)
                if index
                else unpenalized
            )
            if step := min(max(thresholded - weights[index], -_MAX_STEP), _MAX_STEP):
                weights[index] += step
                log_odds[rows] += step * values
        loss = np.logaddexp(0, np.where(labels, -log_odds, log_odds))[train_mask].sum()
        cost, previous_cost = loss + l1_penalty * np.abs(weights[1:]).sum(), cost
        if abs(previous_cost - cost) < _MIN_GAIN * cost:
            break
    return float(weights[0]), weights[1:]


def predict_logistic(
    features: Sequence[SparseFeature],
    intercept: float,
    weights: np.ndarray,
    n_samples: int,
) -> np.ndarray:
    """Return the predicted probability of the positive class for each sample."""
    log_odds = np.full(n_samples, intercept)
    for (rows, values), weight in zip(features, weights, strict=True):
        log_odds[rows] += weight * values
    return sigmoid(log_odds)


def _mask_feature(feature: SparseFeature, row_mask: np.ndarray) -> SparseFeature:
    selected = row_mask[feature.rows]
    return SparseFeature(
        feature.rows[selected],
        feature.values[selected] if np.ndim(feature.values) else feature.values,
    )
