"""Cumulative-link (proportional odds) regression on sparse features.

See McCullagh, "Regression Models for Ordinal Data" (1980). All grades share one score, and
P(grade >= k) = sigmoid(score - threshold k) with ascending thresholds. Fitting uses adaptive dual
averaging (Duchi et al., 2011), whose L1 penalty keeps the weights of uninformative words at
exactly zero, so the scores of long documents do not accumulate noise.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

TRAINING_STEPS = 600
BATCH_SIZE = 256
_LEARNING_RATE = 3.0
_MIN_THRESHOLD_GAP = 0.01


class OrdinalModel(NamedTuple):
    """Model parameters: one weight per feature and one threshold per grade, starting at grade 1."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Return each row's linear score from its sparse feature indices and values."""
        terms = (
            self.weights[features.flatten().to_numpy()] * values.flatten().to_numpy()
        )
        return np.bincount(
            features.value_parent_indices().to_numpy(), terms, len(features)
        )

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade >= k) with one column per k, from 0 to the top grade plus one."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return (1 + np.tanh((scores[:, None] - bounds) / 2)) / 2


def fit_ordinal(
    features: pa.ListArray,
    values: pa.ListArray,
    grades: np.ndarray,
    n_features: int,
    top_grade: int,
    l1: float,
) -> OrdinalModel:
    """Fit a model by minimising the total negative log-likelihood plus ``l1`` times the L1 norm of the weights.

    With no training rows, the model always predicts the top grade.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(n_features), np.full(top_grade, -np.inf))
    # Only features that occur often enough to outweigh the L1 penalty can get a non-zero weight.
    feature_indices = features.flatten().to_numpy()
    is_active = (
        np.bincount(feature_indices, np.abs(values.flatten().to_numpy()), n_features)
        > l1
    )
    index_map = np.where(is_active, np.cumsum(is_active), 0).astype(np.int32)
    features = pa.ListArray.from_arrays(features.offsets, index_map[feature_indices])
    n_weights = is_active.sum() + 1

    model = OrdinalModel(
        np.zeros(n_weights), np.arange(top_grade) - (top_grade - 1) / 2
    )
    grad_sums = np.zeros(n_weights)
    grad_sq_sums = np.ones(n_weights)
    threshold_grad_sq_sums = np.ones(top_grade)
    rng = np.random.default_rng(0)
    batch_size = min(BATCH_SIZE, len(grades))
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.choice(len(grades), batch_size, replace=False)
        weight_grads, threshold_grads = compute_log_likelihood_gradients(
            model, features.take(batch), values.take(batch), grades[batch]
        )
        grad_sums[1:] += weight_grads[1:]
        grad_sq_sums += weight_grads**2
        threshold_grad_sq_sums += threshold_grads**2
        soft_thresholded = np.maximum(
            np.abs(grad_sums) - l1 * step * batch_size / len(grades), 0
        )
        new_thresholds = model.thresholds + _LEARNING_RATE * threshold_grads / np.sqrt(
            threshold_grad_sq_sums
        )
        model = OrdinalModel(
            _LEARNING_RATE
            * np.sign(grad_sums)
            * soft_thresholded
            / np.sqrt(grad_sq_sums),
            _enforce_ascending(new_thresholds),
        )
    return OrdinalModel(model.weights[index_map], model.thresholds)


def compute_log_likelihood_gradients(
    model: OrdinalModel,
    features: pa.ListArray,
    values: pa.ListArray,
    grades: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the log-likelihood with respect to the weights and the thresholds."""
    tail_probs = model.tails(model.scores(features, values))
    row_indices = np.arange(len(grades))
    p_at_least = tail_probs[row_indices, grades]
    p_above = tail_probs[row_indices, grades + 1]
    score_grads = (1 - p_at_least - p_above)[features.value_parent_indices().to_numpy()]
    weight_grads = np.bincount(
        features.flatten().to_numpy(),
        score_grads * values.flatten().to_numpy(),
        len(model.weights),
    )
    # The gap term separates the two thresholds that bound a row's grade, and grows as they get closer.
    gaps = np.diff(np.concatenate([[-np.inf], model.thresholds, [np.inf]]))[grades]
    gap_grads = np.exp(-gaps) / -np.expm1(-gaps)
    bound_grads = np.bincount(grades, p_at_least - 1 - gap_grads, tail_probs.shape[1])
    bound_grads += np.bincount(grades + 1, p_above + gap_grads, tail_probs.shape[1])
    return weight_grads, bound_grads[1:-1]


def _enforce_ascending(thresholds: np.ndarray) -> np.ndarray:
    offsets = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - offsets) + offsets
