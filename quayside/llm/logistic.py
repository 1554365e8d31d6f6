"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from quayside.llm.sparse import SparseRows

_TOLERANCE = 1e-6
_SATURATION_LOGIT = 12.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    scale: np.ndarray,
    bias_column: int,
    penalty: float,
) -> np.ndarray:
    """Return the weights that minimise log loss plus ``penalty / 2 * |weights / scale| ** 2``.

    Columns with scale 0 get zero weight. Newton's method runs until the loss converges. If either
    class is missing, only the bias is set: to predict 1 if that class is present, otherwise 0.
    """
    weights = np.zeros(features.width)
    if labels.all() or not labels.any():
        weights[bias_column] = _SATURATION_LOGIT if labels.any() else -_SATURATION_LOGIT
        return weights
    features = features.with_values(features.values * scale[features.columns])

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.dot(weights)
        return (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + penalty / 2 * weights @ weights
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(features.dot(weights))
        curvature = probabilities * (1 - probabilities)
        return _solve_conjugate_gradient(
            lambda v: features.transposed_dot(curvature * features.dot(v))
            + penalty * v,
            features.transposed_dot(labels - probabilities) - penalty * weights,
            features.with_values(features.values**2).transposed_dot(curvature)
            + penalty,
        )

    prev_loss = compute_loss(weights)
    while True:
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            return weights * scale
        prev_loss = new_loss


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve by preconditioned conjugate gradients, stopping at 10% of the initial residual norm."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > 0.01 * initial_norm_sq:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
