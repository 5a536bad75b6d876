"""Sparse logistic regression for a bounded training sample."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-5


@dataclass(frozen=True)
class FeatureMatrix:
    """A matrix of ``terms`` sparse columns in coordinate (COO) format, then dense columns."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    terms: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        sparse = np.bincount(self.row, self.value * weights[self.term], len(self.dense))
        return sparse + self.dense @ weights[self.terms :]

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Raise the values to ``power`` and sum each column, weighted by ``row_weights``."""
        sparse = np.bincount(
            self.term, self.value**power * row_weights[self.row], self.terms
        )
        return np.concatenate([sparse, row_weights @ self.dense**power])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: FeatureMatrix, labels: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Fit weights that minimise log loss, taking projected Newton steps until convergence.

    Rows with a NaN label are ignored. Terms count only as positive evidence: their weights are
    non-negative and carry an ``l1`` penalty, so a redundant term gets a weight of exactly zero.
    """
    has_label, labels = ~np.isnan(labels), np.nan_to_num(labels)
    is_term = np.arange(features.terms + features.dense.shape[1]) < features.terms

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        log_loss = (np.logaddexp(0, logits) - labels * logits)[has_label].sum()
        return log_loss + l1 * weights[is_term].sum() + l2 * weights @ weights / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features.times(weights))
        gradient = (
            features.column_sums(has_label * (probs - labels))
            + l1 * is_term
            + l2 * weights
        )
        curvature = has_label * probs * (1 - probs)
        hessian_diag = features.column_sums(curvature, power=2) + l2
        # If a term's coordinate-wise step would reach or cross zero, set its weight to zero and
        # exclude it from the solve.
        is_free = ~is_term | (weights > gradient / hessian_diag)
        step = _solve_conjugate_gradient(
            lambda v: is_free
            * (features.column_sums(curvature * features.times(v)) + l2 * v),
            -gradient * is_free,
            hessian_diag,
        )
        return np.where(is_free, step, -weights)

    weights = np.zeros(len(is_term))
    loss = compute_loss(weights)
    while True:
        step = compute_newton_step(weights)
        while True:
            candidate = np.where(is_term, np.maximum(weights + step, 0), weights + step)
            if (improvement := loss - compute_loss(candidate)) >= 0:
                break
            step /= 2
        if improvement <= _TOLERANCE * loss:
            return candidate
        weights, loss = candidate, compute_loss(candidate)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system until the preconditioned residual norm drops tenfold."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > initial_norm_sq / 100:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + direction * norm_sq / prev_norm_sq
    return solution
