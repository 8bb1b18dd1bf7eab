"""Sparse logistic regression on soft labels with non-negative weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# L2 penalty. Makes the optimum unique and splits weight across perfectly correlated features.
RIDGE = 0.02
# Convergence threshold on the largest component of the projected gradient, measured in rows.
TOLERANCE = 1e-6
MAX_STEPS = 500

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _loss_remainder_bound(probs: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Upper-bound the loss change beyond the first-order term for the given log-odds deltas.

    The bound is exact for small deltas.
    """
    increase = np.log1p(probs * np.expm1(np.clip(deltas, -30, 30))) + np.maximum(
        deltas - 30, 0
    )
    return increase - probs * deltas


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) == rhs`` using preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(min(2 * len(rhs), 100)):
        if error <= 1e-6 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution


def fit_logistic(
    entries: SparseEntries,
    labels: np.ndarray,
    counts: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to ``example, feature, value`` entries using projected Newton steps.

    Example ``i`` represents ``counts[i]`` rows with mean label ``labels[i]``. L1 penalties are
    measured in rows: a feature gets a nonzero weight only if the number of rows it alone explains
    exceeds its penalty. The result is independent of example and feature order.
    """
    n_examples = len(labels)
    n_params = len(penalties) + 1
    bias_entries = (
        np.arange(n_examples),
        np.full(n_examples, n_params - 1),
        np.ones(n_examples),
    )
    examples, features, values = map(np.append, entries, bias_entries)
    penalties = np.append(penalties, 0)
    lower_bounds = np.append(np.zeros(n_params - 1), -np.inf)

    def sum_by_example(weights: np.ndarray) -> np.ndarray:
        return np.bincount(examples, weights[features] * values, n_examples)

    def sum_by_feature(example_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            features, example_weights[examples] * values**power, n_params
        )

    weights = np.zeros(n_params)
    for _ in range(MAX_STEPS):
        probs = sigmoid(sum_by_example(weights))
        gradient = (
            sum_by_feature(counts * (probs - labels)) + penalties + RIDGE * weights
        )
        if np.abs(np.minimum(gradient, weights - lower_bounds)).max() < TOLERANCE:
            break
        curvature = counts * probs * (1 - probs)
        hessian_diagonal = sum_by_feature(curvature, 2) + RIDGE
        is_free = (weights - lower_bounds > TOLERANCE) | (gradient < 0)
        step = _solve_conjugate_gradient(
            lambda x: is_free
            * (sum_by_feature(curvature * sum_by_example(x)) + RIDGE * x),
            hessian_diagonal,
            -gradient * is_free,
        )
        step = np.where(is_free, step, -weights)
        for step_size in 0.5 ** np.arange(50):
            update = np.maximum(step_size * step, lower_bounds - weights)
            remainder = counts @ _loss_remainder_bound(probs, sum_by_example(update))
            if remainder + RIDGE / 2 * update @ update <= -0.9 * gradient @ update:
                break
        weights += update
    return weights[:-1], float(weights[-1])
