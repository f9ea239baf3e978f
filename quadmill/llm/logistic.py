"""In-memory logistic regression on a bounded sparse matrix, where one Spark job per step would be mostly overhead."""

from __future__ import annotations

from collections import deque

import numpy as np

from quadmill.llm.batches import RaggedArray

MAX_ITERATIONS = 100
# Stop once a step's relative decrease in loss is no more than this.
TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10


def fit_logistic(
    rows: RaggedArray, feature_values: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with L-BFGS.

    Each row lists its feature indices. A feature has the same value in every row that contains it.
    """
    feature_indices = rows.values.astype(np.intp)
    row_sizes = rows.sizes()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = params[-1] + RaggedArray(
            (weights * feature_values)[feature_indices], rows.offsets
        ).reduce(np.add)
        errors = np.exp(-np.logaddexp(0, -margins)) - labels
        weight_gradient = (
            feature_values
            * np.bincount(
                feature_indices, np.repeat(errors, row_sizes), len(feature_values)
            )
            + l2_penalty * weights
        )
        loss = (
            np.logaddexp(0, np.where(labels, -margins, margins)).sum()
            + l2_penalty / 2 * weights @ weights
        )
        return loss, np.append(weight_gradient, errors.sum())

    params = np.zeros(len(feature_values) + 1)
    loss, gradient = loss_and_gradient(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        params += step
        if loss - trial[0] <= TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params[:-1], float(params[-1])


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the history of steps and gradient differences (Nocedal, 1980)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
