"""Limited-memory BFGS (L-BFGS) for convex objectives where each evaluation runs a Spark job."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_evaluations: int,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize ``objective`` and return the best point found within ``max_evaluations`` calls.

    ``objective`` must return its value and gradient. Stops early once the gradient norm is at most ``tolerance``.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_evaluations - 1):
        if np.linalg.norm(gradient) <= tolerance:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(x + step)
        if new_value > value + _SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
        step_size = 1.0
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
