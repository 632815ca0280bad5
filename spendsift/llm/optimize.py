"""Limited-memory BFGS (Liu and Nocedal, 1989), for the small convex models of this package."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective, num_params: int, max_iter: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Find the `num_params` weights that minimize `objective`, which returns (loss, gradient)."""
    weights = np.zeros(num_params)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        # Backtracking line search: halve the step until the Armijo condition holds.
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        weights = weights + step
        improvement = loss - trial[0]
        loss, gradient = trial
        if improvement <= tolerance * max(loss, 1.0):
            break
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
