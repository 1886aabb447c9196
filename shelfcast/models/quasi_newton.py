"""L-BFGS for objectives that are expensive to evaluate.

The optimizer is a generator: it yields the next point to evaluate and receives the objective value and
gradient at that point. This lets hundreds of optimizations share each table scan.
"""

from collections import deque
from collections.abc import Callable, Generator

import numpy as np

HISTORY = 10
MAX_EVALUATIONS = 200
# Stop when the predicted decrease of the next step is below this fraction of the objective's scale.
TOLERANCE = 1e-5
SUFFICIENT_DECREASE = 1e-4


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, inverse_hessian_diag: np.ndarray
) -> np.ndarray:
    """Compute the search direction by two-loop recursion (Nocedal, 1980) from a diagonal initial inverse Hessian."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction * inverse_hessian_diag
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (inverse_hessian_diag * grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def minimize(
    evaluate: Callable[..., Generator],
    point: np.ndarray,
    inverse_hessian_diag: np.ndarray,
) -> Generator:
    """Minimize a convex objective from ``point``; return the final point, its evaluation, and a convergence flag.

    ``evaluate`` is also a generator, and must return an object with ``value``, ``gradient`` and ``scale``.
    """
    history = deque(maxlen=HISTORY)
    current = yield from evaluate(point)
    direction = _lbfgs_direction(current.gradient, history, inverse_hessian_diag)
    step_size = 1.0
    for _ in range(MAX_EVALUATIONS):
        slope = current.gradient @ direction
        if -slope <= TOLERANCE * current.scale:
            return point, current, True
        trial = yield from evaluate(point + step_size * direction)
        if trial.value > current.value + SUFFICIENT_DECREASE * step_size * slope:
            quadratic_term = trial.value - current.value - step_size * slope
            step_size *= np.clip(-step_size * slope / (2 * quadratic_term), 0.1, 0.5)
            continue
        step = step_size * direction
        grad_diff = trial.gradient - current.gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        point, current = point + step, trial
        direction = _lbfgs_direction(current.gradient, history, inverse_hessian_diag)
        step_size = 1.0
    return point, current, False
