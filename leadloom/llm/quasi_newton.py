"""Limited-memory BFGS (Nocedal, 1980), for losses where each evaluation is an expensive Spark job."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-10

Objective = Callable[[Sequence[float]], tuple[float, Sequence[float]]]


def minimise(
    loss_and_gradient: Objective, num_params: int, tolerance: float
) -> list[float]:
    """Minimise a strictly convex loss, starting from zero, until the gradient norm is at most `tolerance`."""
    params = np.zeros(num_params)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params.tolist())
    while np.linalg.norm(gradient) > tolerance:
        step = -_newton_direction(np.array(gradient), history)
        while True:
            next_loss, next_gradient = loss_and_gradient((params + step).tolist())
            if next_loss <= loss + SUFFICIENT_DECREASE * (step @ gradient):
                break
            step /= 2
            if np.linalg.norm(step) < MIN_STEP_SIZE:
                raise ArithmeticError(
                    f"The fit does not converge to a gradient of {tolerance}"
                )
        history.append((step, np.subtract(next_gradient, gradient)))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params.tolist()


def _newton_direction(
    direction: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
