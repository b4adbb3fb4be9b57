"""Optimizers: Adam for many cheap gradient evaluations, and L-BFGS for a few expensive ones."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


class Adam:
    """Adam optimizer that updates a parameter array in place with per-parameter adaptive step sizes."""

    def __init__(self, parameters: np.ndarray, floor: float = 1e-3):
        """``floor`` is Adam's epsilon term: gradients well below it produce less than a full step."""
        self._parameters = parameters
        self._floor = floor
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, lr: float | np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.02 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.98**self._steps)) + self._floor
        self._parameters -= lr / (1 - 0.8**self._steps) * self._mean / denominator


def minimise(
    objective: Callable,
    x0: np.ndarray,
    max_evals: int,
    tolerance: float,
    max_step: float,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, starting from ``x0``.

    ``objective`` returns the loss, the gradient and a positive per-coordinate curvature estimate at a point. It is
    called at most ``max_evals`` times, stopping early once the relative loss improvement is below ``tolerance`` for
    two consecutive steps. No coordinate changes by more than ``max_step`` per step.
    """
    x, (loss, gradient, curvature) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_scale = 1.0
    n_stalls = 0
    for _ in range(max_evals - 1):
        step = _compute_descent_direction(gradient, curvature, history)
        step *= step_scale * max_step / max(np.abs(step).max(), max_step)
        new_loss, new_gradient, new_curvature = objective(x + step)
        if not new_loss <= loss:
            step_scale /= 4
            continue
        if step @ (grad_delta := new_gradient - gradient) > 0:
            history.append((step, grad_delta))
        n_stalls = n_stalls + 1 if loss - new_loss < tolerance * loss else 0
        x = x + step
        loss = new_loss
        gradient = new_gradient
        curvature = new_curvature
        step_scale = 1.0
        if n_stalls == 2:
            break
    return x


def _compute_descent_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= curvature
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta / curvature @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
