"""Gradient descent for small numpy models."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam updates, in place, of named parameter arrays."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray], rate: float = 1.0) -> None:
        """Apply one batch's gradients; ``rate`` scales the learning rate."""
        self.steps += 1
        bias = np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient**2 - self.square[name])
            self.parameters[name] -= self.rate * rate * bias * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)
