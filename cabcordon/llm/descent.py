"""Gradient descent for small models trained on the driver."""

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


class Adam:
    """Adam optimizer that updates ``parameters`` in place. ``learning_rate`` is a scalar or a per-parameter array."""

    def __init__(self, parameters: np.ndarray, learning_rate: float | np.ndarray):
        self._parameters = parameters
        self._rate = learning_rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Perform a single optimization step."""
        self._steps += 1
        self._mean += (1 - _BETA1) * (gradient - self._mean)
        self._square += (1 - _BETA2) * (gradient**2 - self._square)
        m_hat = self._mean / (1 - _BETA1**self._steps)
        v_hat = self._square / (1 - _BETA2**self._steps)
        self._parameters -= self._rate * m_hat / (np.sqrt(v_hat) + 1e-12)
