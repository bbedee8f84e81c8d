"""Optimization utilities shared by the NumPy models."""

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`.

    The second moment is tracked per array rather than per entry, so all entries share a step size.
    Entries with small gradients therefore stay small instead of moving as fast as those with large
    gradients.
    """

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.95

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rates = iter(np.linspace(learning_rate, 0, steps, endpoint=False))
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = np.zeros(len(parameters))
        self._taken = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Update the parameters in place, given their gradients in the same order."""
        self._taken += 1
        step_size = next(self._rates) / (1 - self.MEAN_DECAY**self._taken)
        max_squared_grads = np.array(
            [np.square(gradient).max(initial=0) for gradient in gradients]
        )
        self._squares += (1 - self.SQUARE_DECAY) * (max_squared_grads - self._squares)
        scales = np.sqrt(self._squares / (1 - self.SQUARE_DECAY**self._taken)) + 1e-8
        for param, mean, gradient, scale in zip(
            self._parameters, self._means, gradients, scales
        ):
            mean += (1 - self.MEAN_DECAY) * (gradient - mean)
            param -= step_size * mean / scale
