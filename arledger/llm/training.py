"""Gradient steps for the small networks trained in this package."""

from __future__ import annotations

import numpy as np


class Adam:
    """Steps along smoothed gradients, each weight at its own pace; the rate falls to zero."""

    def __init__(self, weights: list[np.ndarray], steps: int, rate: float = 0.01):
        self.weights, self.steps, self.rate, self.step = weights, steps, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        rate = self.rate * min(1.0, 2 * (1 - self.step / (self.steps + 1)))
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
