"""Sparse logistic regression by FTRL-proximal (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-proximal learner and its hyperparameters.

    A feature's learning rate is `alpha / (beta + sqrt(n))`, where `n` is the sum of its squared
    gradients, so rare features keep a high learning rate. Its weight stays exactly zero until
    the magnitude of its linear accumulator exceeds `l1`.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 8

    def fit(
        self,
        examples: Sequence[Sequence[int]],
        labels: Sequence[int],
        offset: float = 0.0,
    ) -> dict[int, float]:
        """Train on the examples in order and return the nonzero weights by feature.

        Each example lists its distinct features. The log odds of label 1 are `offset` plus the
        weights of those features.
        """
        features = np.unique(np.concatenate([np.empty(0, np.int64), *examples]))
        feature_indices = [np.searchsorted(features, example) for example in examples]
        linear, grad_norms = np.zeros((2, len(features)))
        for _ in range(self.epochs):
            for indices, label in zip(feature_indices, labels):
                weights = self._weights(
                    linear[indices], old_norms := grad_norms[indices]
                )
                gradient = 0.5 + 0.5 * math.tanh(0.5 * (offset + weights.sum())) - label
                grad_norms[indices] = new_norms = np.hypot(old_norms, gradient)
                linear[indices] += (
                    gradient - (new_norms - old_norms) / self.alpha * weights
                )
        weights = self._weights(linear, grad_norms)
        return dict(
            zip(features[weights != 0].tolist(), weights[weights != 0].tolist())
        )

    def _weights(self, linear: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.copysign(np.maximum(np.abs(linear) - self.l1, 0), linear)
        return -soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)
