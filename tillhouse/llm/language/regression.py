"""Multinomial logistic regression on sparse features, with probability calibration."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class TrainingExample(NamedTuple):
    """A sparse example: distinct feature indices, their values, and the index of the true class."""

    features: np.ndarray
    values: np.ndarray
    label: int


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) optimiser with an elastic-net penalty (McMahan et al., 2013).

    Each weight has its own learning rate, ``rate / (smoothing + sqrt(sum of squared gradients))``, and stays
    exactly zero until its accumulated gradient exceeds ``l1``. Small samples are trained for extra epochs to
    reach about ``least_steps`` updates.
    """

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    least_steps: int = 2000

    def fit(
        self, examples: Sequence[TrainingExample], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit and return the weight matrix, with one row per feature and one column per class."""
        linear_acc, squared_acc = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, self.least_steps // len(examples))):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                linear = linear_acc[features]
                squared = squared_acc[features]
                weights = self._weights(linear, squared)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                new_squared = squared + gradient * gradient
                linear_acc[features] = (
                    linear
                    + gradient
                    - (np.sqrt(new_squared) - np.sqrt(squared)) / self.rate * weights
                )
                squared_acc[features] = new_squared
        return self._weights(linear_acc, squared_acc)

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        soft_thresholded = linear_acc.clip(-self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.smoothing + np.sqrt(squared_acc)) / self.rate + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out examples, or 1 if there are none.

    Targets use Laplace smoothing; otherwise a perfectly classified set would drive the temperature to zero.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_examples + num_classes))
    targets[np.arange(num_examples), labels] *= num_examples + 1
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    low, high = 1 / 64, 64.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = (
            (np.exp(log_softmax(logits / mid)) - targets) * logits
        ).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
