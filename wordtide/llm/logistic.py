"""Sparse multinomial logistic regression: FTRL-Proximal training and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURE_RANGE = (0.01, 100.0)


class Example(NamedTuple):
    """A labelled sparse feature vector. Feature indices must be unique."""

    label: int
    features: np.ndarray
    values: np.ndarray


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with an elastic-net penalty (McMahan et al., 2013).

    ``alpha`` and ``beta`` control the per-coordinate learning rate. ``l1`` keeps a weight at
    exactly zero until its accumulated gradient exceeds that value, which makes the model sparse;
    ``l2`` shrinks the weights.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 2
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train online in seeded random order and return the weights, one row per feature."""
        linear_term = np.zeros((n_features, n_classes), np.float32)
        gradient_norm = np.zeros_like(linear_term)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                label, features, values = examples[index]
                old_linear = linear_term.take(features, 0)
                old_norm = gradient_norm.take(features, 0)
                weights = self._weights(old_linear, old_norm)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                norm = np.sqrt(old_norm * old_norm + gradient * gradient)
                linear_term[features] = (
                    old_linear + gradient - (norm - old_norm) / self.alpha * weights
                )
                gradient_norm[features] = norm
        return self._weights(linear_term, gradient_norm)

    def _weights(
        self, linear_term: np.ndarray, gradient_norm: np.ndarray
    ) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative linearised loss."""
        soft_thresholded = linear_term.clip(-self.l1, self.l1) - linear_term
        return soft_thresholded / ((self.beta + gradient_norm) / self.alpha + self.l2)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Find the temperature (logit divisor) that minimises log loss on held-out examples.

    Targets are smoothed as in Platt scaling, so that a small, error-free sample does not make the
    model overconfident. The loss is convex in the inverse temperature, so the minimum is found by
    bisection on its derivative.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = np.full(logits.shape, 1 / (n_examples + n_classes))
    targets[np.arange(n_examples), labels] *= n_examples + 1
    low, high = TEMPERATURE_RANGE
    while high / low > 1 + 1e-6:
        middle = (low * high) ** 0.5
        overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return high
