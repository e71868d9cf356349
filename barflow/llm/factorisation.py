"""A second-order factorisation machine for binary classification (Rendle, "Factorization machines").

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot product of two latent
vectors. The sum over all pairs is half of ``|sum(x * v)|^2 - sum(|x * v|^2)``, which can be computed in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# An example's unique feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a one-element ``bias``, per-feature linear ``weights`` and per-feature latent ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the predicted probability that a sparse example has label 1."""
        scaled_factors = self.factors.take(indices, axis=0) * values[:, None]
        interactions = (
            np.square(scaled_factors.sum(axis=0)).sum()
            - np.square(scaled_factors).sum()
        ) / 2
        return float(
            _sigmoid(self.bias[0] + self.weights[indices] @ values + interactions)
        )

    def gradients(
        self, examples: np.ndarray, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Return the gradients of the L2-regularised mean log loss on a dense batch, for bias, weights and factors."""
        sums = examples @ self.factors
        squares = np.square(examples)
        interactions = (
            np.square(sums).sum(axis=1) - squares @ np.square(self.factors).sum(axis=1)
        ) / 2
        errors = (
            _sigmoid(self.bias + examples @ self.weights + interactions) - labels
        ) / len(labels)
        return [
            errors.sum(keepdims=True),
            errors @ examples + penalty * self.weights,
            examples.T @ (errors[:, None] * sums)
            + (penalty - errors @ squares)[:, None] * self.factors,
        ]


def fit(
    examples: Sequence[SparseVector],
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int = 1000,
    batch_size: int = 64,
    rate: float = 0.02,
    penalty: float = 1e-4,
) -> FactorisationMachine:
    """Train with mini-batch Adam and linear learning rate decay. Deterministic for the same examples and order."""
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.01 if examples else 0, (n_features, rank))
    model = FactorisationMachine(np.zeros(1), np.zeros(n_features), factors)
    parameters = [model.bias, model.weights, model.factors]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1 if examples else 0):
        batch_indices = rng.integers(len(examples), size=batch_size)
        batch = np.zeros((batch_size, n_features))
        for row, index in zip(batch, batch_indices):
            row.put(*examples[index])
        grads = model.gradients(batch, labels[batch_indices], penalty)
        for parameter, grad, (first_moment, second_moment) in zip(
            parameters, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (np.square(grad) - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            parameter -= rate * (1 - step / steps) * update
    return model
