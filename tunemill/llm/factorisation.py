"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each pairwise feature interaction is the dot product of two latent vectors. The total over all pairs
is half the difference between the squared sum and the sum of squares, so scoring is linear in the
number of features.
"""

from dataclasses import dataclass

import numpy as np

from tunemill.llm.training import AdaGradOptimizer, SparseRows, minibatches

BATCH_SIZE = 16
TRAINING_STEPS = 800
LINEAR_RATE, FACTOR_RATE = 0.2, 0.03
INIT_STD = 0.02


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class FactorisationMachine:
    """A model in which feature `i` has weight `linear[i]` and latent vector `factors[i]`."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        features = rows.features.values.astype(np.intp)
        values = rows.values.astype(np.float64)
        logits = self.bias + rows.features.reduce(self.linear[features] * values)
        for factor in self.factors.T:
            terms = factor[features] * values
            logits += (
                rows.features.reduce(terms) ** 2 - rows.features.reduce(terms**2)
            ) / 2
        return logits

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.logits(rows))


def train_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, decay: np.ndarray, rank: int, seed: int = 0
) -> FactorisationMachine:
    """Train by minimising log loss, with per-feature L2 regularisation strength `decay`."""
    initial_factors = np.zeros((len(decay), rank))
    seen = np.unique(rows.features.values)
    initial_factors[seen] = np.random.default_rng(seed).normal(
        0, INIT_STD, (len(seen), rank)
    )
    bias = AdaGradOptimizer(np.zeros(1), LINEAR_RATE, damping=1)
    linear = AdaGradOptimizer(np.zeros(len(decay)), LINEAR_RATE, damping=1)
    factors = AdaGradOptimizer(initial_factors, FACTOR_RATE, damping=1)
    for batch in minibatches(len(labels), TRAINING_STEPS, BATCH_SIZE, seed):
        features, values = rows.dense(batch)
        weights = linear.values[features]
        vectors = factors.values[features]
        squares = values**2
        sums = values @ vectors
        pairwise = (sums**2 - squares @ vectors**2).sum(axis=1) / 2
        errors = _sigmoid(bias.values + values @ weights + pairwise) - labels[
            batch
        ].astype(np.float32)
        factor_grad = (
            values.T @ (errors[:, None] * sums) - (errors @ squares)[:, None] * vectors
        )
        bias.step(errors.sum(keepdims=True))
        linear.step(errors @ values + decay[features] * weights, features)
        factors.step(factor_grad + decay[features, None] * vectors, features)
    return FactorisationMachine(
        float(bias.values[0]), linear.values, np.asfortranarray(factors.values)
    )
