"""A factorisation machine (Rendle 2010) for binary classification.

Each feature has a linear weight and a latent vector; pairwise interactions are inner products of these vectors.
The sum over all pairs is half the difference between the squared sum and the sum of squares, so scoring a row is
linear in its number of non-zero features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dunlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_BATCH_ROWS = 128
_LEARNING_RATE = 0.05
_INIT_SCALE = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: the distinct ``features`` and ``values`` of row ``r`` start at ``offsets[r]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )


class FactorisationMachine(NamedTuple):
    """Model parameters: a ``bias``, per-feature linear ``weights``, and latent ``factors`` (one column per feature)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-row log-odds, per-row factor sums and per-entry scaled factors. Rows must be non-empty."""
        starts = rows.offsets[:-1]
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, starts, axis=1)
        unary_terms = self.weights.take(rows.features) * rows.values - 0.5 * (
            terms**2
        ).sum(axis=0)
        return (
            self.bias + np.add.reduceat(unary_terms, starts) + 0.5 * sum(sums**2),
            sums,
            terms,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.margins(rows)[0].astype(np.float64))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def compute_gradients(
    model: FactorisationMachine, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, FactorisationMachine]:
    """Return the features active in ``rows`` and the gradient of the mean log-loss, restricted to those features."""
    margins, sums, terms = model.margins(rows)
    errors = (_sigmoid(margins) - labels) / len(labels)
    row_indices = lengths_to_parent_indices(np.diff(rows.offsets))
    active_features, inverse = np.unique(rows.features, return_inverse=True)
    entry_grads = errors[row_indices] * rows.values
    factor_grads = [
        np.bincount(inverse, entry_grads * (total.take(row_indices) - term))
        for total, term in zip(sums, terms)
    ]
    return active_features, FactorisationMachine(
        errors.sum(keepdims=True),
        np.bincount(inverse, entry_grads),
        np.array(factor_grads),
    )


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, penalties: np.ndarray, rank: int, steps: int
) -> FactorisationMachine:
    """Minimise log-loss with mini-batch AdaGrad and a per-feature L2 penalty. Training is deterministic.

    With no training rows, the model always predicts a probability of 0.5.
    """
    rng = np.random.default_rng(0)
    n_features = len(penalties)
    factors = np.zeros((rank, n_features), np.float32)
    seen_features = np.flatnonzero(np.bincount(rows.features))
    factors[:, seen_features] = rng.normal(0, _INIT_SCALE, (rank, len(seen_features)))
    prior = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    model = FactorisationMachine(
        np.array([prior], np.float32), np.zeros(n_features, np.float32), factors
    )
    # A non-zero initial accumulator stops a rare feature from taking a full-size step based on a single row.
    accumulators = FactorisationMachine(*(np.full_like(param, 1e-3) for param in model))
    for _ in range(steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=min(_BATCH_ROWS, len(labels)))
        active_features, grads = compute_gradients(
            model, rows.take(batch), labels[batch]
        )
        param_indices = [[0], active_features, active_features]
        decays = [0, penalties[active_features], penalties[active_features]]
        for param, accumulator, grad, indices, decay in zip(
            model, accumulators, grads, param_indices, decays
        ):
            current = param.take(indices, axis=-1)
            grad = grad + decay * current
            accumulator[..., indices] = sum_squares = (
                accumulator.take(indices, axis=-1) + grad**2
            )
            param[..., indices] = current - _LEARNING_RATE * grad / np.sqrt(sum_squares)
    return model
