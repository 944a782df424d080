"""A linear-chain conditional random field (CRF) with two tags, 0 (outside a span) and 1 (inside).

Sequences are concatenated, and ``start_mask`` marks the first token of each. ``emissions`` holds each token's score
for tag 1, the sum of its feature weights. ``transitions`` has one row each for tag 0, tag 1 and the start state.

Forward and backward messages are cumulative products of 2 x 2 matrices. They are computed by a parallel prefix
scan, which is exact and takes ``log n`` vectorised steps regardless of the length of any single sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_START_STATE = 2
_MAX_EMISSION_SCORE = 60.0


class LabelledSequences(NamedTuple):
    """A training batch: a (template, token) matrix of feature indices, a sequence start mask and the true tags."""

    features: np.ndarray
    opens: np.ndarray
    tags: np.ndarray


def _matrix_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    product /= product.sum(axis=(0, 1))
    return product


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the cumulative matrix products along the last axis, each up to a scale factor."""
    size = matrices.shape[-1]
    if size <= 1:
        return matrices
    pair_prefixes = _prefix_products(
        _matrix_product(matrices[..., :-1:2], matrices[..., 1::2])
    )
    prefixes = np.empty(matrices.shape)
    prefixes[..., 0], prefixes[..., 1::2] = matrices[..., 0], pair_prefixes
    prefixes[..., 2::2] = _matrix_product(
        pair_prefixes[..., : (size - 1) // 2], matrices[..., 2::2]
    )
    return prefixes


def pair_marginals(
    emissions: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the (previous tag, tag, token) marginals. Summing over the first axis gives the per-token marginals."""
    exp_transitions = np.exp(transitions)
    # Identical rows at a sequence start remove the dependence on the previous tag, keeping sequences independent.
    potentials = np.where(
        start_mask,
        exp_transitions[_START_STATE, None, :, None],
        exp_transitions[:_START_STATE, :, None],
    )
    potentials[:, 1] *= np.exp(
        np.clip(emissions, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
    )
    forward = _prefix_products(potentials[..., :-1]).sum(axis=0)
    backward = _prefix_products(potentials[..., :0:-1].swapaxes(0, 1)).sum(axis=0)[
        :, ::-1
    ]
    potentials[..., 1:] *= forward[:, None]
    potentials[..., :-1] *= backward
    return potentials / potentials.sum(axis=(0, 1))


def marginals(
    emissions: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each token's marginal probability of tag 1."""
    return pair_marginals(emissions, start_mask, transitions)[:, 1].sum(axis=0)


def gradients(
    batch: LabelledSequences, weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients: expected minus observed feature and transition counts."""
    features, start_mask, tags = batch
    pair_probs = pair_marginals(weights[features].sum(axis=0), start_mask, transitions)
    residuals = pair_probs[:, 1].sum(axis=0) - tags
    grad_weights = np.bincount(
        features.ravel(), np.tile(residuals, len(features)), len(weights)
    )
    expected_counts = np.vstack(
        [pair_probs @ ~start_mask, pair_probs[..., start_mask].sum(axis=(0, 2))]
    )
    prev_tags = np.where(start_mask, _START_STATE, np.roll(tags, 1))
    return grad_weights, expected_counts - np.bincount(
        2 * prev_tags + tags, minlength=6
    ).reshape(3, 2)


def fit(
    batches: Sequence[LabelledSequences],
    n_features: int,
    steps: int = 200,
    learning_rate: float = 1.0,
    l2_penalty: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions by maximising the L2-regularised likelihood with AdaGrad over ``batches``."""
    n_inside = sum(batch.tags.sum() for batch in batches)
    n_tokens = sum(len(batch.tags) for batch in batches)
    weights = np.zeros(n_features)
    transitions = np.zeros((3, 2))
    transitions[:, 1] = np.log((n_inside + 0.01) / (n_tokens - n_inside + 1))
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    for step in range(steps if batches else 0):
        grad_weights, grad_transitions = gradients(
            batches[step % len(batches)], weights, transitions
        )
        grad_weights += l2_penalty / len(batches) * weights
        for param, grad, accumulator in zip(
            (weights, transitions), (grad_weights, grad_transitions), accumulators
        ):
            accumulator += grad * grad
            param -= learning_rate * grad / np.sqrt(accumulator)
    return weights, transitions
