"""A bidirectional gated recurrent unit (GRU) network that predicts a class distribution for each byte of a window.

Windows are columns of a (time, batch) array of byte values, padded with ``PAD``. The weights of both directions
are stacked, so a single loop over the time steps processes each window forwards and backwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_VOCAB_SIZE = PAD + 1
_UPDATE, _RESET, _CANDIDATE = range(3)


class GruWeights(NamedTuple):
    """Network weights. The inline comments list the axes of each array."""

    embedding: np.ndarray  # gate, direction and input id, hidden
    recurrent: np.ndarray  # gate, direction, hidden, hidden
    readout: np.ndarray  # direction, class, hidden
    bias: np.ndarray  # class, 1


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_weights(
    n_classes: int, hidden_size: int, rng: np.random.Generator
) -> GruWeights:
    """Initialise random weights. The update gate is saturated at 0 for padding, so it never changes the hidden state."""
    embedding = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
    embedding[_UPDATE] -= 1
    embedding[_UPDATE, [PAD, _VOCAB_SIZE + PAD]] = -1e4
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    readout = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_classes, hidden_size))
    return GruWeights(
        *(
            param.astype(np.float32)
            for param in (embedding, recurrent, readout, np.zeros((n_classes, 1)))
        )
    )


def _to_bidirectional_input(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _forward_steps(weights: GruWeights, input_ids: np.ndarray) -> Iterator[_Step]:
    state = np.zeros(
        (*input_ids.shape[1:], weights.embedding.shape[-1]), weights.embedding.dtype
    )
    for step_ids in input_ids:
        gates = weights.embedding.take(step_ids, axis=1)
        hidden_proj = state @ weights.recurrent
        # Compute the sigmoid via tanh, which is faster.
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate = gates[_CANDIDATE]
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[_UPDATE]
        state += prev_state
        yield _Step(prev_state, gates, hidden_proj[_CANDIDATE], state)


def _softmax_output(
    weights: GruWeights, steps: Iterator[_Step] | list[_Step]
) -> np.ndarray:
    direction_logits = np.stack(
        [weights.readout @ step.state.swapaxes(1, 2) for step in steps]
    )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_proba(weights: GruWeights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (time, class, batch). Padded positions are all zero."""
    return (
        _softmax_output(
            weights, _forward_steps(weights, _to_bidirectional_input(windows))
        )
        * (windows != PAD)[:, None]
    )


def gradients(
    weights: GruWeights, windows: np.ndarray, labels: np.ndarray
) -> GruWeights:
    """Backpropagate through time the mean cross-entropy between each position and its window's label."""
    input_ids = _to_bidirectional_input(windows)
    valid_mask = windows != PAD
    steps = list(_forward_steps(weights, input_ids))
    grad_logits = _softmax_output(weights, steps)
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    grad_logits *= valid_mask[:, None] / valid_mask.sum()
    grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)

    grads = GruWeights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    grads.readout[:] = (
        grad_direction_logits @ np.stack([step.state for step in steps])
    ).sum(axis=0)
    grad_outputs = grad_direction_logits.swapaxes(2, 3) @ weights.readout
    grad_inputs = np.empty((3, *grad_outputs.shape), grad_outputs.dtype)
    recurrent_transposed = weights.recurrent.swapaxes(2, 3).copy()
    grad_state = 0
    for t in reversed(range(len(steps))):
        prev_state, (update, reset, candidate), hidden_proj, _ = steps[t]
        grad_state = grad_state + grad_outputs[t]
        grad_gates = grad_inputs[:, t]
        grad_gates[_CANDIDATE] = grad_state * update * (1 - candidate * candidate)
        grad_gates[_RESET] = (
            grad_gates[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
        )
        grad_gates[_UPDATE] = (
            grad_state * (candidate - prev_state) * 2 * update * (1 - update)
        )
        grad_hidden_proj = grad_gates.copy()
        grad_hidden_proj[_CANDIDATE] *= reset
        grads.recurrent[:] += prev_state.swapaxes(1, 2) @ grad_hidden_proj
        grad_state = grad_state * (1 - update) + (
            grad_hidden_proj @ recurrent_transposed
        ).sum(axis=0)

    hidden_size = weights.embedding.shape[-1]
    flat_indices = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    for grad_gate, grad_embedding in zip(grad_inputs, grads.embedding):
        grad_embedding[:] = np.bincount(
            flat_indices, grad_gate.ravel(), grad_embedding.size
        ).reshape(grad_embedding.shape)
    return grads


def fit(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> GruWeights:
    """Train with Adam using class-balanced batch sampling. Training is deterministic for a given input."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    weights = init_weights(len(class_counts), hidden_size, rng)
    first_moments, second_moments = (
        GruWeights(*map(np.zeros_like, weights)) for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.choice(len(labels), batch_size, p=sample_probs)
        grads = gradients(weights, windows[:, batch_indices], labels[batch_indices])
        clip_factor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        )
        step_size = (
            learning_rate
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_factor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_factor) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return weights
