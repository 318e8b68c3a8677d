"""A bidirectional GRU that classifies every byte in a window.

Both directions are computed in the same array operations. Hidden states have shape (direction,
window, unit), and gates add a leading axis for update, reset and candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelwright.llm.arrays import RaggedArray, lengths_to_offsets, ranges

PAD = 256
SYMBOLS = 257
# Adam hyperparameters: beta1, beta2 and epsilon.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


class GruWeights(NamedTuple):
    """Model weights. Also used to hold their gradients."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_weights(
    hidden_size: int, n_classes: int, rng: np.random.Generator
) -> GruWeights:
    """Initialize random weights. Padding saturates the update gate, leaving the state unchanged."""
    input_weights = rng.normal(0, 0.3, (3, 2, SYMBOLS, hidden_size))
    input_weights[0] += 1
    input_weights[0, :, PAD] = 50
    weights = (
        input_weights.reshape(3, 2 * SYMBOLS, hidden_size),
        rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
        rng.normal(0, hidden_size**-0.5, (2, n_classes, hidden_size)),
        np.zeros((n_classes, 1)),
    )
    return GruWeights(*(array.astype(np.float32) for array in weights))


def split_into_windows(texts: RaggedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into right-padded ``width``-byte windows; return them with their text indices."""
    window_counts = -(-texts.lengths // width)
    windows = np.full(window_counts.sum() * width, PAD, np.int16)
    windows[ranges(lengths_to_offsets(window_counts)[:-1] * width, texts.lengths)] = (
        texts.values
    )
    return windows.reshape(-1, width), np.repeat(np.arange(len(texts)), window_counts)


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``GruWeights.inputs``, with shape (step, direction, window)."""
    return np.stack([windows.T, windows.T[::-1] + SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _forward_steps(
    model: GruWeights, input_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the gates, the candidate's recurrent term and the new hidden state at each step."""
    state = np.zeros((*input_ids.shape[1:], model.inputs.shape[-1]), model.inputs.dtype)
    for step_ids in input_ids:
        gates = model.inputs.take(step_ids, axis=1)
        recurrent = state @ model.recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        # Compute the sigmoid in place using tanh, which is faster.
        sigmoid_gates += recurrent[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += gates[1] * recurrent[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[0]
        state += candidate
        yield gates, recurrent[2], state


def _class_probabilities(model: GruWeights, states: Iterator[np.ndarray]) -> np.ndarray:
    direction_logits = np.stack(
        [model.outputs @ state.swapaxes(1, 2) for state in states]
    )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + model.bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(axis=1, keepdims=True)


def predict_position_probabilities(
    model: GruWeights, windows: np.ndarray
) -> np.ndarray:
    """Return probabilities with shape (position, class, window). Padded positions are 0."""
    states = (state for _, _, state in _forward_steps(model, _input_indices(windows)))
    return (
        _class_probabilities(model, states)
        * np.ascontiguousarray(windows.T != PAD)[:, None]
    )


def compute_gradients(
    model: GruWeights, windows: np.ndarray, labels: np.ndarray
) -> GruWeights:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    input_ids = _input_indices(windows)
    valid_mask = windows.T != PAD
    gates, recurrent, states = map(
        np.stack, zip(*_forward_steps(model, input_ids), strict=True)
    )
    d_logits = _class_probabilities(model, states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask[:, None] / valid_mask.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_outputs = d_direction_logits.swapaxes(2, 3) @ model.outputs

    # Partial derivatives of the new hidden state h w.r.t. each gate's input and recurrent terms.
    update, reset, candidate = gates.swapaxes(0, 1)
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    dh_dupdate = (prev_states - candidate) * update * (1 - update)
    dh_dcandidate = (1 - update) * (1 - candidate**2)
    dh_dreset = dh_dcandidate * recurrent * reset * (1 - reset)
    dh_drecurrent = np.stack([dh_dupdate, dh_dreset, dh_dcandidate * reset], axis=1)

    d_states = np.empty_like(states)
    d_next = np.zeros_like(states[0])
    recurrent_weights_t = np.ascontiguousarray(model.recurrent.swapaxes(2, 3))
    for step in reversed(range(len(input_ids))):
        d_states[step] = d_state = d_next + d_outputs[step]
        d_next = d_state * update[step] + (
            (dh_drecurrent[step] * d_state) @ recurrent_weights_t
        ).sum(axis=0)

    hidden_size = states.shape[-1]
    flat_indices = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    d_inputs = [
        np.bincount(flat_indices, (dh_dgate * d_states).ravel(), model.inputs[0].size)
        for dh_dgate in (dh_dupdate, dh_dreset, dh_dcandidate)
    ]
    return GruWeights(
        np.reshape(d_inputs, model.inputs.shape),
        (prev_states.swapaxes(2, 3)[:, None] @ (dh_drecurrent * d_states[:, None])).sum(
            axis=0
        ),
        (d_direction_logits @ states).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    model: GruWeights,
    windows: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    n_steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.04,
) -> None:
    """Train ``model`` in place with Adam, using class-balanced mini-batch sampling."""
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (n_steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step, batch in enumerate(batches, start=1):
        grads = compute_gradients(model, windows[batch], labels[batch])
        clip_scale = 1 / max(1, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = learning_rate * (1 - (step - 1) / n_steps)
        step_size *= (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
        for weights, grad, (first_moment, second_moment) in zip(
            model, grads, moments, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (clip_scale * grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (
                np.square(clip_scale * grad) - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
