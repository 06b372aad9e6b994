"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) for byte-level sequence labelling.

Sequences are batched in a time-major matrix of shape (step, sequence). Both directions are computed together, so hidden
states have shape (direction, sequence, unit). Reset gate, update gate and candidate weights are stacked along axis 0.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from askframe.llm.arrays import slice_by_size

# Padding symbol. Its update gate is saturated, so it leaves the hidden state unchanged and contributes no gradient.
PAD = 256
_VOCAB_SIZE = 257
_RESET, _UPDATE, _CANDIDATE = range(3)
_SATURATED = 1e4

WINDOW_BYTES = 2048
_BATCH_BYTES = 1 << 20
_STEPS_PER_CHUNK = 16

# State differences this small change a text's mean probability by roughly float32 rounding error.
_STATE_TOLERANCE = 1e-4


class Network(NamedTuple):
    """GRU weights: ``inputs`` per gate, direction and symbol; ``recurrent`` and ``output`` per direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Network:
    inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
    inputs[_UPDATE] += np.linspace(-1, 3, hidden_size)
    inputs[_UPDATE, PAD::_VOCAB_SIZE] = _SATURATED
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    output = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_labels, hidden_size))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, output, np.zeros((num_labels, 1)))
        )
    )


def pad_sequences(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Gather byte ranges from ``data`` into a padded (step, sequence) matrix."""
    steps = np.arange(lengths.max())[:, None]
    return np.where(
        steps < lengths, data.take(starts + steps, mode="clip"), np.int16(PAD)
    )


def predict_position_probs(network: Network, sequences: np.ndarray) -> np.ndarray:
    """Return per-position label probabilities with shape (label, step, sequence). Padded positions are 0."""
    symbols = _stack_bidirectional(sequences)
    states = _init_states(network, symbols)
    _forward_pass(network, symbols, states)
    return _softmax(network, _align_states(states[1:])).reshape(
        -1, *sequences.shape
    ) * (sequences != PAD)


def sum_label_probs(
    network: Network,
    data: np.ndarray,
    offsets: np.ndarray,
    window_bytes: int = WINDOW_BYTES,
) -> np.ndarray:
    """Sum per-position probabilities for each text and label, as if each text were processed in a single pass.

    Texts are concatenated with a separator that resets the hidden state, then split into windows that run as a batch.
    Each window is recomputed from its neighbours' final states until the states converge.
    """
    input_weights = network.inputs.copy()
    (
        input_weights[:_CANDIDATE, PAD::_VOCAB_SIZE],
        input_weights[_CANDIDATE, PAD::_VOCAB_SIZE],
    ) = (-_SATURATED, 0)
    totals = np.zeros((len(offsets) - 1, len(network.bias)))
    for batch in slice_by_size(np.diff(offsets) + 1, _BATCH_BYTES):
        bounds = offsets[batch.start : batch.stop + 1]
        packed = np.insert(
            data[bounds[0] : bounds[-1]].astype(np.int16), bounds[1:] - bounds[0], PAD
        )
        num_steps = min(window_bytes, len(packed))
        sequences = (
            np.pad(packed, (0, -len(packed) % num_steps), constant_values=PAD)
            .reshape(-1, num_steps)
            .T
        )
        probs = _predict_contiguous_probs(
            network._replace(inputs=input_weights), sequences
        )
        starts = bounds[:-1] - bounds[0] + np.arange(len(bounds) - 1)
        totals[batch] = np.transpose(
            [
                np.add.reduceat(label_probs.T.ravel(), starts, dtype=float)
                for label_probs in probs
            ]
        )
    return totals


def compute_gradients(
    network: Network, sequences: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute mean cross-entropy gradients by backpropagation through time. Labels are per position or per sequence."""
    symbols = _stack_bidirectional(sequences)
    states, cache = _init_states(network, symbols), []
    for step, step_symbols in enumerate(symbols):
        states[step + 1], *activations = _forward_step(
            network, states[step], step_symbols
        )
        cache.append(activations)

    aligned = _align_states(states[1:])
    valid_mask = (sequences != PAD).ravel()
    d_logits = _softmax(network, aligned)
    d_logits[
        np.broadcast_to(labels, sequences.shape).ravel(), np.arange(sequences.size)
    ] -= 1
    d_logits *= valid_mask / valid_mask.sum()
    d_forward, d_backward = (d_logits.T @ network.output).reshape(
        2, *sequences.shape, -1
    )
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

    d_inputs = np.empty((len(symbols), 3, *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_next = 0
    for step in reversed(range(len(symbols))):
        reset, update, candidate, hidden_proj = cache[step]
        d_state = d_states[step] + d_next
        d_input = d_inputs[step]
        d_input[_CANDIDATE] = d_state * (1 - update) * (1 - candidate * candidate)
        d_input[_UPDATE] = d_state * (states[step] - candidate) * update * (1 - update)
        d_input[_RESET] = d_input[_CANDIDATE] * hidden_proj * reset * (1 - reset)
        d_hidden_proj = d_input.copy()
        d_hidden_proj[_CANDIDATE] *= reset
        d_recurrent += states[step].mT @ d_hidden_proj
        d_next = d_state * update + (d_hidden_proj @ network.recurrent.mT).sum(axis=0)
    return Network(
        _sum_by_symbol(d_inputs, symbols),
        d_recurrent,
        d_logits @ aligned,
        d_logits.sum(1, keepdims=True),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Fit a network in place with Adam: one step per batch of sequences and labels, at that step's learning rate."""
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        gradients = compute_gradients(network, *batch)
        clip_scale = 1 / max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        for weights, gradient, exp_avg, exp_avg_sq in zip(
            network, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (clip_scale * gradient - exp_avg)
            exp_avg_sq += 0.01 * (np.square(clip_scale * gradient) - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )


def _predict_contiguous_probs(network: Network, sequences: np.ndarray) -> np.ndarray:
    """Like ``predict_position_probs``, but treat each sequence as a continuation of the previous one."""
    symbols = _stack_bidirectional(sequences)
    states = _init_states(network, symbols)
    chunks = [
        slice(start, start + _STEPS_PER_CHUNK)
        for start in range(0, len(symbols), _STEPS_PER_CHUNK)
    ]
    _forward_pass(network, symbols, states)
    while len(stale := _propagate_boundary_states(states)):
        # Recompute a sequence only until its states converge to their previous values.
        for chunk in itertools.takewhile(lambda _: len(stale), chunks):
            cached = states[chunk.start : chunk.stop + 1]
            recomputed = cached.take(stale, axis=2)
            _forward_pass(network, symbols[chunk].take(stale, axis=2), recomputed)
            has_changed = _states_differ(recomputed[-1], cached[-1][:, stale])
            cached[:, :, stale], stale = recomputed, stale[has_changed]

    forward = states[1:, 0]
    backward = states[:0:-1, 1]
    probs = np.empty((len(network.bias), *sequences.shape), states.dtype)
    for chunk in chunks:
        aligned = np.stack([forward[chunk], backward[chunk]]).reshape(
            2, -1, states.shape[-1]
        )
        probs[:, chunk] = _softmax(network, aligned).reshape(
            -1, *sequences[chunk].shape
        ) * (sequences[chunk] != PAD)
    return probs


def _propagate_boundary_states(states: np.ndarray) -> np.ndarray:
    """Set each sequence's initial states to its neighbours' final states and return the indices that changed."""
    boundary_states = states[0].copy()
    boundary_states[0, 1:], boundary_states[1, :-1] = (
        states[-1, 0, :-1],
        states[-1, 1, 1:],
    )
    stale = np.flatnonzero(_states_differ(boundary_states, states[0]))
    states[0][:, stale] = boundary_states[:, stale]
    return stale


def _states_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (np.abs(left - right) > _STATE_TOLERANCE).any(axis=(0, 2))


def _forward_pass(network: Network, symbols: np.ndarray, states: np.ndarray) -> None:
    """Fill ``states[1:]`` in place with the hidden state after each step, starting from ``states[0]``."""
    for step, step_symbols in enumerate(symbols):
        states[step + 1], *_ = _forward_step(network, states[step], step_symbols)


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        np.stack([sequences, sequences[::-1] + _VOCAB_SIZE], axis=1)
    )


def _init_states(network: Network, symbols: np.ndarray) -> np.ndarray:
    return np.zeros(
        (len(symbols) + 1, *symbols.shape[1:], network.inputs.shape[-1]),
        network.inputs.dtype,
    )


def _forward_step(
    network: Network, state: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state, followed by the activations needed for backpropagation."""
    input_proj = network.inputs.take(symbols, axis=1)
    hidden_proj = state @ network.recurrent
    gates = input_proj[:_CANDIDATE]
    candidate = input_proj[_CANDIDATE]
    gates += hidden_proj[:_CANDIDATE]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    reset, update = gates
    candidate += reset * hidden_proj[_CANDIDATE]
    np.tanh(candidate, out=candidate)
    return (
        candidate + update * (state - candidate),
        reset,
        update,
        candidate,
        hidden_proj[_CANDIDATE],
    )


def _align_states(states: np.ndarray) -> np.ndarray:
    """Reshape states to (direction, position, unit), reversing the backward states into text order."""
    return np.stack([states[:, 0], states[::-1, 1]]).reshape(2, -1, states.shape[-1])


def _softmax(network: Network, aligned_states: np.ndarray) -> np.ndarray:
    logits = (network.output @ aligned_states.mT).sum(axis=0) + network.bias
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _sum_by_symbol(d_inputs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    by_gate_and_unit = d_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, symbols.size)
    flat_symbols = symbols.ravel().astype(np.intp)
    sums = np.array(
        [
            np.bincount(flat_symbols, gradients, 2 * _VOCAB_SIZE)
            for gradients in by_gate_and_unit
        ]
    )
    return sums.reshape(3, -1, 2 * _VOCAB_SIZE).mT
