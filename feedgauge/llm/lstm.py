"""A bidirectional LSTM in NumPy that outputs one logit per time step."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from feedgauge.llm.batches import lengths_to_offsets

Weights = dict[str, np.ndarray]
_DIRECTIONS = (0, 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    n_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. The gate order is input, forget, output, cell candidate."""
    shapes = {
        "input": (n_features, 2, 4 * hidden_size),
        "recurrent": (2, hidden_size, 4 * hidden_size),
        "readout": (2, hidden_size),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def project(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Project each step's features to the gate inputs of both directions. A constant feature serves as the bias."""
    return np.tensordot(features, weights["input"], 1)


def _time_steps(lengths: np.ndarray, reverse: int) -> Iterator[np.ndarray]:
    """Yield each time step's row indices into the concatenated sequences, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    for step in range(lengths.max(initial=0)):
        n_active = np.searchsorted(-lengths, -step)
        yield starts[:n_active] + (lengths[:n_active] - 1 - step if reverse else step)


def _unroll(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, direction: int
) -> Iterator[tuple]:
    """Yield the row indices, previous state, gates, tanh of the cell state and hidden state for each time step."""
    size = weights["readout"].shape[1]
    hidden = cell = np.zeros((len(lengths), size), inputs.dtype)
    for rows in _time_steps(lengths, direction):
        prev_state = hidden[: len(rows)], cell[: len(rows)]
        preact = (
            inputs[rows, direction] + prev_state[0] @ weights["recurrent"][direction]
        )
        gates = _sigmoid(preact[:, : 3 * size])
        candidate = np.tanh(preact[:, 3 * size :])
        input_gate = gates[:, :size]
        forget_gate = gates[:, size : 2 * size]
        output_gate = gates[:, 2 * size :]
        cell = forget_gate * prev_state[1] + input_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        yield rows, prev_state, (
            input_gate,
            forget_gate,
            output_gate,
            candidate,
        ), cell_tanh, hidden


def compute_logits(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute one logit per time step from the projected ``inputs`` of concatenated sequences."""
    logits = np.zeros(len(inputs), inputs.dtype)
    for direction in _DIRECTIONS:
        for rows, *_, hidden in _unroll(weights, inputs, lengths, direction):
            logits[rows] += hidden @ weights["readout"][direction]
    return logits


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    inputs = project(weights, features)
    tapes = [
        list(_unroll(weights, inputs, lengths, direction)) for direction in _DIRECTIONS
    ]
    logits = np.zeros(len(inputs), inputs.dtype)
    for tape, readout in zip(tapes, weights["readout"]):
        for rows, *_, hidden in tape:
            logits[rows] += hidden @ readout
    d_logits = (_sigmoid(logits) - targets) / len(targets)

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    d_inputs = np.zeros_like(inputs)
    for direction, tape in enumerate(tapes):
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(lengths), weights["readout"].shape[1]), inputs.dtype
        )
        for (
            rows,
            prev_state,
            (input_gate, forget_gate, output_gate, candidate),
            cell_tanh,
            hidden,
        ) in reversed(tape):
            grads["readout"][direction] += d_logits[rows] @ hidden
            d_hidden = (
                d_hidden_next[: len(rows)]
                + d_logits[rows, None] * weights["readout"][direction]
            )
            d_cell = d_cell_next[: len(rows)] + d_hidden * output_gate * (
                1 - cell_tanh**2
            )
            d_gates = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_state[1] * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            d_inputs[rows, direction] = d_preact = np.concatenate(d_gates, axis=1)
            grads["recurrent"][direction] += prev_state[0].T @ d_preact
            d_hidden_next[: len(rows)] = d_preact @ weights["recurrent"][direction].T
            d_cell_next[: len(rows)] = d_cell * forget_gate
    grads["input"] = np.tensordot(features.T, d_inputs, 1)
    return grads


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int,
    n_steps: int,
    seed: int,
) -> Weights:
    """Train on (feature matrix, binary targets) pairs using Adam with weight decay and learning rate decay."""
    rng, batch_size = np.random.default_rng(seed), 24
    weights = init_weights(examples[0][0].shape[1], hidden_size, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        features, targets = zip(
            *(examples[index] for index in rng.integers(len(examples), size=batch_size))
        )
        lengths = np.array([len(sequence) for sequence in targets])
        learning_rate = 0.02 * min(1.0, 2 * (1 - (step - 1) / n_steps))
        for name, grad in compute_gradients(
            weights, np.vstack(features), lengths, np.concatenate(targets)
        ).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            m_hat = exp_avg[name] / (1 - 0.9**step)
            v_hat = exp_avg_sq[name] / (1 - 0.99**step)
            weights[name] -= learning_rate * (
                m_hat / (np.sqrt(v_hat) + 1e-6) + 0.05 * weights[name]
            )
    return weights
