"""A small bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Windows are arrays of byte values with shape (positions, windows); short windows are right-padded
with ``PAD``. The first axis of each parameter is the direction. For input and recurrent weights,
the second is the gate, in the order update, reset, candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256


class Network(NamedTuple):
    inputs: np.ndarray  # (2, 3, 257, hidden): byte embeddings for each gate
    recurrent: np.ndarray  # (2, 3, hidden, hidden)
    outputs: np.ndarray  # (2, classes, hidden)


class _StepState(NamedTuple):
    position: int
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    input_weights = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden_size))
    input_weights[:, 0] += np.linspace(0, 3, hidden_size)
    # A saturated update gate passes the state through padding unchanged and gets no gradient.
    input_weights[:, 0, PAD] = 1e4
    recurrent_weights = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    output_weights = rng.normal(
        0, 1 / np.sqrt(hidden_size), (2, num_classes, hidden_size)
    )
    return Network(
        *(
            param.astype(np.float32)
            for param in (input_weights, recurrent_weights, output_weights)
        )
    )


def _forward_pass(
    network: Network, direction: int, windows: np.ndarray
) -> Iterator[_StepState]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros((windows.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for position in range(len(windows))[:: -1 if direction else 1]:
        input_proj = input_weights.take(windows[position], axis=1)
        hidden_proj = state @ recurrent_weights
        gates, candidate = input_proj[:2], input_proj[2]
        # Compute the sigmoid in place via tanh, since this loop runs for every byte.
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[0]
        next_state += candidate
        yield _StepState(
            position, state, gates[0], gates[1], hidden_proj[2], candidate, next_state
        )
        state = next_state


def _compute_probabilities(
    network: Network, shape: tuple, steps_by_direction: Iterable[Iterable[_StepState]]
) -> np.ndarray:
    logits = np.zeros(
        (shape[0], network.outputs.shape[1], shape[1]), network.outputs.dtype
    )
    for output_weights, steps in zip(network.outputs, steps_by_direction):
        for step in steps:
            logits[step.position] += output_weights @ step.after.T
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities of shape (positions, classes, windows), zeroed at padding."""
    steps_by_direction = (
        _forward_pass(network, direction, windows) for direction in (0, 1)
    )
    return (
        _compute_probabilities(network, windows.shape, steps_by_direction)
        * (windows != PAD)[:, None]
    )


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    steps_by_direction = [
        list(_forward_pass(network, direction, windows)) for direction in (0, 1)
    ]
    d_logits = _compute_probabilities(network, windows.shape, steps_by_direction)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= (windows != PAD)[:, None] / np.count_nonzero(windows != PAD)

    grads = Network(*map(np.zeros_like, network))
    one_hot = np.eye(PAD + 1, dtype=d_logits.dtype)[windows.ravel()].T
    for direction, steps in enumerate(steps_by_direction):
        recurrent_transposed = network.recurrent[direction].swapaxes(1, 2).copy()
        d_state = np.zeros_like(steps[0].after)
        d_input_proj = np.empty((3, len(windows), *d_state.shape), d_state.dtype)
        for (
            position,
            prev_state,
            update,
            reset,
            hidden_proj,
            candidate,
            next_state,
        ) in reversed(steps):
            grads.outputs[direction] += d_logits[position] @ next_state
            d_state += d_logits[position].T @ network.outputs[direction]
            d_candidate_output = d_state * (1 - update)
            d_candidate = d_candidate_output * (1 - candidate * candidate)
            d_update = d_candidate_output * (prev_state - candidate) * update
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_hidden_proj = np.array([d_update, d_reset, d_candidate])
            d_input_proj[:, position] = d_hidden_proj
            d_hidden_proj[2] *= reset
            grads.recurrent[direction] += prev_state.T @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(
                axis=0
            )
        grads.inputs[direction] = one_hot @ d_input_proj.reshape(3, windows.size, -1)
    return grads


def fit(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Train in place on batches of (windows, labels), using Adam with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch in zip(range(1, num_steps + 1), batches):
        step_size = (
            rate
            * (1 - 0.9 * step / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            network, compute_gradients(network, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
