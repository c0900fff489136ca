"""A bidirectional GRU with attention pooling that outputs one logit per sequence.

Inputs have shape (seq_len, batch_size, input_size). Internally, both directions are stacked and the batch axis is
last, so each time step takes two matrix multiplications and a few passes over contiguous memory.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights for ``hidden_size`` units per direction. Gate rows are ordered reset, update, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


def predict(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the logits. ``mask`` (seq_len, batch_size) is false for padding; every sequence needs a non-padding step."""
    return _attention_pool(
        weights, _compute_hidden_states(weights, inputs, mask, None), mask
    )[0]


def forward_with_vjp(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a backward function that maps logit gradients to weight and input gradients."""
    tape: list[tuple] = []
    states = _compute_hidden_states(weights, inputs, mask, tape)
    logits, attention, step_logits = _attention_pool(weights, states, mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - (logits - weights["offset"]))
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        gradients, d_inputs = _backprop_through_time(weights, tape, d_states)
        gradients["attention"] = np.einsum("ths,ts->h", states, d_scores)
        gradients["output"] = np.einsum("ths,ts->h", states, d_step_logits)
        gradients["offset"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs

    return logits, backward


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: list | None
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (seq_len, 2 * hidden_size, batch_size)."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    step_masks = np.stack([mask, mask[::-1]], 1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    for step in range(seq_len):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs.swapaxes(1, 2)
        input_proj += weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * step_masks[step]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        if tape is not None:
            tape.append((step_inputs, state, reset, update, candidate_proj, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled logits, the attention weights and the per-step logits before the output bias."""
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(0))
    attention /= attention.sum(0)
    step_logits = weights["output"] @ states
    return (attention * step_logits).sum(0) + weights["offset"], attention, step_logits


def _backprop_through_time(
    weights: Weights, tape: list[tuple], d_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the GRU weight and input gradients by backpropagation through time."""
    seq_len, _, batch_size = d_states.shape
    hidden_size = weights["recurrent"].shape[2]
    input_size = weights["input"].shape[2]
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    }
    d_inputs = np.zeros((seq_len, batch_size, input_size), d_states.dtype)
    d_state = np.zeros((2, hidden_size, batch_size), d_states.dtype)
    for step in reversed(range(seq_len)):
        step_inputs, prev_state, reset, update, candidate_proj, candidate = tape[step]
        d_state[0] += d_states[step, :hidden_size]
        d_state[1] += d_states[-1 - step, hidden_size:]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], 1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], 1)
        gradients["input"] += d_input_proj @ step_inputs
        gradients["recurrent"] += d_hidden_proj @ prev_state.swapaxes(1, 2)
        gradients["bias"] += d_input_proj.sum(2, keepdims=True)
        d_step_inputs = d_input_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_step_inputs[0]
        d_inputs[-1 - step] += d_step_inputs[1]
        d_state = (
            d_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
        )
    return gradients, d_inputs


class Adam:
    """Adam optimiser that updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected Adam update."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
