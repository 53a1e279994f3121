"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Two gated recurrent units (Cho et al., 2014) process a window in opposite directions. Attention
(Yang et al., 2016) pools their concatenated hidden states to produce one logit per window.

Arrays are laid out as (position, feature, window), so that each step works on contiguous memory.
"""

from typing import NamedTuple

import numpy as np

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

Parameters = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations cached for the backward pass. The axis after time is the direction."""

    inputs: np.ndarray
    present: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    joint: np.ndarray
    attention: np.ndarray


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Randomly initialise the parameters. Gates are stacked as update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "context": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    parameters = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    parameters["recurrent"] *= 0.25
    # Reuse the output weights so that attention initially favours high-scoring positions.
    parameters |= {
        "context": parameters["output"],
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "offset": [0.0],
    }
    return {name: np.array(values, np.float32) for name, values in parameters.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the activation cache. ``mask`` marks non-padding positions."""
    seq_len = len(inputs)
    hidden_size = parameters["recurrent"].shape[2]
    inputs, step_mask = _stack_bidirectional(inputs), _stack_bidirectional(
        mask[:, None].astype(inputs.dtype)
    )
    states = np.zeros((seq_len + 1, 2, hidden_size, mask.shape[1]), inputs.dtype)
    gates = []
    for step in range(seq_len):
        input_proj = parameters["input"] @ inputs[step]
        input_proj += parameters["bias"]
        hidden_proj = parameters["recurrent"] @ states[step]
        gate_values = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        states[step + 1] = states[step] + step_mask[step] * update * (
            candidate - states[step]
        )
        if learning:
            gates.append((update, reset, candidate_proj, candidate))
    concat_states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask, parameters["context"] @ concat_states, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (parameters["output"] @ concat_states)).sum(
        axis=0
    ) + parameters["offset"]
    return logits, ForwardCache(
        inputs, step_mask, states, gates, concat_states, attention
    )


def backward(
    parameters: Parameters, cache: ForwardCache, grad_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate ``grad_logits`` and return the parameter and input gradients."""
    inputs, step_mask, states, gates, concat_states, attention = cache
    hidden_size = states.shape[2]
    values = parameters["output"] @ concat_states
    grad_values = attention * grad_logits
    grad_attention_scores = grad_values * (values - (attention * values).sum(axis=0))
    grad_concat_states = (
        grad_values[:, None] * parameters["output"][:, None]
        + grad_attention_scores[:, None] * parameters["context"][:, None]
    )
    grad_states = np.stack(
        [grad_concat_states[:, :hidden_size], grad_concat_states[::-1, hidden_size:]],
        axis=1,
    )

    grad_input_proj, grad_hidden_proj = np.zeros(
        (2, len(gates), 2, 3 * hidden_size, len(grad_logits)), concat_states.dtype
    )
    grad_state = 0.0
    recurrent_transposed = parameters["recurrent"].mT
    for step, (update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(gates))
    ):
        grad_state = grad_state + grad_states[step]
        gated_grad = grad_state * step_mask[step] * update
        grad_candidate = gated_grad * (1 - candidate**2)
        grad_candidate_proj = grad_candidate * reset
        grad_update = gated_grad * (candidate - states[step]) * (1 - update)
        grad_reset = grad_candidate_proj * candidate_proj * (1 - reset)
        np.concatenate(
            [grad_update, grad_reset, grad_candidate], axis=1, out=grad_input_proj[step]
        )
        np.concatenate(
            [grad_update, grad_reset, grad_candidate_proj],
            axis=1,
            out=grad_hidden_proj[step],
        )
        grad_state = (
            grad_state - gated_grad + recurrent_transposed @ grad_hidden_proj[step]
        )

    gradients = {
        "input": (grad_input_proj @ inputs.mT).sum(axis=0),
        "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
        "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
        "context": np.einsum("tfw,tw->f", concat_states, grad_attention_scores),
        "output": np.einsum("tfw,tw->f", concat_states, grad_values),
        "offset": grad_logits.sum(keepdims=True),
    }
    grad_inputs = parameters["input"].mT @ grad_input_proj
    return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *array.shape)) for name, array in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Update the parameters in place."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
