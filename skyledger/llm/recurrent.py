"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window), so that every operation of a step runs over contiguous
memory. The second direction processes each window in reverse.
"""

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(
    inputs: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise the parameters. Weights are stacked in the order update gate, reset gate, candidate state."""

    def init_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_size, inputs),
        "recurrent": init_weights(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        # Row 0 projects a hidden state to its attention score, and row 1 to its per-step logit.
        "readout": np.tile(init_weights(1, 2 * hidden_size), (2, 1)),
        "bias": np.zeros(1, np.float32),
    }


class GruPass:
    """A forward pass over ``inputs`` (step, feature, window). ``mask`` (step, window) is false at padded positions."""

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ):
        self._parameters, self._gates = parameters, []
        n_steps, _, n_windows = inputs.shape
        hidden_size = parameters["recurrent"].shape[2]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._present = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )

        self._states = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
        for step in range(n_steps):
            state = self._states[step]
            input_proj = parameters["input"] @ self._inputs[step]
            hidden_proj = parameters["recurrent"] @ state
            input_proj += parameters["gate_bias"]
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            recurrent_term = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * recurrent_term
            )
            self._states[step + 1] = state + self._present[step] * update * (
                candidate - state
            )
            if learning:
                self._gates.append((update, reset, recurrent_term, candidate))

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attention_scores, self._evidence = (
            parameters["readout"] @ self._outputs
        ).transpose(1, 0, 2)
        attention_scores = np.where(
            mask, attention_scores, np.finfo(inputs.dtype).min / 2
        )
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._evidence).sum(axis=0)
        self.logits = self._pooled + parameters["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Compute the parameter and input gradients by backpropagation through time."""
        parameters = self._parameters
        hidden_size = self._states.shape[2]
        d_step_logits = d_logits * self._attention
        d_readout = np.stack(
            [d_step_logits * (self._evidence - self._pooled), d_step_logits], axis=1
        )
        d_outputs = parameters["readout"].T @ d_readout
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_state, d_input_proj, d_hidden_proj = 0, [], []
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            d_state = d_state + d_states[step]
            d_change = d_state * self._present[step] * update
            d_update = d_change * (candidate - self._states[step]) * (1 - update)
            d_candidate = d_change * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_state = (
                d_state - d_change + parameters["recurrent"].mT @ d_hidden_proj[-1]
            )

        d_input_proj = np.array(d_input_proj[::-1])
        d_hidden_proj = np.array(d_hidden_proj[::-1])
        d_inputs = parameters["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "readout": (d_readout @ self._outputs.mT).sum(axis=0),
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the standard decay rates. Updates the parameters in place."""

    def __init__(self, parameters: Parameters):
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
