"""A small byte-level bidirectional GRU, trained with backpropagation through time.

The batch is the last array axis, so each time step takes only a few wide vectorised operations. Both directions are
stacked and computed together; the second reads the window in reverse.
"""

from collections.abc import Iterable

import numpy as np

PADDING_ID = 256

ADAM_BETAS = (0.9, 0.99)
MAX_GRADIENT_NORM = 1.0


class ByteGru:
    """A sequence tagger that predicts class probabilities for each position in a window of bytes."""

    def __init__(
        self,
        n_classes: int,
        hidden_size: int,
        embedding: int,
        seed: int,
        dtype: type = np.float32,
    ):
        rng = np.random.default_rng(seed)
        self.hidden = hidden_size
        weight_specs = {
            "embedding": ((PADDING_ID + 1, embedding), 1.0),
            # In each direction, rows are ordered as reset gate, update gate, candidate state.
            "input": ((2, 3 * hidden_size, embedding), embedding**-0.5),
            "recurrent": ((2, 3 * hidden_size, hidden_size), 0.5 * hidden_size**-0.5),
            "bias": ((2, 3 * hidden_size, 1), 0.0),
            "output": ((2, n_classes, hidden_size), 0.5 * hidden_size**-0.5),
            "output_bias": ((n_classes, 1), 0.0),
        }
        self.weights = {
            name: rng.normal(0, std, shape).astype(dtype)
            for name, (shape, std) in weight_specs.items()
        }
        self.weights["bias"][
            :, hidden_size : 2 * hidden_size
        ] = 1  # Bias the update gate towards retaining state.

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape ``[position, class, window]`` for bytes of shape ``[position, window]``."""
        return self._forward(windows, None)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean cross-entropy loss over non-padding positions, and its gradient for each weight."""
        weights = self.weights
        size = self.hidden
        tape = []
        d_logits = self._forward(windows, tape)
        loss_weights = (windows != PADDING_ID) / np.count_nonzero(windows != PADDING_ID)
        label_idx = (slice(None), labels, np.arange(len(labels)))
        loss = float(-(np.log(d_logits[label_idx] + 1e-30) * loss_weights).sum())
        d_logits[label_idx] -= 1
        d_logits *= loss_weights[:, None]

        inputs, h_prev, gates, candidates, h_proj, h_next = (
            np.stack(column) for column in zip(*tape)
        )
        reset = gates[:, :, :size]
        update = gates[:, :, size:]
        d_stacked_logits = _stack_bidirectional(d_logits)
        d_output = _transpose(weights["output"]) @ d_stacked_logits
        # Derivatives of the hidden state with respect to the gate and candidate pre-activations, for all steps at once.
        candidate_deriv = (1 - update) * (1 - candidates**2)
        gate_derivs = [
            candidate_deriv * h_proj * reset * (1 - reset),
            (h_prev - candidates) * update * (1 - update),
        ]
        recurrent_deriv = np.concatenate(
            [*gate_derivs, candidate_deriv * reset], axis=2
        )

        d_states = np.empty_like(recurrent_deriv)
        d_next = 0
        for step in reversed(range(len(windows))):
            d_state = d_output[step] + d_next
            d_states[step] = np.concatenate([d_state] * 3, axis=1)
            d_recurrent = _transpose(weights["recurrent"]) @ (
                d_states[step] * recurrent_deriv[step]
            )
            d_next = d_state * update[step] + d_recurrent

        d_input_proj = d_states * np.concatenate(
            [*gate_derivs, candidate_deriv], axis=2
        )
        d_embedding = np.zeros_like(weights["embedding"])
        np.add.at(
            d_embedding,
            _stack_bidirectional(windows),
            _transpose(d_input_proj) @ weights["input"],
        )
        return loss, {
            "embedding": d_embedding,
            "input": (d_input_proj @ inputs).sum(axis=0),
            "recurrent": (d_states * recurrent_deriv @ _transpose(h_prev)).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "output": (d_stacked_logits @ _transpose(h_next)).sum(axis=0),
            "output_bias": d_logits.sum(axis=(0, 2))[:, None],
        }

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take one Adam step per batch of ``(windows, labels)``, using the corresponding learning rate."""
        moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in self.weights.items()
        }
        beta1, beta2 = ADAM_BETAS
        for step, (lr, (windows, labels)) in enumerate(zip(learning_rates, batches), 1):
            _, gradients = self.gradients(windows, labels)
            norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            for name, gradient in gradients.items():
                gradient = gradient / max(1.0, norm / MAX_GRADIENT_NORM)
                mean, mean_sq = moments[name]
                mean += (1 - beta1) * (gradient - mean)
                mean_sq += (1 - beta2) * (gradient**2 - mean_sq)
                self.weights[name] -= (
                    lr
                    * mean
                    / (1 - beta1**step)
                    / (np.sqrt(mean_sq / (1 - beta2**step)) + 1e-8)
                )

    def _forward(self, windows: np.ndarray, tape: list | None) -> np.ndarray:
        weights, size = self.weights, self.hidden
        dtype, (seq_len, batch_size) = weights["input"].dtype, windows.shape
        state = np.zeros((2, size, batch_size), dtype)
        stacked_logits = np.empty(
            (seq_len, 2, len(weights["output_bias"]), batch_size), dtype
        )
        for step, byte_ids in enumerate(_stack_bidirectional(windows)):
            inputs = weights["embedding"].take(byte_ids, axis=0)
            input_proj = weights["input"] @ _transpose(inputs)
            input_proj += weights["bias"]
            h_proj = weights["recurrent"] @ state
            gates = _sigmoid(input_proj[:, : 2 * size] + h_proj[:, : 2 * size])
            candidate = gates[:, :size] * h_proj[:, 2 * size :]
            candidate += input_proj[:, 2 * size :]
            np.tanh(candidate, out=candidate)
            h_prev, state = state, state - candidate
            state *= gates[:, size:]
            state += candidate
            np.matmul(weights["output"], state, out=stacked_logits[step])
            if tape is not None:
                tape.append(
                    (inputs, h_prev, gates, candidate, h_proj[:, 2 * size :], state)
                )
        logits = stacked_logits[:, 0] + stacked_logits[::-1, 1]
        logits += weights["output_bias"]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
