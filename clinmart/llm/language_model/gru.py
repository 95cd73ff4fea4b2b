"""A gated recurrent unit (GRU) with a class-factored softmax, run locally in each task.

Inputs and targets are vocabulary indices, called *slots*. P(slot) = P(class) * P(member | class),
so each token needs two small softmaxes instead of one over the full vocabulary. `END_SLOT` ends a
document and resets the hidden state. Sequences are processed in batches, one window at a time.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clinmart.llm.arrays import lengths_to_offsets

END_SLOT = 0


@dataclass(frozen=True)
class Shape:
    """Model dimensions: hidden size (also the embedding size), number of classes, and slots per class."""

    hidden: int = 16
    classes: int = 24
    members: int = 24

    @property
    def slots(self) -> int:
        return self.classes * self.members

    def unflatten(self, flat: np.ndarray | None = None) -> "Weights":
        """Return named views into a flat parameter vector, allocating a zeroed one if none is given."""
        hidden = self.hidden
        shapes = [
            (self.slots, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
            (3 * hidden, hidden),
            (hidden + 1, self.classes),
            (self.classes, hidden + 1, self.members),
        ]
        offsets = lengths_to_offsets([np.prod(shape) for shape in shapes])
        flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        return Weights(
            flat,
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(flat, offsets[1:-1]), shapes)
            ),
        )


class Weights(NamedTuple):
    """Model parameters. Gate rows are ordered reset, update, candidate; an output matrix's last row is its bias."""

    flat: np.ndarray
    embedding: np.ndarray
    input_gates: np.ndarray
    gate_bias: np.ndarray
    state_gates: np.ndarray
    class_output: np.ndarray
    member_output: np.ndarray


def init_weights(shape: Shape, slot_counts: np.ndarray, seed: int) -> Weights:
    """Initialize embedding and GRU weights randomly, and output biases from the unigram slot frequencies."""
    weights = shape.unflatten()
    rng = np.random.default_rng(seed)
    for matrix in (weights.embedding, weights.input_gates, weights.state_gates):
        matrix[:] = rng.normal(0, 0.5 / np.sqrt(shape.hidden), matrix.shape)
    # Bias the update gates so that initial memory timescales range from about 2 to 50 tokens.
    weights.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
        0, 4, shape.hidden
    )
    frequencies = (np.maximum(slot_counts, 1e-6) / max(slot_counts.sum(), 1)).reshape(
        shape.classes, shape.members
    )
    weights.class_output[-1] = np.log(frequencies.sum(axis=1))
    weights.member_output[:, -1] = np.log(
        frequencies / frequencies.sum(axis=1, keepdims=True)
    )
    return weights


def _sigmoid_inplace(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


class _Softmax:
    """Row-wise softmax over `logits`. Hidden states are bounded to [-1, 1], so the logits cannot overflow."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._picked = np.arange(len(logits)) * logits.shape[1] + targets
        target_logits = logits.take(self._picked)
        self._powers = np.exp(logits, out=logits)
        self._sums = self._powers @ np.ones(logits.shape[1], logits.dtype)
        self.log_probabilities = target_logits - np.log(self._sums)

    def gradient(self) -> np.ndarray:
        self._powers *= (1 / self._sums)[:, None]
        self._powers.reshape(-1)[self._picked] -= 1
        return self._powers


class Window:
    """Forward pass over a (steps, batch) window of slots, starting from a (hidden, batch) `state`."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self._weights, self._inputs = weights, inputs
        self.state = self._recur(state)
        self.log_probabilities = self._predict(targets.ravel()).reshape(targets.shape)

    def _recur(self, state: np.ndarray) -> np.ndarray:
        weights, hidden = self._weights, len(state)
        self._kept = (self._inputs != END_SLOT).astype(state.dtype)
        self._outputs = np.ones((*self._inputs.shape, hidden + 1), state.dtype)
        self._steps = []
        # There are fewer slots than tokens, so precompute the input projection once per slot.
        slot_proj = weights.embedding @ weights.input_gates.T + weights.gate_bias.T
        for inputs, state_mask, output in zip(self._inputs, self._kept, self._outputs):
            prev_state = state * state_mask
            input_proj = slot_proj.take(inputs, axis=0).T.copy()
            state_proj = weights.state_gates @ prev_state
            gates = input_proj[: 2 * hidden]
            candidate = input_proj[2 * hidden :]
            gates += state_proj[: 2 * hidden]
            _sigmoid_inplace(gates)
            candidate += gates[:hidden] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = candidate + gates[hidden:] * (prev_state - candidate)
            output[:, :hidden] = state.T
            self._steps.append((prev_state, state_proj[2 * hidden :], gates, candidate))
        return state

    def _predict(self, targets: np.ndarray) -> np.ndarray:
        weights = self._weights
        classes, members = np.divmod(targets, weights.member_output.shape[2])
        self._order = np.argsort(classes, kind="stable")
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        self._runs = [
            (i, slice(*span))
            for i, span in enumerate(zip(offsets, offsets[1:]))
            if span[0] < span[1]
        ]
        self._sorted = self._outputs.reshape(len(targets), -1).take(self._order, axis=0)
        logits = np.empty(
            (len(targets), weights.member_output.shape[2]), self._sorted.dtype
        )
        for class_id, rows in self._runs:
            np.matmul(
                self._sorted[rows], weights.member_output[class_id], out=logits[rows]
            )
        self._of_class = _Softmax(
            self._sorted @ weights.class_output, classes[self._order]
        )
        self._of_member = _Softmax(logits, members[self._order])
        log_probs = np.empty(len(targets))
        log_probs[self._order] = (
            self._of_class.log_probabilities + self._of_member.log_probabilities
        )
        return log_probs

    def _output_gradient(self, grads: Weights) -> np.ndarray:
        weights = self._weights
        grad_class = self._of_class.gradient()
        grad_member = self._of_member.gradient()
        grads.class_output[:] = self._sorted.T @ grad_class
        grad_sorted = grad_class @ weights.class_output[:-1].T
        for class_id, rows in self._runs:
            grads.member_output[class_id] = self._sorted[rows].T @ grad_member[rows]
            grad_sorted[rows] += (
                grad_member[rows] @ weights.member_output[class_id, :-1].T
            )
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return grad_sorted.take(inverse_order, axis=0).reshape(*self._inputs.shape, -1)

    def gradient(self, grads: Weights) -> np.ndarray:
        """Write the gradient of the summed negative log-likelihood into `grads`, which must be zeroed.

        Backpropagation through time is truncated at the start of the window.
        """
        weights, hidden = self._weights, len(self.state)
        grad_outputs = self._output_gradient(grads)
        grad_state = np.zeros_like(self.state)
        grad_proj = np.empty((3 * hidden, grad_state.shape[1]), grad_state.dtype)
        grad_embedded = np.empty((hidden, *self._inputs.shape), grad_state.dtype)
        for step, (prev_state, state_proj, gates, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            grad_state += grad_outputs[step].T
            grad_carry = grad_state * gates[hidden:]
            grad_proj[2 * hidden :] = (grad_state - grad_carry) * (
                1 - candidate * candidate
            )
            grad_proj[:hidden] = grad_proj[2 * hidden :] * state_proj
            grad_proj[hidden : 2 * hidden] = grad_state * (prev_state - candidate)
            grad_proj[: 2 * hidden] *= gates * (1 - gates)
            grads.input_gates[:] += grad_proj @ weights.embedding.take(
                self._inputs[step], axis=0
            )
            grads.gate_bias[:] += grad_proj.sum(axis=1, keepdims=True)
            grad_embedded[:, step] = weights.input_gates.T @ grad_proj
            grad_proj[2 * hidden :] *= gates[:hidden]
            grads.state_gates[:] += grad_proj @ prev_state.T
            grad_state = (grad_carry + weights.state_gates.T @ grad_proj) * self._kept[
                step
            ]
        slots = self._inputs.ravel().astype(np.intp)
        for unit, values in enumerate(grad_embedded):
            grads.embedding[:, unit] = np.bincount(
                slots, values.ravel(), len(grads.embedding)
            )
        return grads.flat


def log_likelihoods(
    weights: Weights, slots: np.ndarray, offsets: np.ndarray, window_tokens: int = 8192
) -> np.ndarray:
    """Return each document's natural log-likelihood, batching documents and carrying state across windows."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[order], lengths[order]
    totals = np.zeros(len(order))
    state = np.zeros((weights.state_gates.shape[1], len(order)), weights.flat.dtype)
    start_step = 0
    while batch_size := np.count_nonzero(lengths > start_step):
        steps = (
            start_step
            + np.arange(
                min(max(window_tokens // batch_size, 1), lengths[0] - start_step)
            )[:, None]
        )
        positions = starts[:batch_size] + np.minimum(steps, lengths[:batch_size] - 1)
        # Every document is preceded by END_SLOT; for the first, index -1 wraps around to the last document's.
        window = Window(
            weights, slots[positions - 1], slots[positions], state[:, :batch_size]
        )
        totals[order[:batch_size]] += (
            window.log_probabilities * (steps < lengths[:batch_size])
        ).sum(axis=0)
        state = window.state
        start_step = start_step + len(steps)
    return totals
