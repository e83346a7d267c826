"""A gated recurrent unit (GRU) language model (Cho et al., 2014) implemented in NumPy.

The output uses a class-factored softmax (Goodman, 2001): the model predicts a class, then a token within it.
Sequences are processed in batches. The batch is the last axis, so each gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from cartlore.llm.workers import sizes_to_offsets

# End-of-sequence token. It is also the first input of the next sequence and resets the hidden state.
END = 0

_SCORING_WINDOW_TOKENS = 1 << 13
_MAX_TRAINING_BATCH_SIZE = 512
_TARGET_UPDATES = 128
_SAFE_LOGIT = 60


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Class ``c`` covers the token ids in ``[class_bounds[c], class_bounds[c + 1])``."""

    class_bounds: tuple[int, ...]
    hidden: int

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        vocab_size = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        hidden_size = self.hidden
        return {
            "embedding": (vocab_size, hidden_size),
            "input": (3 * hidden_size, hidden_size),
            "recurrent": (3 * hidden_size, hidden_size),
            "gate_bias": (3 * hidden_size, 1),
            # The last column of an output layer is its bias.
            "class_output": (num_classes, hidden_size + 1),
            "symbol_output": (vocab_size, hidden_size + 1),
        }

    def views(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named, zero-copy views into a flat vector of weights or gradients."""
        bounds = pairwise(
            sizes_to_offsets([prod(shape) for shape in self.shapes.values()])
        )
        layout = zip(self.shapes.items(), bounds)
        return SimpleNamespace(
            **{
                name: flat[start:end].reshape(shape)
                for (name, shape), (start, end) in layout
            }
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict each token in proportion to its frequency, regardless of context."""
        flat_weights = np.zeros(sum(map(prod, self.shapes.values())), np.float32)
        weights = self.views(flat_weights)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input, weights.recurrent):
            matrix[:] = rng.normal(0, 0.5 / self.hidden**0.5, matrix.shape)
        # Spread the update gate biases so that initial memory timescales range from one token to dozens.
        weights.gate_bias[: self.hidden, 0] = np.linspace(-2, 4, self.hidden)
        weights.class_output[:, -1] = np.log(
            np.add.reduceat(frequencies, self.class_bounds[:-1]) / frequencies.sum()
        )
        weights.symbol_output[:, -1] = np.log(frequencies / frequencies.sum())
        return flat_weights


class _ForwardCache(NamedTuple):
    """A window's forward-pass activations, indexed by time step and cached for the backward pass."""

    embedded: np.ndarray
    before: np.ndarray
    fed_back: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """A GRU that scores sequences and computes gradients, using its own copy of the weights."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.weights = weights.copy()
        self._architecture = architecture
        self._hidden = architecture.hidden
        self._parts = architecture.views(self.weights)
        bounds = architecture.class_bounds
        self._class_of = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.uint16), np.diff(bounds)
        )

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self._hidden, batch_size), self.weights.dtype)

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each of the concatenated, ``END``-terminated sequences.

        Each sequence is one batch element. Processing in windows bounds memory use, and the hidden state carries
        over between windows, so every token is conditioned on its full history.
        """
        longest_first = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        inputs = np.roll(tokens, 1)
        totals = np.zeros(len(lengths))
        state, offset = self.blank_state(len(lengths)), 0
        while batch_size := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset,
                min(offset + _SCORING_WINDOW_TOKENS // batch_size + 1, lengths[0]),
            )[:, None]
            positions = starts[:batch_size] + np.minimum(
                steps, lengths[:batch_size] - 1
            )
            states = self._advance(inputs[positions], state[:, :batch_size]).after
            log_probs, _ = self._predict(states, tokens[positions])
            totals[longest_first[:batch_size]] += log_probs.sum(
                axis=0, dtype=float, where=steps < lengths[:batch_size]
            )
            state, offset = states[-1], offset + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss, truncated at ``state``, and the final hidden state."""
        flat_grads = np.zeros_like(self.weights)
        grads = self._architecture.views(flat_grads)
        cache = self._advance(inputs, state)
        _, state_grads = self._predict(cache.after, targets, grads)
        self._backpropagate(inputs, cache, state_grads, grads)
        return flat_grads / inputs.size, cache.after[-1]

    def _advance(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        hidden_size, weights = self._hidden, self._parts
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        recurrent_projections = np.empty_like(gates)
        prev_states, next_states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, state_mask in enumerate((inputs != END).astype(state.dtype)):
            prev_state = np.multiply(state, state_mask, out=prev_states[step])
            projection = np.matmul(
                weights.recurrent, prev_state, out=recurrent_projections[step]
            )
            sigmoid_gates = gates[step, : 2 * hidden_size]
            candidate = gates[step, 2 * hidden_size :]
            sigmoid_gates += projection[: 2 * hidden_size]
            _sigmoid_in_place(sigmoid_gates)
            candidate += sigmoid_gates[hidden_size:] * projection[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[:hidden_size] * (prev_state - candidate),
                out=next_states[step],
            )
        return _ForwardCache(
            embedded, prev_states, recurrent_projections, gates, next_states
        )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability.

        If ``grads`` is given, also accumulate the output layer gradients into it and return the state gradients.
        """
        weights = self._parts
        bounds = self._architecture.class_bounds
        classes = self._class_of[targets.ravel()]
        class_order = np.argsort(classes, kind="stable")
        classes = classes[class_order]
        tokens = targets.ravel()[class_order]
        features = np.ones((*targets.shape, self._hidden + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(targets.size, -1).take(class_order, axis=0)

        softmax = _Softmax(weights.class_output, features, classes)
        log_probs = softmax.log_probabilities
        feature_grads = softmax.backward(grads.class_output) if grads else None
        for class_id, (start, end) in enumerate(
            pairwise(np.searchsorted(classes, np.arange(len(bounds))).tolist())
        ):
            id_range = slice(bounds[class_id], bounds[class_id + 1])
            if start < end and id_range.stop - id_range.start > 1:
                softmax = _Softmax(
                    weights.symbol_output[id_range],
                    features[start:end],
                    tokens[start:end] - id_range.start,
                )
                log_probs[start:end] += softmax.log_probabilities
                if grads:
                    feature_grads[start:end] += softmax.backward(
                        grads.symbol_output[id_range]
                    )

        inverse_order = np.empty(targets.size, np.intp)
        inverse_order[class_order] = np.arange(targets.size)
        inverse_order = inverse_order.reshape(targets.shape)
        return log_probs[inverse_order], (
            feature_grads.take(inverse_order, axis=0).transpose(0, 2, 1)
            if grads
            else None
        )

    def _backpropagate(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        state_grads: np.ndarray,
        grads: SimpleNamespace,
    ) -> None:
        hidden_size, weights = self._hidden, self._parts
        d_gates = np.empty_like(cache.gates)
        d_state = self.blank_state(inputs.shape[1])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, hidden_size, -1)
            d_state += state_grads[step]
            d_carry = d_state * update
            d_candidate_output = d_state - d_carry
            np.multiply(d_candidate_output, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_candidate_output * update,
                cache.before[step] - candidate,
                out=d_update,
            )
            d_candidate_projection = d_candidate * reset
            np.multiply(
                d_candidate_projection * (1 - reset),
                cache.fed_back[step, 2 * hidden_size :],
                out=d_reset,
            )
            d_projection = np.concatenate([d_update, d_reset, d_candidate_projection])
            grads.recurrent += d_projection @ cache.before[step].T
            d_state = d_carry + weights.recurrent.T @ d_projection
            d_state[:, inputs[step] == END] = 0
        grads.input += (d_gates @ cache.embedded).sum(axis=0)
        grads.gate_bias += d_gates.sum(axis=0).sum(axis=1, keepdims=True)
        d_embedded = weights.input.T @ d_gates
        tokens = inputs.ravel().astype(np.intp)
        for unit in range(hidden_size):
            grads.embedding[:, unit] = np.bincount(
                tokens, d_embedded[:, unit].ravel(), len(weights.embedding)
            )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


class _Softmax:
    """A softmax layer with cross-entropy loss, applied to rows of hidden states with one target each."""

    def __init__(self, weights: np.ndarray, features: np.ndarray, targets: np.ndarray):
        self._weights, self._rows = weights, features
        self._wanted = targets.astype(np.intp) * len(features) + np.arange(
            len(features)
        )
        logits = weights @ features.T
        # Hidden states lie in [-1, 1], so the weights' L1 norms bound the logits and show whether exp could overflow.
        if np.abs(weights).sum(axis=1).max() > _SAFE_LOGIT:
            logits -= logits.max(axis=0)
        target_logits = logits.take(self._wanted)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self._totals)

    def backward(self, weight_grad: np.ndarray) -> np.ndarray:
        """Accumulate the gradient of the summed loss into ``weight_grad`` and return the state gradients."""
        d_logits = np.multiply(self._odds, 1 / self._totals, out=self._odds)
        d_logits.ravel()[self._wanted] -= 1
        weight_grad += d_logits @ self._rows
        return d_logits.T @ self._weights[:, :-1]


class Trainer:
    """Truncated backpropagation through time, with one Adam step per window."""

    def __init__(self, network: Network, window: int, learning_rate: float):
        self._network = network
        self._window = window
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one epoch on the concatenated token sequences."""
        state = None
        for inputs, targets in self._windows(tokens):
            state = (
                self._network.blank_state(inputs.shape[1]) if state is None else state
            )
            grad, state = self._network.gradient(inputs, targets, state)
            self._step(grad)

    def _windows(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield input and target windows over equal-length chunks of the stream. The last chunk wraps to its start."""
        batch_size = min(
            len(tokens) // (self._window * _TARGET_UPDATES) + 1,
            _MAX_TRAINING_BATCH_SIZE,
        )
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs = np.resize(np.roll(tokens, 1), shape).T.copy()
        targets = np.resize(tokens, shape).T.copy()
        for start in range(0, len(inputs), self._window):
            yield inputs[start : start + self._window], targets[
                start : start + self._window
            ]

    def _step(self, grad: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        step_size = (
            self._learning_rate
            * (1 - 0.99**self._updates) ** 0.5
            / (1 - 0.9**self._updates)
        )
        self._network.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)
