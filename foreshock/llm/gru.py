"""A bidirectional GRU (Cho et al., 2014) that labels each byte in a batch of windows.

Windows are the columns of a (positions, windows) array of byte values, padded with ``PAD_TOKEN``.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foreshock.llm.adam import Adam

PAD_TOKEN = 256

_KEEP, _RESET, _PROPOSAL = range(3)
_FORWARDS = slice(None)
_BACKWARDS = slice(None, None, -1)


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class Direction(NamedTuple):
    """Weights for one direction of the GRU. ``inputs`` and ``recurrent`` hold one matrix per gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator, dtype: type
    ) -> "Direction":
        inputs = rng.normal(0, 0.3, (3, PAD_TOKEN + 1, hidden_size))
        inputs[_KEEP] += 0.5
        # Saturate the update gate on padding so the hidden state passes through unchanged and the gate gets no gradient.
        inputs[_KEEP, PAD_TOKEN] = 1e3
        weights = (
            inputs,
            rng.normal(0, 0.5 / hidden_size**0.5, (3, hidden_size, hidden_size)),
            rng.normal(0, 0.3, (num_classes, hidden_size)),
        )
        return cls(*(values.astype(dtype) for values in weights))

    def read(
        self, windows: np.ndarray, initial_state: np.ndarray | int = 0
    ) -> Iterator[_StepState]:
        state = (
            np.zeros((windows.shape[1], self.recurrent.shape[1]), self.inputs.dtype)
            + initial_state
        )
        for tokens in windows:
            gates = self.inputs.take(tokens, axis=1)
            hidden_proj = state @ self.recurrent
            # Sigmoid activation, computed as (1 + tanh) / 2.
            sigmoid_gates = gates[:_PROPOSAL]
            sigmoid_gates += hidden_proj[:_PROPOSAL]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            update, reset, candidate = gates
            candidate += reset * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= update
            next_state += candidate
            yield _StepState(state, gates, hidden_proj[_PROPOSAL], next_state)
            state = next_state

    def backpropagate(
        self, windows: np.ndarray, steps: list[_StepState], d_logits: np.ndarray
    ) -> "Direction":
        """Compute weight gradients by backpropagation through time, given the logit gradients at every position."""
        grads = Direction(*map(np.zeros_like, self))
        d_state = np.zeros_like(steps[0].before)
        d_inputs = []
        for (
            prev_state,
            (update, reset, candidate),
            hidden_proj,
            next_state,
        ), d_step_logits in zip(steps[::-1], d_logits[::-1], strict=True):
            grads.output[:] += d_step_logits @ next_state
            d_state = d_state + d_step_logits.T @ self.output
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_inputs.append(np.stack([d_update, d_reset, d_candidate]))
            grads.recurrent[:] += prev_state.T @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.transpose(0, 2, 1)
            ).sum(axis=0)
        tokens = windows[::-1].ravel()
        for gate, d_gate in enumerate(np.concatenate(d_inputs, axis=1)):
            grads.inputs[gate] = np.stack(
                [np.bincount(tokens, d_unit, PAD_TOKEN + 1) for d_unit in d_gate.T],
                axis=1,
            )
        return grads


class ByteTagger(NamedTuple):
    forwards: Direction
    backwards: Direction
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteTagger":
        directions = [
            Direction.random(hidden_size, num_classes, rng, dtype) for _ in range(2)
        ]
        return cls(*directions, np.zeros((num_classes, 1), dtype))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.forwards, *self.backwards, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (positions, classes, windows), with zeros at padded positions."""
        return self._softmax(
            windows, self.forwards.read(windows), self.backwards.read(windows[::-1])
        )

    def carry_on(
        self, windows: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run both directions from ``initial_states`` and return the class probabilities and final hidden states."""
        final_states = np.empty_like(initial_states)

        def run_direction(
            direction: Direction, direction_index: int, order: slice
        ) -> Iterator[_StepState]:
            for step in direction.read(windows[order], initial_states[direction_index]):
                yield step
            final_states[direction_index] = step.after

        return (
            self._softmax(
                windows,
                run_direction(self.forwards, 0, _FORWARDS),
                run_direction(self.backwards, 1, _BACKWARDS),
            ),
            final_states,
        )

    def guess_leaving(
        self, windows: np.ndarray, num_positions: int
    ) -> list[np.ndarray]:
        """Estimate each direction's final hidden state from only the last ``num_positions`` that it would process."""
        passes = self.forwards.read(windows[-num_positions:]), self.backwards.read(
            windows[num_positions - 1 :: -1]
        )
        return [deque(steps, maxlen=1)[0].after for steps in passes]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy, ordered like ``parameters``. Labels are per byte."""
        forward_steps = list(self.forwards.read(windows))
        backward_steps = list(self.backwards.read(windows[::-1]))
        valid_mask = windows != PAD_TOKEN
        d_logits = self._softmax(windows, forward_steps, backward_steps)
        d_logits[
            np.arange(len(labels))[:, None], labels, np.arange(labels.shape[1])
        ] -= valid_mask
        d_logits /= max(int(valid_mask.sum()), 1)
        return [
            *self.forwards.backpropagate(windows, forward_steps, d_logits),
            *self.backwards.backpropagate(
                windows[::-1], backward_steps, d_logits[::-1]
            ),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def fit(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.05,
    ) -> None:
        optimiser = Adam(self.parameters)
        for step, (windows, labels) in zip(range(steps), batches, strict=False):
            optimiser.descend(
                self.gradients(windows, labels), learning_rate * (1 - step / steps)
            )

    def _softmax(
        self,
        windows: np.ndarray,
        forward_steps: Iterator[_StepState],
        backward_steps: Iterator[_StepState],
    ) -> np.ndarray:
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for direction, steps, order in (
            (self.forwards, forward_steps, _FORWARDS),
            (self.backwards, backward_steps, _BACKWARDS),
        ):
            for step_logits, step in zip(logits[order], steps, strict=True):
                step_logits += direction.output @ step.after.T
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= ((windows != PAD_TOKEN) / logits.sum(axis=1))[:, None]
        return logits
