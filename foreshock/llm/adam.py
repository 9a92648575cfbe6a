"""The Adam optimiser (Kingma and Ba, 2015) for the small models in this package."""

from collections.abc import Sequence
from copy import copy

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.99


class Adam:
    """Adam optimiser that updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - _SMOOTHING**self.steps) ** 0.5 / (
            1 - _MOMENTUM**self.steps
        )
        for param, exp_avg, exp_avg_sq, grad in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - _SMOOTHING) * (grad * grad - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def descend_rows(
        self,
        row_indices: Sequence[np.ndarray],
        gradients: Sequence[np.ndarray],
        learning_rate: float,
    ) -> None:
        """Apply a sparse update to the distinct ``row_indices`` of each parameter, leaving other rows unchanged.

        ``gradients`` holds the gradients for those rows only.
        """
        subset_optimiser = copy(self)
        state = (self.parameters, self.means, self.squares)
        subset_state = [
            [
                values.take(idx, axis=0)
                for values, idx in zip(group, row_indices, strict=True)
            ]
            for group in state
        ]
        (
            subset_optimiser.parameters,
            subset_optimiser.means,
            subset_optimiser.squares,
        ) = subset_state
        subset_optimiser.descend(gradients, learning_rate)
        self.steps = subset_optimiser.steps
        for group, updated_group in zip(state, subset_state, strict=True):
            for values, idx, updated_rows in zip(
                group, row_indices, updated_group, strict=True
            ):
                _as_row_view(values)[idx] = _as_row_view(updated_rows)


def _as_row_view(values: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so that each row is copied in a single operation."""
    return (
        values.reshape(-1).view(f"V{values.strides[0]}") if values.ndim > 1 else values
    )
