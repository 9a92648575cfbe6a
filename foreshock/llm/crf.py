"""Linear-chain conditional random field (Lafferty et al., 2001), vectorized across chains.

Each chain is a row of a ``Ragged`` whose values are feature vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foreshock.llm.adam import Adam
from foreshock.llm.batches import Ragged


class ChainField(NamedTuple):
    """CRF parameters. ``weights`` has shape (features, labels); ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, chains: Ragged) -> np.ndarray:
        """Return the most likely labels using the Viterbi algorithm. Ties go to the lowest label."""
        best_scores = chains.values @ self.weights
        backpointers = np.zeros(best_scores.shape, np.intp)
        for indices in _iter_chain_steps(chains):
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in _iter_chain_steps(chains, backwards=True):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def gradients(self, chains: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the negative log-likelihood using the forward-backward algorithm."""
        emissions = chains.values @ self.weights
        log_alpha = emissions.copy()
        log_beta = np.zeros_like(emissions)
        for indices in _iter_chain_steps(chains):
            log_alpha[indices] += np.logaddexp.reduce(
                log_alpha[indices - 1, :, None] + self.transitions, axis=1
            )
        one_hot = np.eye(len(self.transitions))[labels]
        transition_grad = np.zeros_like(self.transitions)
        for indices in _iter_chain_steps(chains, backwards=True):
            suffix_scores = (
                self.transitions + (emissions[indices] + log_beta[indices])[:, None, :]
            )
            log_beta[indices - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            expected_counts = _softmax(
                (log_alpha[indices - 1, :, None] + suffix_scores).reshape(
                    len(indices), -1
                )
            ).sum(axis=0)
            transition_grad += (
                expected_counts.reshape(transition_grad.shape)
                - one_hot[indices - 1].T @ one_hot[indices]
            )
        return [
            chains.values.T @ (_softmax(log_alpha + log_beta) - one_hot),
            transition_grad,
        ]

    def fitted(
        self,
        chains: Ragged,
        labels: np.ndarray,
        steps: int = 120,
        prior_weight: float = 2.0,
    ) -> "ChainField":
        """Fit a new model by MAP estimation, with a Gaussian prior centered on this model's parameters."""
        model = ChainField(*(param.astype(np.float64) for param in self))
        optimiser = Adam(model)
        for step in range(steps):
            param_groups = zip(
                model.gradients(chains, labels), model, self, strict=True
            )
            gradients = [
                grad + prior_weight * (param - prior)
                for grad, param, prior in param_groups
            ]
            optimiser.descend(gradients, 0.3 * (1 - step / steps))
        return model


def _iter_chain_steps(chains: Ragged, backwards: bool = False) -> Iterator[np.ndarray]:
    """For each time step after the first, yield the flat indices of that step in all chains that are long enough."""
    size_order = np.argsort(chains.sizes)
    sizes = chains.sizes[size_order]
    starts = chains.offsets[size_order]
    time_steps = range(1, sizes.max(initial=0))
    for step in reversed(time_steps) if backwards else time_steps:
        yield starts[sizes.searchsorted(step, "right") :] + step


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
