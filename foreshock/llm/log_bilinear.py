"""The log-bilinear language model (Mnih and Hinton, 2007) with noise-contrastive training (Mnih and Teh, 2012).

The embeddings of the preceding symbols are each multiplied by a position-specific matrix and summed to give a predicted
embedding. A symbol's logit is its bias plus the dot product of its embedding with that prediction.

The softmax is class-factored (Goodman, 2001): a *word* is a symbol that is predicted in two steps, first its class
among the top-level symbols and then the word within that class.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foreshock.llm.adam import Adam
from foreshock.llm.batches import Ragged, sizes_to_offsets

NOISE_SAMPLES = 16

_TRAINING_BATCH, _NOISE_GROUPS = 2048, 64
_LOGIT_BUFFER_SIZE = 3 * 2**14
_MAX_SAFE_EXPONENT = 30
_CACHE_LINE_BYTES = 64


class LogBilinear(NamedTuple):
    """Log-bilinear language model with a class-factored softmax.

    ``features`` is the embedding table, whose last row is the padding for positions before the start of a text.
    ``noise`` is the unigram distribution, which sums to one over the top-level symbols and within each class.

    Words are numbered after the top-level symbols, ordered by class, and the last top-level symbols represent those
    classes. When a word appears in a history, the embedding of its stem (the top-level symbol given by ``stems``) is
    added to its own.
    """

    features: np.ndarray
    context: np.ndarray
    bias: np.ndarray
    noise: np.ndarray
    stems: np.ndarray = np.empty(0, np.intp)
    class_sizes: np.ndarray = np.empty(0, np.intp)

    @classmethod
    def untrained(
        cls, noise: np.ndarray, order: int, dimensions: int, rng: np.random.Generator
    ) -> "LogBilinear":
        """Return a randomly initialized model that approximates the unigram distribution."""
        features = rng.normal(0, 0.05, (len(noise) + 1, dimensions))
        context = rng.normal(0, dimensions**-0.5, (order, dimensions, dimensions))
        return cls(
            *(param.astype(np.float32) for param in (features, context, np.log(noise))),
            noise,
        )

    def with_words(
        self, stems: np.ndarray, class_sizes: np.ndarray, word_shares: np.ndarray
    ) -> "LogBilinear":
        """Return a model with words split out of their ``stems``, leaving all probabilities unchanged.

        ``word_shares`` is each word's fraction of its stem's probability. All words in a class must have the same stem,
        and every stem must retain a nonzero share.
        """
        classes = Ragged(stems, sizes_to_offsets(class_sizes))
        class_shares = classes.sums(word_shares)
        source_rows = np.append(np.arange(self.top), stems[classes.offsets[:-1]])
        top_shares = np.append(
            1 - np.bincount(stems, word_shares, self.top), class_shares
        )
        within_class_probs = word_shares / class_shares[classes.owners]
        word_embeddings = np.zeros(
            (len(stems), self.features.shape[1]), self.features.dtype
        )
        features = np.vstack(
            [self.features[source_rows], word_embeddings, self.features[-1]]
        )
        bias = np.append(
            self.bias[source_rows] + np.log(top_shares), np.log(within_class_probs)
        ).astype(self.bias.dtype)
        noise = np.append(self.noise[source_rows] * top_shares, within_class_probs)
        return LogBilinear(features, self.context, bias, noise, stems, class_sizes)

    @property
    def top(self) -> int:
        """The number of symbols in the top-level softmax."""
        return len(self.noise) - len(self.stems)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.features, self.context, self.bias]

    def flattened(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self.parameters])

    def with_parameters(self, flat_params: np.ndarray) -> "LogBilinear":
        parts = np.split(
            flat_params.astype(self.bias.dtype),
            np.cumsum([param.size for param in self.parameters])[:-1],
        )
        reshaped = (
            part.reshape(param.shape)
            for part, param in zip(parts, self.parameters, strict=True)
        )
        return LogBilinear(*reshaped, self.noise, self.stems, self.class_sizes)

    def histories(self, texts: Ragged) -> np.ndarray:
        """Return a matrix whose row ``i`` holds each position's symbol at lag ``i + 1`` within the same text."""
        lagged = np.empty((len(self.context), len(texts.values)), np.uint32)
        text_starts = texts.offsets[:-1][texts.sizes > 0]
        for row, prev_row in zip(lagged, [texts.values, *lagged[:-1]], strict=True):
            row[1:] = prev_row[:-1]
            row[text_starts] = len(self.noise)
        return lagged

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol, normalized over all symbols."""
        log_probs = np.zeros(len(symbols))
        embeddings = self._history_features()
        predicted = np.empty(
            (len(symbols), self.features.shape[1]), self.features.dtype
        )
        for start in range(0, len(symbols), _TRAINING_BATCH):
            batch = slice(start, start + _TRAINING_BATCH)
            predicted[batch] = (
                _concat_context_embeddings(embeddings, histories[:, batch])
                @ self._stacked_context
            )
        for symbol_range, positions, targets in self._choices(symbols):
            output_params = self.features[symbol_range], self.bias[symbol_range]
            log_probs[positions] += _log_softmax(
                predicted, positions, *output_params, targets - symbol_range.start
            )
        return log_probs

    def fit(
        self, texts: Ragged, learning_rate: float, rng: np.random.Generator
    ) -> None:
        """Train in place for one epoch over every softmax target at every position.

        Each group of examples that shares noise samples is a strided selection from one softmax's targets, wrapping
        around to fill the group.
        """
        group_size, groups = _TRAINING_BATCH // _NOISE_GROUPS, []
        for symbol_range, positions, targets in self._choices(texts.values):
            if n_groups := -(-len(positions) // group_size):
                group_indices = (
                    np.arange(n_groups)[:, None] + n_groups * np.arange(group_size)
                ) % len(positions)
                noise_samples = rng.choice(
                    np.arange(symbol_range.start, symbol_range.stop),
                    (n_groups, NOISE_SAMPLES),
                    p=self.noise[symbol_range],
                )
                groups.append(
                    [
                        values.astype(np.int32)
                        for values in (
                            positions[group_indices],
                            targets[group_indices],
                            noise_samples,
                        )
                    ]
                )
        if not groups:
            return
        positions, targets, noise_samples = groups = [
            np.concatenate(parts) for parts in zip(*groups, strict=True)
        ]
        histories_by_position = np.ascontiguousarray(self.histories(texts).T)
        optimizer = Adam(self.parameters)
        n_steps = -(-len(positions) // _NOISE_GROUPS)
        for step, batch in enumerate(
            np.array_split(rng.permutation(len(positions)), n_steps)
        ):
            batch_histories = histories_by_position.take(
                positions[batch].ravel(), axis=0
            ).astype(np.intp)
            rows, submodel, (batch_histories, *targets_and_noise) = self._narrowed(
                batch_histories, targets[batch].ravel(), noise_samples[batch]
            )
            rows_to_update = [rows, np.arange(len(self.context)), rows[:-1]]
            optimizer.descend_rows(
                rows_to_update,
                submodel.gradients(batch_histories.T, *targets_and_noise),
                learning_rate * (1 - step / n_steps),
            )

    def gradients(
        self, histories: np.ndarray, symbols: np.ndarray, noise_samples: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the noise-contrastive (logistic) loss for discriminating ``symbols`` from noise.

        Positions are split into equal-sized groups, each of which shares one row of ``noise_samples``.
        """
        inputs = _concat_context_embeddings(self._history_features(), histories)
        dim = self.features.shape[1]
        predicted = inputs @ self._stacked_context
        grouped_predicted = predicted.reshape(len(noise_samples), -1, dim)
        logit_offset = self.bias - np.log(
            noise_samples.shape[1] * self.noise.astype(self.bias.dtype)
        )
        true_features = self.features.take(symbols, axis=0)
        noise_features = self.features.take(noise_samples, axis=0)
        grad_true = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, true_features) + logit_offset[symbols]
            )
            - 1
        ) / len(symbols)
        grad_noise = _sigmoid(
            noise_features @ grouped_predicted.mT
            + logit_offset[noise_samples][:, :, None]
        ) / len(symbols)
        grad_predicted = grad_true[:, None] * true_features + (
            grad_noise.mT @ noise_features
        ).reshape(-1, dim)

        grad_features = np.zeros_like(self.features)
        grad_bias = np.zeros_like(self.bias)
        _scatter_add_rows(
            grad_features,
            histories.T.ravel(),
            (grad_predicted @ self._stacked_context.T).reshape(-1, dim),
        )
        stem_starts = np.flatnonzero(np.diff(self.stems, prepend=-1))
        _scatter_add_rows(
            grad_features,
            self.stems[stem_starts],
            np.add.reduceat(grad_features[self.top : -1], stem_starts),
        )
        _scatter_add_rows(grad_features, symbols, grad_true[:, None] * predicted)
        _scatter_add_rows(
            grad_features,
            noise_samples.ravel(),
            (grad_noise @ grouped_predicted).reshape(-1, dim),
        )
        np.add.at(grad_bias, symbols, grad_true)
        np.add.at(
            grad_bias, noise_samples.ravel(), np.einsum("ijk->ij", grad_noise).ravel()
        )
        return [
            grad_features,
            (inputs.T @ grad_predicted).reshape(self.context.shape),
            grad_bias,
        ]

    @property
    def _stacked_context(self) -> np.ndarray:
        return self.context.reshape(-1, self.features.shape[1])

    def _history_features(self) -> np.ndarray:
        """Return the input embedding table: each symbol's own embedding, plus the stem's embedding for words."""
        embeddings = self.features.copy()
        embeddings[self.top : -1] += self.features.take(self.stems, axis=0)
        return embeddings

    def _choices(
        self, symbols: np.ndarray
    ) -> list[tuple[slice, np.ndarray, np.ndarray]]:
        """Return, for each softmax, its symbol range, the positions where it applies, and their target symbols."""
        n_classes = len(self.class_sizes)
        class_bounds = self.top + sizes_to_offsets(self.class_sizes)
        symbol_to_top = np.append(
            np.arange(self.top),
            np.repeat(np.arange(self.top - n_classes, self.top), self.class_sizes),
        )
        top_targets = symbol_to_top.astype(np.min_scalar_type(self.top))[symbols]
        word_positions = np.flatnonzero(symbols >= self.top)
        class_counts = np.bincount(top_targets[word_positions], minlength=self.top)[
            self.top - n_classes :
        ]
        positions_by_class = Ragged(
            word_positions[np.argsort(top_targets[word_positions], kind="stable")],
            sizes_to_offsets(class_counts),
        )
        class_softmaxes = [
            (slice(*bounds), positions_by_class[i], symbols[positions_by_class[i]])
            for i, bounds in enumerate(pairwise(class_bounds))
        ]
        return [
            (slice(0, self.top), np.arange(len(symbols)), top_targets),
            *class_softmaxes,
        ]

    def _narrowed(
        self, *symbol_arrays: np.ndarray
    ) -> tuple[np.ndarray, "LogBilinear", list[np.ndarray]]:
        """Return the rows needed for a batch's gradient, a submodel of those rows, and reindexed ``symbol_arrays``."""
        is_needed = np.zeros(len(self.features), bool)
        is_needed[: self.top] = is_needed[-1] = True
        for symbols in symbol_arrays:
            is_needed[symbols] = True
        rows = np.flatnonzero(is_needed)
        local_ids = np.empty(len(is_needed), np.intp)
        local_ids[rows] = np.arange(len(rows))
        symbol_rows = rows[:-1]
        stems = self.stems[rows[self.top : -1] - self.top]
        submodel = LogBilinear(
            self.features.take(rows, axis=0),
            self.context,
            self.bias[symbol_rows],
            self.noise[symbol_rows],
            stems,
        )
        return rows, submodel, [local_ids.take(symbols) for symbols in symbol_arrays]


def _concat_context_embeddings(
    embeddings: np.ndarray, histories: np.ndarray
) -> np.ndarray:
    """Return one row per position, concatenating the ``embeddings`` of the symbols in its history."""
    return embeddings.take(histories.T, axis=0).reshape(histories.shape[1], -1)


def _aligned_zeros(n_rows: int, n_cols: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a zero matrix with rows padded and aligned to cache lines, so that no vector load spans two lines."""
    n_bytes = (
        n_rows * -(-n_cols * dtype.itemsize // _CACHE_LINE_BYTES) * _CACHE_LINE_BYTES
    )
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(n_rows, -1)
    )


def _log_softmax(
    predicted: np.ndarray,
    positions: np.ndarray,
    features: np.ndarray,
    bias: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the log probability of the target row of ``features`` at each of the ``positions`` in ``predicted``.

    Logits are computed in a buffer that fits in the CPU cache, and the biases are applied as weights in the sum of
    exponentials. That sum is recomputed in log space only where it risks overflow or underflow.
    """
    batch_size = max(min(_LOGIT_BUFFER_SIZE // len(bias), len(positions)), 1)
    row_counts = features.shape[1], batch_size, 1
    features_t, buffer, (exp_bias,) = (
        _aligned_zeros(n_rows, len(bias), predicted.dtype) for n_rows in row_counts
    )
    target_logits, exp_sums = np.empty((2, len(positions)), predicted.dtype)
    flat_indices = np.arange(len(positions)) % batch_size * len(exp_bias) + targets
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        features_t[:, : len(bias)], exp_bias[: len(bias)] = features.T, np.exp(bias)
        for start in range(0, len(positions), batch_size):
            batch = slice(start, start + batch_size)
            logits = np.matmul(
                predicted.take(positions[batch], axis=0),
                features_t,
                out=buffer[: len(positions) - start],
            )
            target_logits[batch] = logits.take(flat_indices[batch])
            exp_sums[batch] = np.exp(logits, out=logits) @ exp_bias
        log_sums = np.log(exp_sums)
    for row in np.flatnonzero(~(np.abs(log_sums) < _MAX_SAFE_EXPONENT)):
        log_sums[row] = np.logaddexp.reduce(features @ predicted[positions[row]] + bias)
    return target_logits + bias[targets] - log_sums


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    out: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add each row of ``updates`` to ``out`` at ``row_indices``, in place.

    When the column count is even, pairs of floats are viewed as complex numbers so that each step adds two at once.
    """
    view_dtype = out.dtype if out.shape[1] % 2 else np.result_type(out, np.complex64)
    for out_col, update_col in zip(
        out.view(view_dtype).T, updates.view(view_dtype).T, strict=True
    ):
        np.add.at(out_col, row_indices, update_col)
