"""Language identification with a byte-level bidirectional GRU.

Each text is processed in full in both directions. Every byte gets a probability per language, and these are averaged
per document. To keep the per-byte cost of very long texts the same as for short ones, a text's windows are processed in
parallel. Each starts from an estimate of its neighbours' final hidden states and is recomputed if the estimate was wrong.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import Ragged, map_chunks, sizes_to_offsets, concat_ranges
from foreshock.llm.corpus import select_id_and_text, sample_per_label
from foreshock.llm.gru import PAD_TOKEN, ByteTagger

UNDETERMINED = "und"
WINDOW_BYTES = 1024

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 1024
_BYTES_FOR_A_GUESS, _SAME_STATE = 192, 1e-5
_TRAINING_WINDOW, _TRAINING_BATCH = 40, 128


class LanguageModel(NamedTuple):
    languages: list[str]
    tagger: ByteTagger


def train_language_model(
    labelled_documents: DataFrame,
    max_per_language: int = 1000,
    sample_size: int = 50_000,
    windows_per_text: int = 10,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 42,
) -> LanguageModel:
    """Train the network on ``text`` and ``lang``; ``doc_id`` is only used for sampling.

    The sample has at most ``max_per_language`` documents per language and ``sample_size`` in total. Training windows
    are taken at hash-derived offsets throughout each text. Rows with a null language or no letters are skipped; if
    no rows remain, the model has no languages.
    """
    valid_documents = labelled_documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    num_offsets = F.greatest(F.length("text") - _TRAINING_WINDOW + 1, F.lit(1))
    offsets = (
        F.pmod(F.xxhash64("draw", F.lit(window_index)), num_offsets).cast("int")
        for window_index in range(windows_per_text)
    )
    windowed_documents = valid_documents.withColumn(
        "draw", F.xxhash64("doc_id", "text", F.lit(seed))
    ).select(
        "lang",
        "draw",
        F.array(
            *[F.substring("text", offset + 1, _TRAINING_WINDOW) for offset in offsets]
        ).alias("windows"),
    )
    sample = (
        sample_per_label(windowed_documents, "lang", max_per_language)
        .orderBy("rank", "lang")
        .limit(sample_size)
        .collect()
    )

    languages, labels = np.unique(
        [str(row.lang) for row in sample], return_inverse=True
    )
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.random(hidden_size, len(languages), rng)
    if sample:
        windows = _to_lowercase_bytes(
            pa.array([window for row in sample for window in row.windows])
        )
        tagger.fit(
            _generate_training_batches(
                windows, np.repeat(labels, windows_per_text), rng
            ),
            steps,
        )
    return LanguageModel(languages.tolist(), tagger)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, including duplicates and null ids.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model has no languages.
    Ties are broken alphabetically. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    if not model.languages:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    return map_chunks(
        texts,
        partial(_predict_document_languages, model),
        "doc_id long, lang_pred string, score double",
    )


def detect_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return maximal single-language spans: ``doc_id``, ``start`` and ``length`` in UTF-8 bytes, and ``lang``.

    The spans cover each text without gaps. Null or empty texts have no spans.
    """
    if not model.languages:
        raise ValueError("The model knows no language.")
    schema = "doc_id long, start long, length long, lang string"
    return map_chunks(
        select_id_and_text(documents), partial(_predict_language_spans, model), schema
    )


def _to_lowercase_bytes(texts: pa.Array) -> Ragged:
    return Ragged.of_bytes(pc.ascii_lower(texts))


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return columns of ``width`` tokens, padded after the first ``sizes``. ``data`` needs ``width`` extra trailing bytes."""
    windows = sliding_window_view(data, width)[starts].T.astype(np.intp, order="C")
    windows[np.arange(width)[:, None] >= sizes] = PAD_TOKEN
    return windows


def _generate_training_batches(
    texts: Ragged, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield random windows with per-byte labels. Half are spliced with another text to simulate language switches."""
    data = np.pad(texts.values, (0, _TRAINING_WINDOW))
    while True:
        rows = rng.integers(len(texts), size=_TRAINING_BATCH)
        sizes = texts.sizes[rows]
        window_offsets = rng.integers(np.maximum(sizes - _TRAINING_WINDOW, 0) + 1)
        windows = _build_padded_windows(
            data,
            texts.offsets[rows] + window_offsets,
            sizes - window_offsets,
            _TRAINING_WINDOW,
        )
        splice_mask = np.arange(_TRAINING_WINDOW)[:, None] >= rng.integers(
            2 * _TRAINING_WINDOW, size=_TRAINING_BATCH
        )
        yield tuple(
            np.where(splice_mask, np.roll(values, 1, axis=-1), values)
            for values in (windows, labels[rows])
        )


def _predict_windows(
    tagger: ByteTagger, texts: Ragged, reduce_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[Ragged, list]:
    """Return each text's window sizes, and one row per window from applying ``reduce_fn`` to the probabilities.

    A text's first and last windows have known initial states, so at least one more window converges per pass in each
    direction. The influence of the initial state decays, so in practice all windows converge in one or two passes.
    """
    window_counts = -(-texts.sizes // WINDOW_BYTES)
    window_offsets = WINDOW_BYTES * concat_ranges(0, window_counts)
    starts = np.repeat(texts.offsets[:-1], window_counts) + window_offsets
    sizes = np.repeat(texts.sizes, window_counts) - window_offsets
    data = np.pad(texts.values, (0, WINDOW_BYTES))
    continuations = np.flatnonzero(window_offsets)

    def iter_batches(
        window_indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch_indices in np.array_split(
            window_indices, len(window_indices) // _WINDOW_BATCH_SIZE + 1
        ):
            yield batch_indices, _build_padded_windows(
                data,
                starts[batch_indices],
                sizes[batch_indices],
                min(sizes[batch_indices].max(initial=1), WINDOW_BYTES),
            )

    def propagate_states() -> np.ndarray:
        states = np.zeros_like(final_states)
        states[0, continuations], states[1, continuations - 1] = (
            final_states[0, continuations - 1],
            final_states[1, continuations],
        )
        return states

    final_states = np.zeros(
        (2, len(starts), tagger.forwards.output.shape[1]), tagger.bias.dtype
    )
    for batch_indices, windows in iter_batches(
        np.union1d(continuations - 1, continuations)
    ):
        final_states[:, batch_indices] = tagger.guess_leaving(
            windows, _BYTES_FOR_A_GUESS
        )
    initial_states = propagate_states()
    results = [None] * len(starts)
    # Batch windows of similar size together to avoid most of the padding.
    pending = np.argsort(sizes)
    while len(pending):
        for batch_indices, windows in iter_batches(pending):
            probabilities, final_states[:, batch_indices] = tagger.carry_on(
                windows, initial_states[:, batch_indices]
            )
            for window_index, row in zip(
                batch_indices, reduce_fn(probabilities), strict=True
            ):
                results[window_index] = row
        updated_states = propagate_states()
        pending = np.flatnonzero(
            np.abs(updated_states - initial_states).max(axis=(0, 2)) > _SAME_STATE
        )
        initial_states[:, pending] = updated_states[:, pending]
    return (
        Ragged(np.minimum(sizes, WINDOW_BYTES), sizes_to_offsets(window_counts)),
        results,
    )


def _predict_document_languages(model: LanguageModel, chunk: pa.RecordBatch) -> dict:
    texts = _to_lowercase_bytes(chunk["text"])
    window_sizes, sums = _predict_windows(
        model.tagger, texts, lambda probabilities: probabilities.sum(axis=0).T
    )
    window_sums = np.reshape(sums, (-1, len(model.languages)))
    means = window_sizes.sums(window_sums) / np.maximum(texts.sizes, 1)[:, None]
    has_letter = pc.match_substring_regex(chunk["text"], _LETTER_PATTERN)
    return {
        "doc_id": chunk["doc_id"],
        "lang_pred": pc.if_else(
            has_letter,
            pa.array(model.languages).take(means.argmax(axis=1)),
            UNDETERMINED,
        ),
        "score": pc.if_else(has_letter, np.minimum(means.max(axis=1), 1.0), 0.0),
    }


def _predict_language_spans(model: LanguageModel, chunk: pa.RecordBatch) -> dict:
    texts = _to_lowercase_bytes(chunk["text"])
    window_sizes, window_labels = _predict_windows(
        model.tagger, texts, lambda probabilities: probabilities.argmax(axis=1).T
    )
    unpadded = (
        row[:size] for row, size in zip(window_labels, window_sizes.values, strict=True)
    )
    labels = np.concatenate([np.empty(0, int), *unpadded])
    bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, texts.offsets)
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "start": bounds[:-1] - texts.offsets[rows],
        "length": np.diff(bounds),
        "lang": pa.array(model.languages).take(labels[bounds[:-1]]),
    }
