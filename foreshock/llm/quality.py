"""Score document quality by content share, using a conditional random field to label lines content or boilerplate.

Words are runs of non-whitespace characters. Lines are delimited by line feeds, and lines with no words are skipped.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import (
    Ragged,
    find_words,
    map_chunks,
    factorize_strings,
    factorize_words,
    concat_ranges,
)
from foreshock.llm.corpus import select_id_and_text, sample_per_label
from foreshock.llm.crf import ChainField

CONTENT, BOILERPLATE = 0, 1
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 5, 20

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": 3.0,
    "symbol_density": -8.0,
    "exclamation_density": -5.0,
    "capital_share": -4.0,
    "digit_share": -4.0,
    "repeated_word_share": -5.0,
    "stutter_share": -12.0,
    "repeats_a_line": -1.0,
    "sentence_share": 1.5,
    "shortness": -6.0,
}
PRIOR_MODEL = ChainField(
    np.array([[weight, 0.0] for weight in PRIOR_WEIGHTS.values()]), np.eye(2)
)

_LINES_PER_RUN, _RUNS_PER_CHAIN = 4, 6
# The symbol and exclamation density features saturate at this fraction of a line's characters.
_DENSITY_THRESHOLD = 0.1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class _LineFeatures(NamedTuple):
    """Per-line data for a chunk: features grouped by text, original line numbers, and ``_METRIC_COLUMNS`` values."""

    features: Ragged
    numbers: np.ndarray
    measures: dict[str, np.ndarray]


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    per_label: int = 1000,
    sample_runs: int = 4000,
) -> ChainField:
    """Fit the line model to document-level ``labels``, starting from ``PRIOR_MODEL``.

    A ``quality`` of 1 labels all of a document's lines as content, and 0 labels them as boilerplate.

    Training samples up to ``sample_runs`` four-line runs from up to ``per_label`` documents per class. Runs from
    different documents are concatenated into chains so that the CRF also sees label transitions. Documents with null or
    conflicting labels are excluded. The prior is returned unchanged unless the sample contains both classes.
    """
    valid_labels_df = labels.select(F.col("doc_id").cast("long"), "quality").where(
        F.col("quality").isin(0, 1)
    )
    consistent_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    sampled_labels_df = sample_per_label(
        consistent_labels_df.withColumn("draw", F.xxhash64("doc_id")),
        "quality",
        per_label,
    )
    training_df = select_id_and_text(documents).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    runs_df = map_chunks(
        training_df, _extract_labelled_runs, "label long, features binary"
    )
    sample = (
        runs_df.orderBy(F.xxhash64("features"), "label").limit(sample_runs).toArrow()
    )
    if len(sample["label"].unique()) < 2:
        return PRIOR_MODEL
    flat_features = Ragged.of_bytes(sample["features"].combine_chunks(), np.float64)
    features = flat_features.values.reshape(-1, len(PRIOR_WEIGHTS))
    run_offsets = flat_features.offsets // len(PRIOR_WEIGHTS)
    chains = Ragged(
        features, np.append(run_offsets[:-1:_RUNS_PER_CHAIN], run_offsets[-1])
    )
    return PRIOR_MODEL.fitted(
        chains, np.repeat(sample["label"].to_numpy(), np.diff(run_offsets))
    )


def score_quality(
    documents: DataFrame,
    model: ChainField = PRIOR_MODEL,
    min_content_share: float = 0.5,
    whole_row: bool = False,
) -> DataFrame:
    """Compute quality metrics for every input row, including duplicates and null ids. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``SYMBOLS``), ``n_dup_lines``
      (duplicates of an earlier line) and ``n_repeat_words`` (words in a 5-gram that occurs more than once in the text);
    - ``base_failed``: the text has fewer than ten words, or more than 20% of its words are repeated;
    - ``kept``: ``base_failed`` is false and ``content_share`` is at least ``min_content_share``;
    - ``content_share`` (fraction of word characters in content lines) and ``boilerplate_lines`` (zero-based indices);
    - with ``whole_row``, the columns ``corpus.restore_input_columns`` needs to rebuild the input row. Otherwise other
      columns are ignored.

    Null or blank text has no words and a content share of 0. Ties between line labels resolve to content. Long texts
    are decoded without splitting, and empty input produces empty output.
    """
    text_df = select_id_and_text(documents, whole_row)
    metrics_ddl = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    result_ddl = "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"
    schema = ", ".join(
        [
            "doc_id long",
            metrics_ddl,
            result_ddl,
            *[text_df.drop("doc_id").schema.toDDL()] * whole_row,
        ]
    )
    return map_chunks(text_df, partial(_score_chunk, model, min_content_share), schema)


def _score_chunk(
    model: ChainField, min_content_share: float, chunk: pa.RecordBatch
) -> dict:
    features, line_numbers, metrics = _compute_line_features(
        Ragged.of_bytes(chunk["text"])
    )
    totals = {name: features.sums(metrics[name]) for name in _METRIC_COLUMNS}
    is_content = model.decode(features) == CONTENT
    content_share = features.sums(metrics["word_chars"] * is_content) / np.maximum(
        totals["word_chars"], 1
    )
    base_failed = (totals["n_words"] < MIN_WORDS) | (
        100 * totals["n_repeat_words"] > MAX_REPEAT_PERCENT * totals["n_words"]
    )
    return {
        "doc_id": chunk["doc_id"],
        **totals,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": Ragged(line_numbers, features.offsets)
        .where(~is_content)
        .to_lists(),
        **{
            name: chunk[name]
            for name in ("text", "document")
            if "document" in chunk.schema.names
        },
    }


def _extract_labelled_runs(chunk: pa.RecordBatch) -> dict:
    features = _compute_line_features(Ragged.of_bytes(chunk["text"])).features
    run_starts = np.flatnonzero(concat_ranges(0, features.sizes) % _LINES_PER_RUN == 0)
    quality = chunk["quality"].to_numpy()[features.owners[run_starts]]
    runs = Ragged(
        features.values.ravel(),
        np.append(run_starts, len(features.values)) * len(PRIOR_WEIGHTS),
    )
    return {
        "label": np.where(quality == 1, CONTENT, BOILERPLATE),
        "features": runs.to_binary(),
    }


def _compute_line_features(texts: Ragged) -> _LineFeatures:
    data = texts.values
    words, word_lengths = find_words(texts)
    is_newline = data == ord("\n")
    line_offsets = np.union1d(np.flatnonzero(is_newline) + 1, texts.offsets)
    line_bytes = Ragged(data, line_offsets)
    line_words = Ragged(words.values, np.searchsorted(words.values, line_offsets))
    all_lines = Ragged(
        np.arange(len(line_bytes)), np.searchsorted(line_offsets, texts.offsets)
    )
    lines = all_lines.where(line_words.sizes > 0)

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), line_offsets))[
            lines.values
        ]

    def count_bytes_in_range(low: str, high: str) -> np.ndarray:
        return count_per_line((data >= ord(low)) & (data <= ord(high)))

    n_words = line_words.sizes[lines.values]
    n_chars = line_words.sums(word_lengths)[lines.values] - count_bytes_in_range(
        "\x80", "\xbf"
    )
    n_symbols = count_per_line(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    word_ids, _ = factorize_words(texts, word_lengths)
    n_repeat_words = line_words.sums(_flag_repeated_ngram_words(words, word_ids))[
        lines.values
    ]
    n_adjacent_repeats = line_words.sums(
        (word_ids == np.roll(word_ids, 1)) & (concat_ranges(0, line_words.sizes) > 0)
    )[lines.values]
    line_ids = factorize_strings(line_bytes.where(~is_newline))[0][lines.values]
    is_duplicate_line = np.ones(len(line_ids), bool)
    is_duplicate_line[
        np.unique(lines.owners * len(line_bytes) + line_ids, return_index=True)[1]
    ] = False
    sentence_ends = np.append(
        0,
        np.flatnonzero(np.isin(data[words.values + word_lengths - 1], list(b'.?!"')))
        + 1,
    )
    last_sentence_ends = sentence_ends[
        np.searchsorted(sentence_ends, line_words.offsets[lines.values + 1], "right")
        - 1
    ]
    features = {
        "constant": np.ones(len(n_chars)),
        "symbol_density": np.minimum(n_symbols / n_chars / _DENSITY_THRESHOLD, 1),
        "exclamation_density": np.minimum(
            count_per_line(data == ord("!")) / n_chars / _DENSITY_THRESHOLD, 1
        ),
        "capital_share": count_bytes_in_range("A", "Z") / n_chars,
        "digit_share": count_bytes_in_range("0", "9") / n_chars,
        "repeated_word_share": n_repeat_words / n_words,
        "stutter_share": n_adjacent_repeats / n_words,
        "repeats_a_line": is_duplicate_line,
        "sentence_share": np.maximum(
            last_sentence_ends - line_words.offsets[lines.values], 0
        )
        / n_words,
        "shortness": 1 / n_words,
    }
    return _LineFeatures(
        Ragged(
            np.column_stack([features[name] for name in PRIOR_WEIGHTS]), lines.offsets
        ),
        lines.values - all_lines.offsets[lines.owners],
        dict(
            zip(
                _METRIC_COLUMNS,
                (n_words, n_chars, n_symbols, is_duplicate_line, n_repeat_words),
                strict=True,
            )
        ),
    )


def _flag_repeated_ngram_words(words: Ragged, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in any n-gram repeated within its text. Candidates are found by hash, then compared exactly."""
    text_indices = words.owners
    n_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    columns = [
        text_indices[:n_windows],
        *(word_ids[shift : shift + n_windows] for shift in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(n_windows, np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64)
        hashes *= _HASH_MULTIPLIER
    # Pack each window's index into the low bits of its hash so that a plain sort can replace an argsort.
    index_bits = np.uint64(n_windows.bit_length())
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(n_windows, dtype=np.uint64)
    )
    candidates = (
        sorted_keys[
            _flag_adjacent_duplicates(np.diff(sorted_keys >> index_bits) == 0)[
                :n_windows
            ]
        ]
        % (1 << int(index_bits))
    ).astype(np.intp)
    candidates = candidates[
        text_indices[candidates] == text_indices[candidates + REPEAT_WINDOW - 1]
    ]
    windows = np.column_stack([column[candidates] for column in columns]).astype(
        np.int32
    )
    ngram_ids, _ = factorize_strings(
        Ragged(windows.ravel(), len(columns) * np.arange(len(candidates) + 1))
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        candidates[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated


def _flag_adjacent_duplicates(equals_next: np.ndarray) -> np.ndarray:
    return np.append(equals_next, False) | np.append(False, equals_next)
