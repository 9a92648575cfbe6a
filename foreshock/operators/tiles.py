"""Tiled similarity join. Blocking signatures are matched within tasks, to avoid shuffling hundreds of them per name.

A blocking signature is specific to one pair of text lengths, so texts are partitioned by the length pairs they can
match in. A length pair with many texts is split into tiles, each holding a bounded share of both sides.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.functions.subsequence import subsequence_lengths
from foreshock.operators.signatures import (
    LONG_LCS_LENGTH,
    min_lcs_length,
    generate_pair_patterns,
)
from foreshock.schemas import BOOLEAN, INT, schema_of
from foreshock.workspace import create_literal_df

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXTS_PER_TILE = 30_000

_SIGNATURES_AT_ONCE = 2**17
_HITS_AT_ONCE = 2**11
_PAIRS_AT_ONCE = 2**20
_SCORED_AT_ONCE = 2**11
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TILE_PLAN_SCHEMA = schema_of(
    is_target=BOOLEAN, length=INT, cell=INT, own_tiles=INT, other_tiles=INT
)

TagPositions = Sequence[tuple[np.ndarray, np.ndarray]]


def tiled_similarity_join(
    df: DataFrame,
    row_counts: Mapping[tuple[bool, int], int],
    cutoff: int,
    gram_size: int,
    max_targets: int,
) -> DataFrame:
    """Return the ``text`` and ``target`` pairs that meet the cutoff, with their LCS length in ``common``.

    Only pairs whose required longest common subsequence (LCS) is shorter than ``LONG_LCS_LENGTH`` are searched. ``df``
    has the columns ``is_target``, ``length``, ``text`` and ``letters``; ``row_counts`` is keyed by the first two.
    Hot signatures, shared by more than ``max_targets`` targets in a tile, are skipped. Texts and targets that have one
    are returned with a null counterpart, and the caller must find the pairs among them.
    """
    length_pairs = [
        (min_lcs, length, target_length)
        for min_lcs in range(1, LONG_LCS_LENGTH)
        for length in range(min_lcs, 200 * min_lcs // cutoff - min_lcs + 1)
        for target_length in range(min_lcs, 200 * min_lcs // cutoff - length + 1)
        if (False, length) in row_counts
        and (True, target_length) in row_counts
        and min_lcs_length(length + target_length, cutoff) == min_lcs
    ]
    cell_params = [
        (min_lcs, _get_tag_positions(min_lcs, length, target_length, gram_size))
        for min_lcs, length, target_length in length_pairs
    ]
    tile_plan = []
    for cell, (_, length, target_length) in enumerate(length_pairs):
        num_rows, num_columns = (
            math.ceil(row_counts[key] / TEXTS_PER_TILE)
            for key in ((False, length), (True, target_length))
        )
        tile_plan += [
            (False, length, cell, num_rows, num_columns),
            (True, target_length, cell, num_columns, num_rows),
        ]

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        return _search_tile(
            tile[~tile["is_target"]],
            tile[tile["is_target"]],
            *cell_params[tile["cell"].iloc[0]],
            max_targets,
        )

    # Safe to broadcast: the cutoff bounds the size of the tile plan regardless of data volume.
    planned_df = df.join(
        F.broadcast(create_literal_df(df.sparkSession, tile_plan, _TILE_PLAN_SCHEMA)),
        ["is_target", "length"],
    )
    replicated_df = planned_df.withColumn(
        "other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
    )
    own_tile = F.pmod(F.xxhash64("text"), F.col("own_tiles"))
    other_tile = F.col("other_tile")
    is_target = F.col("is_target")
    tile_row = F.when(is_target, other_tile).otherwise(own_tile)
    tile_column = F.when(is_target, own_tile).otherwise(other_tile)
    tiled_df = replicated_df.select(
        "cell",
        tile_row.alias("row"),
        tile_column.alias("column"),
        "is_target",
        "text",
        "letters",
    )
    return tiled_df.groupBy("cell", "row", "column").applyInPandas(
        search, "text string, target string, common int"
    )


def _get_tag_positions(
    min_lcs: int, length: int, target_length: int, gram_size: int
) -> TagPositions:
    """Return the text and target character positions to hash for each signature tag of a length pair."""
    positions_by_tag = defaultdict(lambda: ([], []))
    for side, is_probe in enumerate((True, False)):
        for tag, positions in generate_pair_patterns(
            min_lcs, length - min_lcs, target_length - min_lcs, gram_size, is_probe
        ):
            positions_by_tag[tag][side].append(positions)
    return [
        (np.array(text_patterns, np.int16), np.array(target_patterns, np.int16))
        for text_patterns, target_patterns in positions_by_tag.values()
    ]


def _search_tile(
    texts: pd.DataFrame,
    targets: pd.DataFrame,
    min_lcs: int,
    tag_positions: TagPositions,
    max_targets: int,
) -> pd.DataFrame:
    """Return the similar pairs in one tile, plus the texts and targets that have a hot signature."""
    if texts.empty or targets.empty:
        return pd.DataFrame()
    text_values, target_values = (side["text"].to_numpy() for side in (texts, targets))
    text_bitmasks, target_bitmasks = (
        side["letters"].to_numpy().view(np.uint64) for side in (texts, targets)
    )
    max_indels = len(text_values[0]) + len(target_values[0]) - 2 * min_lcs
    hot_masks = np.zeros(len(text_values), bool), np.zeros(len(target_values), bool)
    matches, pending_pairs, pending_count = [], [], 0

    def score_pending_pairs() -> None:
        pair_ids = np.sort(np.concatenate(pending_pairs))
        for chunk in _iter_chunks(
            pair_ids[np.diff(pair_ids, prepend=-1) > 0], _SCORED_AT_ONCE
        ):
            chunk_texts = text_values[chunk // len(target_values)]
            chunk_targets = target_values[chunk % len(target_values)]
            lcs_lengths = subsequence_lengths(
                pd.Series(chunk_texts), pd.Series(chunk_targets)
            ).to_numpy()
            is_match = lcs_lengths >= min_lcs
            matches.extend(
                zip(
                    chunk_texts[is_match],
                    chunk_targets[is_match],
                    lcs_lengths[is_match].tolist(),
                    strict=True,
                )
            )

    for text_ids, target_ids in _generate_candidates(
        _to_code_points(text_values),
        _to_code_points(target_values),
        tag_positions,
        max_targets,
        hot_masks,
    ):
        passes_prefilter = (
            np.bitwise_count(text_bitmasks[text_ids] ^ target_bitmasks[target_ids])
            <= max_indels
        )
        pending_pairs.append(
            text_ids[passes_prefilter] * len(target_values)
            + target_ids[passes_prefilter]
        )
        if (pending_count := pending_count + len(pending_pairs[-1])) > _PAIRS_AT_ONCE:
            score_pending_pairs()
            pending_pairs, pending_count = [], 0
    if pending_count:
        score_pending_pairs()
    hot_rows = [(text, None, 0) for text in text_values[hot_masks[0]]] + [
        (None, target, 0) for target in target_values[hot_masks[1]]
    ]
    return pd.DataFrame(
        [*dict.fromkeys(matches), *hot_rows], columns=["text", "target", "common"]
    )


def _generate_candidates(
    text_code_points: np.ndarray,
    target_code_points: np.ndarray,
    tag_positions: TagPositions,
    max_targets: int,
    hot_masks: tuple[np.ndarray, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of texts and targets that share a signature. For hot signatures, set ``hot_masks`` instead."""
    num_texts = text_code_points.shape[1]
    num_targets = target_code_points.shape[1]
    for text_patterns, target_patterns in tag_positions:
        for build_patterns in _iter_chunks(
            target_patterns, _SIGNATURES_AT_ONCE // num_targets
        ):
            num_bits = (4 * len(build_patterns) * num_targets).bit_length()
            target_hashes = _hash_signatures(
                target_code_points, build_patterns, num_bits
            )
            bucket_sizes = np.bincount(target_hashes, minlength=2**num_bits)
            sorted_target_ids = target_hashes.argsort() % num_targets
            bucket_ends = bucket_sizes.cumsum()
            is_occupied = bucket_sizes > 0
            is_hot_bucket = np.zeros(2**num_bits, bool)
            for probe_patterns in _iter_chunks(
                text_patterns, _SIGNATURES_AT_ONCE // num_texts
            ):
                probe_hashes = _hash_signatures(
                    text_code_points, probe_patterns, num_bits
                )
                for hits in _iter_chunks(
                    np.flatnonzero(is_occupied[probe_hashes]), _HITS_AT_ONCE
                ):
                    text_ids = hits % num_texts
                    buckets = probe_hashes[hits]
                    match_counts = bucket_sizes[buckets]
                    exceeds_limit = match_counts > max_targets
                    hot_masks[0][text_ids[exceeds_limit]] = is_hot_bucket[
                        buckets[exceeds_limit]
                    ] = True
                    match_counts[exceeds_limit] = 0
                    offsets = np.repeat(
                        bucket_ends[buckets] - match_counts.cumsum(), match_counts
                    ) + np.arange(match_counts.sum())
                    yield np.repeat(text_ids, match_counts), sorted_target_ids[offsets]
            hot_masks[1][
                np.flatnonzero(is_hot_bucket[target_hashes]) % num_targets
            ] = True


def _to_code_points(texts: np.ndarray) -> np.ndarray:
    """Convert equal-length texts to a matrix of code points with one row per character position."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(
        len(texts), -1
    )
    return np.ascontiguousarray(code_points.T, np.uint64)


def _hash_signatures(
    code_points: np.ndarray, patterns: np.ndarray, num_bits: int
) -> np.ndarray:
    """Hash every text to ``num_bits`` bits per pattern, in pattern order. A collision only adds a pair to score."""
    hashes = np.zeros((len(patterns), code_points.shape[1]), np.uint64)
    for positions in patterns.T:
        hashes += code_points[positions]
        hashes *= _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64).ravel()


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    size = max(size, 1)
    return (values[start : start + size] for start in range(0, len(values), size))
