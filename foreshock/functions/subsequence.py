"""Longest common subsequence (LCS) length, for which Spark has no built-in function."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64


def subsequence_length(first: str, second: str) -> int:
    """Compute the LCS length with the bit-vector algorithm of Crochemore et al. (2001).

    Each row of the dynamic programming table is encoded as one integer.
    """
    char_masks: dict[str, int] = {}
    for index, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << index
    row = full_mask = (1 << len(first)) - 1
    for character in second:
        matched = row & char_masks.get(character, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def subsequence_lengths(first: pd.Series, second: pd.Series) -> pd.Series:
    """Compute ``subsequence_length`` for each pair. Pairs that fit in a machine word, such as names, are vectorized."""
    first, second = first.to_numpy(object), second.to_numpy(object)
    sizes = np.array([[len(text) for text in side] for side in (first, second)], int)
    is_short = sizes.max(axis=0) <= _WORD_BITS
    lengths = np.zeros(len(first), np.int32)
    lengths[~is_short] = list(
        map(subsequence_length, first[~is_short], second[~is_short])
    )

    def to_code_points(
        texts: np.ndarray, text_sizes: np.ndarray, pad_value: int
    ) -> np.ndarray:
        code_points = (
            texts[is_short]
            .astype(f"U{_WORD_BITS}")
            .view(np.int32)
            .reshape(-1, _WORD_BITS)
        )
        return np.where(
            np.arange(_WORD_BITS) < text_sizes[is_short, None], code_points, pad_value
        )

    first_codes = to_code_points(first, sizes[0], -1)
    second_codes = to_code_points(second, sizes[1], -2)
    rows = np.full(len(first_codes), 2**_WORD_BITS - 1, np.uint64)
    for characters in second_codes.T[: sizes[1, is_short].max(initial=0)]:
        matched = rows & np.packbits(
            first_codes == characters[:, None], bitorder="little"
        ).view("<u8")
        rows = (rows + matched) | (rows - matched)
    lengths[is_short] = np.bitwise_count(~rows)
    return pd.Series(lengths)


def lcs_length(first: Column, second: Column) -> Column:
    """Return the LCS length in code points.

    The UDF is marked nondeterministic so that Spark does not evaluate it once for a filter and again for the output.
    """
    return F.pandas_udf(subsequence_lengths, "int").asNondeterministic()(first, second)
