"""Hilbert curve encoding in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells`` as a row of bytes. Coordinates have ``bits`` bits, at most 8.

    When the grid is sorted lexicographically by these keys, consecutive cells are adjacent.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    coarse_levels = range(bits - 1, 0, -1)
    for level in coarse_levels:
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in coarse_levels:
        axes ^= (last_axis >> level & 1) * np.uint8((1 << level) - 1)
    return np.packbits(
        np.concatenate([axes >> level & 1 for level in reversed(range(bits))]), axis=0
    ).T
