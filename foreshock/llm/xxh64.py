"""Vectorized XXH64 over many short slices of one buffer, following the published xxHash specification."""

import numpy as np
from xxhash import xxh64_intdigest

from foreshock.llm.batches import Ragged, sizes_to_offsets

# The five XXH64 prime constants.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32
# At this length and above, calling the xxhash library per slice is faster than the vectorized passes.
_LONG_INPUT_BYTES = 128


def xxh64(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each slice of ``data``. Equal-length slices take the same steps and are batched."""
    padded = data + bytes(8)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    buckets = np.minimum(lengths, _LONG_INPUT_BYTES).astype(np.uint8)
    by_length = Ragged(
        np.argsort(buckets, kind="stable"),
        sizes_to_offsets(np.bincount(buckets, minlength=_LONG_INPUT_BYTES + 1)),
    )
    hashes = np.empty(len(starts), "<u8")
    for length in np.flatnonzero(by_length.sizes[:_LONG_INPUT_BYTES]).tolist():
        hashes[by_length[length]] = _hash_fixed_length(
            lanes, starts[by_length[length]], length, seed
        )
    for row in by_length[_LONG_INPUT_BYTES]:
        hashes[row] = xxh64_intdigest(
            data[starts[row] : starts[row] + lengths[row]], seed
        )
    return hashes


def _hash_fixed_length(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash slices of equal length. ``lanes`` holds the 64-bit word that starts at each byte offset."""

    def to_uint64(value: int) -> np.ndarray:
        return np.array([value % 2**64], np.uint64)

    stripes_end = length - length % _STRIPE_BYTES
    lanes_end = length - length % 8
    state = to_uint64(seed + _P5)
    if stripes_end:
        accumulators = [
            to_uint64(seed + initial) for initial in (_P1 + _P2, _P2, 0, -_P1)
        ]
        for offset in range(0, stripes_end, 8):
            accumulators[offset // 8 % 4] = _round(
                accumulators[offset // 8 % 4], lanes[offset:][starts]
            )
        state = sum(
            _rotate_left(acc, bits)
            for acc, bits in zip(accumulators, (1, 7, 12, 18), strict=True)
        )
        for acc in accumulators:
            state = (state ^ _round(0, acc)) * _P1 + _P4
    state += length
    for offset in range(stripes_end, lanes_end, 8):
        state = _rotate_left(state ^ _round(0, lanes[offset:][starts]), 27) * _P1 + _P4
    if length - lanes_end >= 4:
        state = (
            _rotate_left(state ^ (lanes[lanes_end:][starts] & 0xFFFFFFFF) * _P1, 23)
            * _P2
            + _P3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ (lanes[offset:][starts] & 0xFF) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _round(acc: np.ndarray | int, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lanes * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
