"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) of suffixes, partitioning all unsorted ranges at once."""

import numpy as np

from foreshock.llm.batches import sizes_to_offsets

TOKEN_BYTES = 8


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position, as little-endian integers."""
    return np.ndarray((max(len(data) - TOKEN_BYTES + 1, 0),), "<u8", data, strides=(1,))


def rank_suffixes(data: np.ndarray, starts: np.ndarray, prefix_len: int) -> np.ndarray:
    """Rank the suffixes of ``data`` at ``starts`` by their first ``prefix_len`` bytes.

    A suffix's rank is the number of smaller suffixes, so the result is the inverse suffix array with ties sharing a
    rank. ``prefix_len`` must be at least ``TOKEN_BYTES``. Each range is partitioned three ways around a pivot token at
    the range's current depth, and only the equal partition advances to the next token.
    """
    tokens = sliding_uint64_view(data)
    ranks = np.zeros(len(starts), np.int64)
    rng = np.random.default_rng(0)
    # Unsorted ranges are contiguous in ``suffixes`` and ``keys``; ``base_ranks`` holds each one's offset in the final order.
    suffixes = np.arange(len(starts))
    keys = tokens[starts].byteswap()
    base_ranks = np.array([0])
    sizes = np.array([len(starts)])
    depths = np.array([0])
    while len(suffixes):
        range_starts = sizes_to_offsets(sizes)[:-1]
        pivots = np.repeat(
            keys[range_starts + (sizes * rng.random()).astype(np.int64)], sizes
        )
        is_less, is_greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, range_starts, dtype=np.int64)
            for mask in (is_less, is_greater)
        )
        n_equal = sizes - n_less - n_greater
        partitions = [
            (is_less, base_ranks, n_less, depths),
            (is_greater, base_ranks + n_less + n_equal, n_greater, depths),
            (
                ~(is_less | is_greater),
                base_ranks + n_less,
                n_equal,
                depths + TOKEN_BYTES,
            ),
        ]
        pending = []
        for members, base_rank, size, depth in partitions:
            members = np.flatnonzero(members)
            is_unsorted = (size > 1) & (depth < prefix_len)
            pending_mask = np.repeat(is_unsorted, size)
            sorted_ranges = np.flatnonzero(~is_unsorted)
            unsorted_ranges = np.flatnonzero(is_unsorted)
            ranks[suffixes[members[~pending_mask]]] = np.repeat(
                base_rank[sorted_ranges], size[sorted_ranges]
            )
            pending.append(
                (
                    members[pending_mask],
                    base_rank[unsorted_ranges],
                    size[unsorted_ranges],
                    depth[unsorted_ranges],
                )
            )
        members, base_ranks, sizes, depths = map(
            np.concatenate, zip(*pending, strict=True)
        )
        suffixes, keys = suffixes[members], keys[members]
        equal_members, _, size, depth = pending[-1]
        if len(equal_members):
            # The last token may overlap the previous one, which is safe because those bytes are known to be equal.
            key_offsets = np.repeat(np.minimum(depth, prefix_len - TOKEN_BYTES), size)
            keys[-len(equal_members) :] = tokens[
                starts[suffixes[-len(equal_members) :]] + key_offsets
            ].byteswap()
    return ranks
