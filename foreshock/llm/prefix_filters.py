"""Prefix filtering with multiple global orderings (Rong et al., 2013) and verification of the candidate pairs.

Two sets that meet the similarity threshold share most of their shingles. Under any global ordering, their first common
shingle must therefore be among the first few of each set: its *prefix*. Dissimilar sets may share a prefix shingle by
chance, but rarely under all of several orderings. Shingles unique to one document sort first in every ordering. They
cannot match, so they are not stored and only count toward the prefix length. For most documents they fill the entire
prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foreshock.llm.batches import Ragged
from foreshock.llm.shingles import splitmix64_mix
from foreshock.llm.union_find import UnionFind

PREFIX_SCHEMA = pa.schema(
    [
        *[
            (name, pa.int64())
            for name in ("node", "n_shingles", "copies", "family", "needed")
        ],
        *[(name, pa.binary()) for name in ("probes", "shingles", "in_prefixes")],
    ]
)

# Each extra prefix shingle guarantees one more common shingle for a true match, which prunes most false positives.
_SHINGLES_PER_EXTRA_PROBE = 32
_WORD_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class PrefixFilters:
    """Prefix filters for a Jaccard similarity threshold of ``percent``.

    ``orders`` is the number of global orderings. The first is by frequency and the others are by hash.
    """

    percent: int
    orders: int

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.orders <= 8):
            raise ValueError(
                "The threshold must be from 1 to 100 percent, and the orders from 1 to 8."
            )

    def with_prefixes(
        self, sets: pa.Table, shared_shingles: Ragged, frequencies: Ragged
    ) -> pa.Table:
        """Return ``PREFIX_SCHEMA`` rows for the sets with enough shared shingles to reach the threshold.

        ``in_prefixes`` is a one-byte mask per shingle, with one bit per ordering. ``probes`` is the first ordering's
        prefix, extended so that a matching pair shares at least the smaller of its two ``needed`` counts. ``family`` is
        the first of the most frequent shingles in that prefix, and is the same for most near duplicates.
        """
        min_overlaps = -(-sets["n_shingles"].to_numpy() * self.percent // 100)
        eligible_indices = np.flatnonzero(shared_shingles.sizes >= min_overlaps)
        rows = []
        for index, row in zip(
            eligible_indices, sets.take(eligible_indices).to_pylist(), strict=True
        ):
            shingles, first_indices = np.unique(
                shared_shingles[index], return_index=True
            )
            prefix_length = len(shingles) - min_overlaps[index] + 1
            if prefix_length < 1:
                continue
            shingle_freqs = frequencies[index][first_indices]
            rarest_first = np.argsort(shingle_freqs, kind="stable")
            in_prefixes = np.zeros(len(shingles), np.uint8)
            for order in range(self.orders):
                ranked = (
                    np.argpartition(splitmix64_mix(shingles + order), prefix_length - 1)
                    if order
                    else rarest_first
                )
                in_prefixes[ranked[:prefix_length]] |= 1 << order
            required_matches = 1 + min_overlaps[index] // _SHINGLES_PER_EXTRA_PROBE
            prefix_fields = {
                "family": shingles.view(np.int64)[
                    np.argmax(
                        shingle_freqs == shingle_freqs[rarest_first[prefix_length - 1]]
                    )
                ],
                "needed": required_matches,
                "probes": shingles[
                    rarest_first[: prefix_length + required_matches - 1]
                ].tobytes(),
                "shingles": shingles.tobytes(),
                "in_prefixes": in_prefixes.tobytes(),
            }
            rows.append(row | prefix_fields)
        return pa.Table.from_pylist(rows, PREFIX_SCHEMA)

    def candidates(
        self, sets: pa.RecordBatch, join_sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs from different ``join_sides`` that pass the length filter and every prefix filter."""
        sizes = sets["n_shingles"].to_numpy()
        is_large_enough = 100 * sizes[:, None] >= self.percent * sizes
        is_candidate = (
            is_large_enough & is_large_enough.T & (join_sides[:, None] < join_sides)
        )
        for prefixes in self._prefixes(sets):
            if not is_candidate.any():
                break
            is_candidate &= _find_prefix_overlaps(prefixes)
        return np.nonzero(is_candidate)

    def link(
        self,
        sets: pa.RecordBatch,
        join_sides: np.ndarray,
        union_find: UnionFind,
        verify_all: bool,
    ) -> np.ndarray:
        """Verify candidate pairs, union the matches, and return the total ``copies`` each row was found to match.

        Pairs already connected in ``union_find`` are skipped unless ``verify_all`` is set.
        """
        link_counts = np.zeros(len(sets), np.int64)
        pairs = np.stack(self.candidates(sets, join_sides))
        if not pairs.size:
            return link_counts
        sizes = sets["n_shingles"].to_numpy()
        copies = sets["copies"].to_numpy()
        bitsets = _encode_shared_shingle_bitsets(
            Ragged.of_bytes(sets["shingles"], np.uint64)
        )
        batch_size = _WORD_BATCH_SIZE // bitsets.shape[1] + 1
        for start in range(0, pairs.shape[1], batch_size):
            batch = pairs[:, start : start + batch_size]
            left, right = (
                batch
                if verify_all
                else batch[:, union_find.may_be_apart(*union_find.nodes[batch])]
            )
            overlaps = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
                axis=1, dtype=np.int64
            )
            meets_threshold = 100 * overlaps >= self.percent * (
                sizes[left] + sizes[right] - overlaps
            )
            left = left[meets_threshold]
            right = right[meets_threshold]
            union_find.unite(union_find.nodes[left], union_find.nodes[right])
            np.add.at(
                link_counts, np.append(left, right), copies[np.append(right, left)]
            )
        return link_counts

    def _prefixes(self, sets: pa.RecordBatch) -> Iterator[Ragged]:
        shingles = Ragged.of_bytes(sets["shingles"], np.uint64)
        in_prefixes = Ragged.of_bytes(sets["in_prefixes"])
        return (
            shingles.where(in_prefixes.values & 1 << order > 0)
            for order in range(self.orders)
        )


def _build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
) -> np.ndarray:
    bits = np.zeros((num_rows, num_columns // 64 + 1), "<u8")
    np.bitwise_or.at(
        bits.ravel(),
        rows * bits.shape[1] + columns // 64,
        1 << (columns % 64).astype(np.uint64),
    )
    return bits


def _find_prefix_overlaps(prefixes: Ragged) -> np.ndarray:
    """Return a boolean matrix of which non-empty ``prefixes`` share a shingle, using a bitmap inverted index."""
    unique_shingles, shingle_ids = np.unique(prefixes.values, return_inverse=True)
    inverted_index = _build_bit_matrix(
        shingle_ids, prefixes.owners, len(unique_shingles), len(prefixes)
    )
    overlap_bits = np.bitwise_or.reduceat(
        inverted_index[shingle_ids], prefixes.offsets[:-1]
    )
    return np.unpackbits(
        overlap_bits.view(np.uint8), axis=1, count=len(prefixes), bitorder="little"
    ).view(bool)


def _encode_shared_shingle_bitsets(sets: Ragged) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in more than one set."""
    _, shingle_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    columns = np.cumsum(frequencies > 1)
    is_shared = frequencies[shingle_ids] > 1
    return _build_bit_matrix(
        sets.owners[is_shared],
        columns[shingle_ids[is_shared]] - 1,
        len(sets),
        columns[-1],
    )
