"""Compact shuffle format for suffixes: runs of consecutive suffixes that share a minimizer.

Suffixes are compared on their first ``width`` bytes only, called the *window*. The *minimizer* of a window is its
``MINIMIZER_BYTES``-byte substring with the smallest hash (Roberts et al., 2004). Equal windows have equal minimizers,
and adjacent windows usually share one, so a run of about eighteen 50-byte windows is shuffled as just 67 bytes.

Across buckets, suffixes are ordered by minimizer, then window, then document id.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foreshock.llm.batches import Ragged, sizes_to_offsets, concat_ranges
from foreshock.llm.multikey import TOKEN_BYTES, rank_suffixes, sliding_uint64_view

MINIMIZER_BYTES = 2 * TOKEN_BYTES
# Run header: the document, the run's offset in it, the run's length, and the minimizer's offset in the run ("lead").
HEADER_DTYPE = np.dtype(
    [
        ("_id", "<i8"),
        ("_variant", "<i8"),
        ("start", "<i4"),
        ("size", "<i2"),
        ("lead", "<i2"),
    ]
)

_CODEC = "zstd"
_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def sort_key_dtype(width: int) -> np.dtype:
    return np.dtype(f"S{MINIMIZER_BYTES + width + 8}")


@dataclass(frozen=True)
class Runs:
    """Runs of windows. ``heads`` holds each run's header and ``at`` the offset of its bytes in ``data``."""

    heads: np.ndarray
    at: np.ndarray
    data: np.ndarray
    width: int

    @classmethod
    def of_texts(
        cls, texts: Ragged, ids: np.ndarray, variants: np.ndarray, width: int
    ) -> "Runs":
        """Split the texts into runs so that every window belongs to exactly one run."""
        data = np.pad(texts.values, (0, 2 * width))
        changes, minimizer_starts = _find_minimizer_changes(
            data, len(texts.values), width
        )
        past_last_window = np.maximum(texts.offsets[1:] - width + 1, texts.offsets[:-1])
        bounds = np.sort(np.concatenate([changes, texts.offsets, past_last_window]))
        rows = (
            np.minimum(np.searchsorted(texts.offsets, bounds[:-1], "right"), len(texts))
            - 1
        )
        is_valid = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < past_last_window[rows])
        starts = bounds[:-1][is_valid]
        rows = rows[is_valid]
        headers = np.empty(len(starts), HEADER_DTYPE)
        headers["_id"], headers["_variant"], headers["start"] = (
            ids[rows],
            variants[rows],
            starts - texts.offsets[rows],
        )
        headers["size"] = np.diff(bounds)[is_valid] + width - 1
        headers["lead"] = (
            minimizer_starts[np.searchsorted(changes, starts, "right") - 1] - starts
        )
        return cls(headers, starts, data, width)

    @classmethod
    def of_key(cls, key: bytes, width: int) -> "Runs":
        """Decode a sort key into a run containing that single suffix."""
        window = Ragged(
            np.frombuffer(key, np.uint8, width, MINIMIZER_BYTES), np.array([0, width])
        )
        return cls.of_texts(
            window, np.array([int.from_bytes(key[-8:]) - 2**63]), np.array([0]), width
        )

    @classmethod
    def unpack(cls, blocks: Iterable[tuple[bytes, bytes]], width: int) -> "Runs":
        decoded = [
            (unpack_headers(headers), _decompress(text)) for headers, text in blocks
        ]
        headers = np.concatenate(
            [np.empty(0, HEADER_DTYPE), *(headers for headers, _ in decoded)]
        )
        data = np.concatenate(
            [*(text for _, text in decoded), np.zeros(2 * width, np.uint8)]
        )
        return cls(headers, sizes_to_offsets(headers["size"])[:-1], data, width)

    def pack(self) -> tuple[bytes, bytes]:
        max_run_size = 2 * self.width - MINIMIZER_BYTES
        in_run = np.arange(max_run_size, dtype=np.int16) < self.heads["size"][:, None]
        return pack_headers(self.heads), _compress(
            self._bytes(self.at, max_run_size)[in_run]
        )

    def __len__(self) -> int:
        return len(self.at)

    def take(self, indices: np.ndarray) -> "Runs":
        return replace(self, heads=self.heads.take(indices), at=self.at[indices])

    def where(self, mask: np.ndarray) -> "Runs":
        return self.take(np.flatnonzero(mask))

    def split(self, n_splits: int) -> Iterator["Runs"]:
        for headers, starts in zip(
            np.array_split(self.heads, n_splits),
            np.array_split(self.at, n_splits),
            strict=True,
        ):
            yield replace(self, heads=headers, at=starts)

    def single_windows(self) -> "Runs":
        window_counts = self.heads["size"] - self.width + 1
        window_offsets = concat_ranges(0, window_counts)
        windows = self.take(np.repeat(np.arange(len(self)), window_counts))
        windows.heads["start"] += window_offsets
        windows.heads["lead"] -= window_offsets
        windows.heads["size"] = self.width
        return replace(windows, at=windows.at + window_offsets)

    def keys(self) -> np.ndarray:
        """Return the sort key of each run's first window as a row of bytes."""
        ids = (
            (self.heads["_id"].astype(np.uint64) ^ np.uint64(2**63))
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        return np.hstack([self._leads(), self._bytes(self.at, self.width), ids])

    def settle_copies(self) -> tuple["Runs", np.ndarray]:
        """Drop runs that also occur in full under a smaller id. Return the remaining runs and the dropped headers.

        This acts as a map-side combine: a passage shared by many of these documents is shuffled only once.
        """
        tokens = sliding_uint64_view(self.data)
        sizes = self.heads["size"]
        edge_hashes = tokens[self.at] * _ODD + tokens[self.at + sizes - TOKEN_BYTES]
        hashes = edge_hashes * _OTHER_ODD + tokens[self.at + self.heads["lead"]]
        order = np.argsort(hashes)
        hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
        order = order[np.union1d(hash_matches, hash_matches + 1)]
        order = order[np.lexsort((self.heads["_id"][order], hashes[order]))]
        canonical = order[np.searchsorted(hashes[order], hashes[order])]
        is_duplicate = (self.heads["_id"][order] > self.heads["_id"][canonical]) & (
            sizes[order] == sizes[canonical]
        )
        for offset in range(0, 2 * self.width - MINIMIZER_BYTES, TOKEN_BYTES):
            clamped_offsets = np.minimum(offset, sizes[order] - TOKEN_BYTES)
            is_duplicate &= (
                tokens[self.at[order] + clamped_offsets]
                == tokens[self.at[canonical] + clamped_offsets]
            )
        duplicates = order[is_duplicate]
        return self.take(np.delete(np.arange(len(self)), duplicates)), self.heads.take(
            np.sort(duplicates)
        )

    def deal(self, splitters: np.ndarray) -> Iterator[tuple[int, "Runs"]]:
        """Range-partition the runs, yielding ``(bucket, runs)``. A bucket id counts the sorted ``splitters`` below it.

        A run stays intact unless it shares its minimizer with a splitter, in which case each of its windows is
        partitioned by its full key. This spreads a hot minimizer or window (one frequent enough to be sampled) over as
        many buckets as it needs.
        """
        splitter_minimizers = splitters.astype(f"S{MINIMIZER_BYTES}")
        minimizers = self._leads().view(splitter_minimizers.dtype).ravel()
        buckets = np.searchsorted(splitter_minimizers, minimizers)
        is_tied = (np.append(splitter_minimizers, b"")[buckets] == minimizers) & (
            buckets < len(splitters)
        )
        windows = self.where(is_tied).single_windows()
        window_buckets = np.searchsorted(
            splitters, windows.keys().view(splitters.dtype).ravel()
        )
        # Assign exploded runs to a sentinel bucket past the last one; filtering them out would copy all the other runs.
        sentinel = len(splitters) + 1
        buckets = np.concatenate(
            [np.where(is_tied, sentinel, buckets), window_buckets]
        ).astype(np.uint16)
        runs = replace(
            self,
            heads=np.concatenate([self.heads, windows.heads]),
            at=np.append(self.at, windows.at),
        )
        by_bucket = Ragged(
            np.argsort(buckets, kind="stable"), sizes_to_offsets(np.bincount(buckets))
        )
        for bucket in np.flatnonzero(by_bucket.sizes[:sentinel]):
            yield int(bucket), runs.take(by_bucket[bucket])

    def repeated(self) -> np.ndarray:
        """Return headers covering exactly the windows that also occur in these runs under a smaller id."""
        remaining, duplicate_headers = self.settle_copies()
        windows = remaining._sharing_a_core().single_windows()
        ranks = rank_suffixes(self.data, windows.at, self.width)
        ids = windows.heads["_id"]
        return np.concatenate(
            [duplicate_headers, windows.where(ids > _min_id_by_rank(ranks, ids)).heads]
        )

    def _sharing_a_core(self) -> "Runs":
        """Filter out runs that cannot match, sorting only two suffixes per run instead of all of them.

        At least half of a window's non-minimizer bytes lie on one side of the minimizer. Extending the minimizer by
        that half to the left and to the right gives a run's two *cores*, and equal windows share at least one core.
        """
        half = (self.width - MINIMIZER_BYTES) // 2
        offsets = self.heads["lead"]
        left = np.flatnonzero(offsets >= half)
        right = np.flatnonzero(offsets + MINIMIZER_BYTES + half <= self.heads["size"])
        run_indices = np.concatenate([left, right])
        core_starts = np.concatenate(
            [self.at[left] + offsets[left] - half, self.at[right] + offsets[right]]
        )
        ranks = rank_suffixes(self.data, core_starts, MINIMIZER_BYTES + half)
        ids = self.heads["_id"][run_indices]
        is_shared = (
            np.bincount(ranks[ids > _min_id_by_rank(ranks, ids)], minlength=len(ranks))
            > 0
        )
        return self.where(
            np.bincount(run_indices[is_shared[ranks]], minlength=len(self)) > 0
        )

    def _leads(self) -> np.ndarray:
        return self._bytes(self.at + self.heads["lead"], MINIMIZER_BYTES)

    def _bytes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return sliding_window_view(self.data, length)[starts]


def pack_headers(headers: np.ndarray) -> bytes:
    """Byte-transpose and compress the headers. Most byte positions barely vary, so transposing compresses better."""
    return _compress(
        headers.view(np.uint8).reshape(-1, HEADER_DTYPE.itemsize).T.ravel()
    )


def unpack_headers(packed: bytes) -> np.ndarray:
    return (
        _decompress(packed)
        .reshape(HEADER_DTYPE.itemsize, -1)
        .T.ravel()
        .view(HEADER_DTYPE)
    )


def _compress(data: np.ndarray) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, _CODEC, asbytes=True)


def _decompress(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), _CODEC, asbytes=True),
        np.uint8,
    )


def _min_id_by_rank(ranks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ranks, np.ascontiguousarray(ids))
    return min_ids[ranks]


def _find_minimizer_changes(
    data: np.ndarray, n_windows: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices among the first ``n_windows`` windows where the minimizer changes, and where each starts."""
    tokens = sliding_uint64_view(data)
    n_candidates = width - MINIMIZER_BYTES + 1
    positions = np.arange(_WINDOW_BATCH_SIZE + n_candidates, dtype=np.uint64)
    changes = [np.empty(0, np.int64)]
    minimizer_starts = [np.empty(0, np.int64)]
    previous = -1
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        hashes = (
            tokens[
                start : min(start + _WINDOW_BATCH_SIZE, n_windows)
                + n_candidates
                - 1
                + TOKEN_BYTES
            ]
            * _ODD
        )
        hashes ^= hashes >> np.uint64(32)
        # Pack the position into the low bits so the minimum hash also gives its position and ties go to the leftmost.
        min_hashes = (
            hashes[:-TOKEN_BYTES] * _OTHER_ODD + hashes[TOKEN_BYTES:]
        ) & ~_POSITION_MASK
        min_hashes |= positions[: len(min_hashes)]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        min_positions = (min_hashes & _POSITION_MASK).view(np.int64) + start
        changed = np.flatnonzero(np.diff(min_positions, prepend=previous) != 0)
        changes.append(changed + start)
        minimizer_starts.append(min_positions[changed])
        previous = min_positions[-1]
    return np.concatenate(changes), np.concatenate(minimizer_starts)
