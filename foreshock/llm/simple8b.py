"""Simple-8b codec (Anh and Moffat, 2010): each 64-bit word has a 4-bit selector for how many ids its other 60 bits hold.

Each document is encoded in word-aligned blocks of ``BLOCK_SIZE`` ids. Each block records the offsets of its first word
and first escaped id, which allows both vectorized decoding of all blocks and random access to a single block. Ids of
``ESCAPE_VALUE`` or more, which would need a whole word, are written as ``ESCAPE_VALUE`` and stored separately.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foreshock.llm.batches import Ragged, sizes_to_offsets, concat_ranges

# Number of ids per word and the resulting bit width, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_VALUE = 60 // VALUES_PER_WORD
BLOCK_SIZE = 240
ESCAPE_VALUE = 2**30 - 1
OFFSETS_DTYPE = np.dtype([("word", "<u4"), ("escape", "<u4")])

_SELECTOR_SHIFT = np.uint64(60)


class EncodedIds(NamedTuple):
    """Per-document little-endian 64-bit ``words``, block offsets (``OFFSETS_DTYPE``) and escaped ids."""

    words: Ragged
    blocks: Ragged
    escapes: Ragged


def encode(ids: Ragged) -> EncodedIds:
    block_sizes = _block_sizes(ids.sizes)
    escape_indices = np.flatnonzero(ids.values >= ESCAPE_VALUE)
    # Zero-pad each block and append a sentinel too large to share a word, so that no word crosses a block boundary.
    padded = np.zeros((len(block_sizes.values) + 1, BLOCK_SIZE + 1), np.uint32)
    padded[:, BLOCK_SIZE] = ESCAPE_VALUE + 1
    padded[:-1][np.arange(BLOCK_SIZE + 1) < block_sizes.values[:, None]] = np.minimum(
        ids.values, ESCAPE_VALUE
    )
    values = padded.ravel()
    block_starts = (BLOCK_SIZE + 1) * np.arange(len(padded))

    selectors = _find_densest_selectors(values)
    is_word_start = np.zeros(len(values), bool)
    cursors = block_starts[:-1]
    ends = block_starts[:-1] + block_sizes.values
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + VALUES_PER_WORD[selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = selectors.astype("<u8") << _SELECTOR_SHIFT
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(BITS_PER_VALUE)) * BITS_PER_VALUE
    ):
        word_indices = np.flatnonzero(selectors == selector)
        words[word_indices] |= sliding_window_view(values, VALUES_PER_WORD[selector])[
            word_starts[word_indices]
        ] @ (1 << _bit_shifts(selector))

    word_offsets = np.searchsorted(word_starts, block_starts)
    escape_offsets = np.searchsorted(
        escape_indices, sizes_to_offsets(block_sizes.values)
    )
    offsets = np.empty(len(block_sizes.values), OFFSETS_DTYPE)
    for name, absolute_offsets in (("word", word_offsets), ("escape", escape_offsets)):
        offsets[name] = (
            absolute_offsets[:-1]
            - absolute_offsets[block_sizes.offsets[block_sizes.owners]]
        )
    return EncodedIds(
        Ragged(words, word_offsets[block_sizes.offsets]),
        Ragged(offsets, block_sizes.offsets),
        Ragged(
            ids.values[escape_indices].astype("<u4"),
            escape_offsets[block_sizes.offsets],
        ),
    )


def decode(encoded: EncodedIds, counts: np.ndarray) -> Ragged:
    """Decode the ids of all documents, given the number of ids in each as ``counts``."""
    word_offsets = (
        encoded.words.offsets[encoded.blocks.owners] + encoded.blocks.values["word"]
    )
    words_by_block = Ragged(
        encoded.words.values, np.append(word_offsets, len(encoded.words.values))
    )
    return Ragged(
        _decode_blocks(
            words_by_block, _block_sizes(counts).values, encoded.escapes.values
        ),
        sizes_to_offsets(counts),
    )


def decode_block(
    encoded: EncodedIds, row: int, count: int, block_index: int
) -> np.ndarray:
    """Decode one block of the document at ``row``, which has ``count`` ids in total, without reading other blocks."""
    words = encoded.words[row]
    offsets = encoded.blocks[row]
    words = words[
        offsets["word"][block_index] : np.append(offsets["word"], len(words))[
            block_index + 1
        ]
    ]
    size = np.array([min(count - block_index * BLOCK_SIZE, BLOCK_SIZE)])
    escapes = encoded.escapes[row][offsets["escape"][block_index] :]
    return _decode_blocks(Ragged(words, np.array([0, len(words)])), size, escapes)


def _decode_blocks(
    words_by_block: Ragged, sizes: np.ndarray, escapes: np.ndarray
) -> np.ndarray:
    words = words_by_block.values
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    value_offsets = sizes_to_offsets(VALUES_PER_WORD[selectors])
    positions = value_offsets[:-1] + np.repeat(
        BLOCK_SIZE * np.arange(len(sizes)) - value_offsets[words_by_block.offsets[:-1]],
        words_by_block.sizes,
    )
    padded = np.zeros(len(sizes) * BLOCK_SIZE, "<u4")
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(BITS_PER_VALUE)) * BITS_PER_VALUE
    ):
        word_indices = np.flatnonzero(selectors == selector)
        payloads = words[word_indices]
        starts = positions[word_indices]
        mask = np.uint64(2 ** int(BITS_PER_VALUE[selector]) - 1)
        for slot, shift in enumerate(_bit_shifts(selector)):
            padded[slot:][starts] = (payloads >> shift & mask).astype(np.uint32)
    ids = padded.reshape(-1, BLOCK_SIZE)[np.arange(BLOCK_SIZE) < sizes[:, None]]
    escape_indices = np.flatnonzero(ids == ESCAPE_VALUE)
    ids[escape_indices] = escapes[: len(escape_indices)]
    return ids


def _block_sizes(counts: np.ndarray) -> Ragged:
    num_blocks = -(-counts // BLOCK_SIZE)
    return Ragged(
        np.minimum(
            np.repeat(counts, num_blocks) - BLOCK_SIZE * concat_ranges(0, num_blocks),
            BLOCK_SIZE,
        ),
        sizes_to_offsets(num_blocks),
    )


def _bit_shifts(selector: int) -> np.ndarray:
    return (BITS_PER_VALUE[selector] * np.arange(VALUES_PER_WORD[selector])).astype(
        np.uint64
    )


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position. If a selector fits, all sparser ones do too."""
    selectors = np.full(len(values), len(VALUES_PER_WORD) - 1, np.uint8)
    window_max, window_size = values.copy(), 1
    for count, bits in zip(
        VALUES_PER_WORD[-2::-1], BITS_PER_VALUE[-2::-1], strict=True
    ):
        step, window_size = count - window_size, count
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = window_max < 2 ** int(bits)
        if not fits[: -BLOCK_SIZE - 2 + count].any():
            break
        selectors[: len(fits)] -= fits
    return selectors
