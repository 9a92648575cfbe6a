"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once.

The library spends microseconds on every word. Tokenizers that pre-tokenize text into words encode each word
independently, so for those, texts are split at boundaries the tokenizer would use anyway and each worker caches the
token ids per segment. Other tokenizers receive whole texts. In both cases the ids match
``encode(text, add_special_tokens=False)``.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foreshock.llm.batches import (
    Ragged,
    is_ascii_whitespace,
    factorize_strings,
    sizes_to_offsets,
)

TOKENIZER_DIR = "TOKENIZER_DIR"
MAX_CACHE_BYTES = 64 * 2**20

# Split pattern of BPE vocabularies with end-of-word markers. Like the byte-level pattern, it never matches across a
# boundary returned by ``_cuts``.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTEXT_FREE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_ENCODE_BATCH_SIZE = 1024


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read the tokenizer JSON from ``directory`` (default ``$TOKENIZER_DIR``). It is sent to executors with tasks."""
    return (Path(directory or os.environ[TOKENIZER_DIR]) / filename).read_text(
        encoding="utf-8"
    )


def tokenize_texts(tokenizer_json: str, texts: pa.Array, end_id: int) -> Ragged:
    """Return each text's token ids followed by ``end_id``, as little-endian uint32. Null texts are treated as empty."""
    ids = _get_encoder(tokenizer_json).encode(Ragged.of_bytes(texts))
    return Ragged(
        np.insert(ids.values, ids.offsets[1:], end_id).astype("<u4"),
        ids.offsets + np.arange(len(ids) + 1),
    )


class Encoder:
    def __init__(self, tokenizer_json: str, memory_bytes: int = MAX_CACHE_BYTES):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.by_word = _encodes_words_independently(config)
        # An added token terminates the preceding text, so whitespace before it stays unsplit, just as it does before
        # more whitespace.
        added_token_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self.starts_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_token_lead_bytes]
        )
        self.memory_bytes = memory_bytes
        self.known = pa.table(
            {
                "part": pa.array([], pa.binary()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    def encode(self, texts: Ragged) -> Ragged:
        bounds = (
            _cuts(texts, self.starts_word) if self.by_word else np.unique(texts.offsets)
        )
        indices, unique_segments = factorize_strings(Ragged(texts.values, bounds))
        ids = self._recall(unique_segments).take(indices)
        token_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return Ragged(
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(bounds, texts.offsets)],
        )

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``segments`` via the cache. If it is full, evict all other entries."""
        matches = pc.index_in(self.known["part"], segments)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        uncached = segments.take(miss_indices)
        encoded = pa.table(
            {"part": uncached, "ids": self._ask_library(uncached.view(pa.string()))}
        )
        current = pa.concat_tables(
            [self.known.filter(matches.is_valid()), encoded]
        ).combine_chunks()
        self.known = (
            pa.concat_tables([self.known, encoded])
            if self.known.nbytes < self.memory_bytes
            else current
        )
        return (
            current["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_indices, miss_indices)))
        )

    def _ask_library(self, strings: pa.Array) -> pa.ChunkedArray:
        batches = (
            strings[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(strings), _ENCODE_BATCH_SIZE)
        )
        encoded = (
            self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            for batch in batches
        )
        dtype = self.known["ids"].type
        return pa.chunked_array(
            [
                pa.array([encoding.ids for encoding in batch], dtype)
                for batch in encoded
            ],
            dtype,
        )


def _cuts(texts: Ragged, starts_word: np.ndarray) -> np.ndarray:
    """Return the byte offsets of segment boundaries.

    A segment starts at each text, at the last whitespace character before a word, and at a period or comma that
    follows a lowercase letter.
    """
    data = texts.values
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    whitespace_indices = np.flatnonzero(is_ascii_whitespace(data[:-1]))
    is_split[whitespace_indices] = starts_word[data[whitespace_indices + 1]]
    # Don't split at a text's trailing whitespace: the byte after it belongs to the next text.
    last_indices = texts.offsets[1:][texts.sizes > 0] - 1
    is_split[last_indices[is_ascii_whitespace(data[last_indices])]] = False
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


_get_encoder = lru_cache(maxsize=1)(Encoder)


def _encodes_words_independently(config: dict) -> bool:
    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def splits_words(step: dict) -> bool:
        by_pattern = step == {
            "type": "Split",
            "pattern": {"Regex": _PRETOKENIZER_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return by_pattern or is_plain_byte_level(step) and step.get("use_regex", True)

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_split_safe(token: dict) -> bool:
        has_delimiter = any(
            character.isspace() or character in ".," for character in token["content"]
        )
        return not (
            has_delimiter or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    first_step, *other_steps = get_steps(config["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    return (
        splits_words(first_step)
        and all(map(is_plain_byte_level, other_steps))
        and all(
            step in _CONTEXT_FREE_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and (first_step["type"] == "Split" or not config["normalizer"])
        and all(map(is_split_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
