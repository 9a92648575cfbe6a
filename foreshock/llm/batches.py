"""Helpers for processing Arrow batches of text with NumPy in chunks of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

CHUNK_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' ``PYTHONPATH``, in case it is not installed there."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain Arrow's peak memory while idle.
        pa.default_memory_pool().release_unused()

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, by: str = "text"
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to chunks holding about ``CHUNK_BYTES`` of column ``by``."""
    return map_batches(
        df,
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in split_batches(batches, by)
        ),
        schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", target_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks of similar size.

    A chunk can only be much larger than ``target_bytes`` if it contains a single oversized value.
    """
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch[by]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        offsets = sizes_to_offsets(row_bytes)
        split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_bytes) + 1)
        for start, end in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Concatenate consecutive batches up to ``max_bytes``. A batch above the limit is yielded on its own."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Batches, key: str, *value_columns: str
) -> Iterator[np.ndarray]:
    """Rebatch input sorted by ``key`` so that no key spans two batches.

    The selected columns must be longs. Each output batch is a uint64 array with one row per column.
    """
    carryover = np.empty((1 + len(value_columns), 0), np.uint64)
    for batch in filter(len, batches):
        columns = np.hstack(
            [
                carryover,
                [
                    batch[name].to_numpy().view(np.uint64)
                    for name in (key, *value_columns)
                ],
            ]
        )
        last_group_start = np.argmax(columns[0] == columns[0, -1])
        yield columns[:, :last_group_start]
        carryover = columns[:, last_group_start:]
    yield carryover


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """Ragged array of variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, column: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> "Ragged":
        """Build from the bytes of a string or binary column, viewed as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts``, which has one entry per value, within each row."""
        totals = np.zeros(
            (len(self), *amounts.shape[1:]),
            np.float64 if amounts.dtype.kind == "f" else np.int64,
        )
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def to_binary(self) -> pa.Array:
        offsets_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space or a control character from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets in ``texts.values`` of whitespace-delimited words, grouped by text, and their lengths."""
    is_word_byte = ~is_ascii_whitespace(texts.values)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def factorize_strings(strings: Ragged) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode byte strings, returning each string's integer code and the distinct strings indexed by code."""
    encoded = strings.to_binary().dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def factorize_words(texts: Ragged, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Apply ``factorize_strings`` to the words in ``texts``, using the ``lengths`` returned by ``find_words``."""
    return factorize_strings(
        Ragged(
            texts.values[~is_ascii_whitespace(texts.values)], sizes_to_offsets(lengths)
        )
    )
