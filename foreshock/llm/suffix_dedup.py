"""Exact substring deduplication against earlier documents, using a range-partitioned suffix sort.

1. Suffixes are sampled uniformly over all bytes and sorted in Spark. Every ``_OVERSAMPLING``-th becomes a splitter.
2. Every suffix of every text is assigned to the bucket between two splitters by its minimizer (see ``suffix_runs``).
   A task writes to at most ``fan_out`` ranges, and neither a task nor the driver holds more splitters than that.
   With the defaults, one shuffle covers all buckets for 64 GiB of text, and two levels cover 1 PiB.
3. Each bucket is sorted with multikey quicksort, which makes equal suffixes adjacent.
4. Equal suffixes can straddle a bucket boundary because ids break ties. A splitter is the last suffix of the preceding
   bucket, so each bucket detects matches across the boundary by sorting its lower splitter with its own suffixes.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Ragged,
    split_batches,
    coalesce_batches,
    map_batches,
    map_chunks,
)
from foreshock.llm.corpus import DOC_KEY_COLUMNS, add_document_key, stored
from foreshock.llm.suffix_runs import (
    MINIMIZER_BYTES,
    Runs,
    sort_key_dtype,
    pack_headers,
    unpack_headers,
)
from foreshock.operators.ordering import add_row_numbers

_OVERSAMPLING = 32
_MAX_WINDOW_BYTES = 4096
_SIZE_BITS = 16
_TEXT_PER_BLOCK = 2048
_MOST_TEXT_AT_ONCE = 16 * 2**20
_REPEATS_PER_BLOCK = 512
_BLOCK_BATCH_SIZE = 2048
# A block holds runs destined for the range starting at ``bucket``. Blocks without text hold already resolved duplicates.
_BLOCK_DDL = "bucket long, part long, heads binary, text binary"
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "part": pa.int64(),
        "heads": pa.binary(),
        "text": pa.binary(),
    }
)
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, length: long>>, kept binary, text string"


class ShuffleLevel(NamedTuple):
    """One shuffle into ``fan_out`` ranges of ``span`` buckets, with each range split into ``parts`` sub-partitions."""

    fan_out: int
    span: int
    parts: int


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 4 * 2**20,
    fan_out: int = 2**14,
    whole_row: bool = False,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, the ``kept``
    bytes, and the remaining ``text``, which also drops partially removed characters so that it stays valid UTF-8. With
    ``whole_row``, ``corpus.restore_input_columns`` recovers the input columns with the updated text; otherwise they are
    ignored. Each bucket sorts the suffixes of about ``bucket_bytes`` of text. Neither ``bucket_bytes`` nor ``fan_out``
    affects the result.

    Long texts are not truncated, and null texts are treated as empty. Rows with the same id, identical or not, are not
    deduplicated against each other. Rows with a null id are excluded from matching and left unchanged. Empty input
    produces empty output.
    """
    if (
        not MINIMIZER_BYTES <= min_bytes <= _MAX_WINDOW_BYTES
        or not 2 <= fan_out < 2**16
    ):
        raise ValueError(
            f"min_bytes must be from {MINIMIZER_BYTES} to {_MAX_WINDOW_BYTES}, and fan_out from 2 to 65535."
        )
    keyed_df = add_document_key(documents, whole_row)
    texts_df = keyed_df.where(F.col("doc_id").isNotNull()).select(
        *DOC_KEY_COLUMNS, F.col("text").cast("binary").alias("text")
    )
    spans_df = _find_duplicate_spans(texts_df, min_bytes, bucket_bytes, fan_out)
    doc_spans_df = stored(
        spans_df.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_set("stretch").alias("stretches")
        ),
        "repeats",
    )
    schema = ", ".join(
        [
            "doc_id long",
            _REMOVAL_SCHEMA,
            *[keyed_df.drop(*DOC_KEY_COLUMNS, "doc_id", "text").schema.toDDL()]
            * whole_row,
        ]
    )
    return map_chunks(
        keyed_df.join(doc_spans_df, DOC_KEY_COLUMNS, "left").drop(*DOC_KEY_COLUMNS),
        _remove_chunk_duplicates,
        schema,
    )


def plan_shuffle_levels(
    num_buckets: int, bucket_bytes: int, max_fan_out: int
) -> list[ShuffleLevel]:
    """Plan the fewest shuffle levels that cover ``num_buckets``, using the smallest sufficient fan-out for all levels."""
    depth = 1
    while max_fan_out**depth < num_buckets:
        depth += 1
    fan_out = next(
        candidate
        for candidate in range(2, max_fan_out + 1)
        if candidate**depth >= num_buckets
    )
    buckets_per_part = -(-_shuffle_batch_bytes(fan_out, bucket_bytes) // bucket_bytes)
    spans = [fan_out**levels_below for levels_below in reversed(range(depth))]
    return [ShuffleLevel(fan_out, span, -(-span // buckets_per_part)) for span in spans]


def _shuffle_batch_bytes(fan_out: int, min_batch_bytes: int) -> int:
    """Return the bytes of text a task partitions at once. Small blocks compress poorly; large batches use more memory."""
    return max(min_batch_bytes, min(fan_out * _TEXT_PER_BLOCK, _MOST_TEXT_AT_ONCE))


def _find_duplicate_spans(
    texts_df: DataFrame, width: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``stretch``, a span to remove with its start and size packed into one long."""
    splitters = _compute_splitters(texts_df, width, bucket_bytes)
    num_buckets = splitters.count() + 1
    levels = plan_shuffle_levels(num_buckets, bucket_bytes, fan_out)
    top_level_splitters = b"".join(
        row.keys for row in _group_splitters_by_range(splitters, levels[0]).collect()
    )
    # Sort so that retries are deterministic: which duplicates a task resolves locally depends on its row order.
    blocks = map_batches(
        texts_df.sortWithinPartitions(*DOC_KEY_COLUMNS),
        partial(_partition_texts, width, levels[0], top_level_splitters),
        _BLOCK_DDL,
    )

    def apply_per_part(
        func: partial, splitters_df: DataFrame, schema: str
    ) -> DataFrame:
        return (
            blocks.groupBy("bucket", "part")
            .cogroup(splitters_df.groupBy("bucket", "part"))
            .applyInArrow(func, schema)
        )

    for parent_level, level in pairwise(levels):
        part = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(parent_level.parts - 1))
        )
        level_splitters_df = _group_splitters_by_range(splitters, level).withColumn(
            "part", part
        )
        blocks = apply_per_part(
            partial(_repartition_blocks, width, level), level_splitters_df, _BLOCK_DDL
        )
    boundaries_df = splitters.withColumn("part", F.lit(0).cast("long"))
    return apply_per_part(
        partial(_sort_bucket, width),
        boundaries_df,
        "_id long, _variant long, stretch long",
    )


def _compute_splitters(texts_df: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Return, for each ``bucket`` starting at 1, the sort ``key`` of the last suffix in the preceding bucket."""
    stride = max(bucket_bytes // _OVERSAMPLING, 1)
    sampled_df = texts_df.withColumn(
        "first", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(stride))
    )
    sampled_df = sampled_df.where(F.col("first") <= F.octet_length("text") - width)
    ranked_df = add_row_numbers(
        stored(
            map_chunks(
                sampled_df, partial(_sample_suffix_keys, width, stride), "key binary"
            ),
            "suffixes",
        ),
        "key",
    )
    splitters_df = ranked_df.where(F.col("position") % _OVERSAMPLING == 0)
    return splitters_df.select(
        (F.col("position") / _OVERSAMPLING).cast("long").alias("bucket"), "key"
    )


def _group_splitters_by_range(splitters: DataFrame, level: ShuffleLevel) -> DataFrame:
    """Return, for the range starting at each ``bucket``, the sorted ``keys`` that split it into the ranges of ``level``."""
    offset_in_range = F.col("bucket") % (level.span * level.fan_out)
    level_splitters_df = splitters.where(
        (offset_in_range % level.span == 0) & (offset_in_range > 0)
    )
    keys = F.aggregate(
        F.sort_array(F.collect_list("key")),
        F.lit(b""),
        lambda acc, key: F.concat(acc, key),
    )
    return level_splitters_df.groupBy(
        (F.col("bucket") - offset_in_range).alias("bucket")
    ).agg(keys.alias("keys"))


def _sample_suffix_keys(width: int, stride: int, chunk: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(chunk["text"])
    sample_positions = [
        np.arange(first, size - width + 1, stride)
        for first, size in zip(chunk["first"].to_numpy(), texts.sizes)
    ]
    row_indices = np.repeat(
        np.arange(len(texts)), [len(starts) for starts in sample_positions]
    )
    starts = texts.offsets[row_indices] + np.concatenate(sample_positions)
    windows = Ragged(
        texts.values[starts[:, None] + np.arange(width)].ravel(),
        width * np.arange(len(row_indices) + 1),
    )
    keys = Runs.of_texts(
        windows,
        *(chunk[name].to_numpy()[row_indices] for name in DOC_KEY_COLUMNS),
        width,
    ).keys()
    return {"key": pa.array([key.tobytes() for key in keys], pa.binary())}


def _partition_texts(
    width: int, level: ShuffleLevel, splitters: bytes, batches: Batches
) -> Batches:
    batch_bytes = _shuffle_batch_bytes(level.fan_out, CHUNK_BYTES)
    for chunk in coalesce_batches(split_batches(batches), batch_bytes):
        runs = Runs.of_texts(
            Ragged.of_bytes(chunk["text"]),
            *(chunk[name].to_numpy() for name in DOC_KEY_COLUMNS),
            width,
        )
        # Only a single very long text produces more than one slice.
        for runs_slice in runs.split(len(runs.data) // (2 * batch_bytes) + 1):
            for blocks in batched(
                _partition_runs(runs_slice, [], splitters, 0, level), _BLOCK_BATCH_SIZE
            ):
                yield pa.RecordBatch.from_pylist(list(blocks), _BLOCK_SCHEMA)


def _repartition_blocks(
    width: int, level: ShuffleLevel, key: tuple, blocks: pa.Table, guide: pa.Table
) -> pa.Table:
    packed_runs, resolved_duplicates = _open(blocks)
    splitters = b"".join(guide["keys"].to_pylist())
    output_blocks = _partition_runs(
        Runs.unpack(packed_runs, width),
        resolved_duplicates,
        splitters,
        key[0].as_py(),
        level,
    )
    return pa.Table.from_pylist(list(output_blocks), _BLOCK_SCHEMA)


def _partition_runs(
    runs: Runs,
    resolved_duplicates: list[np.ndarray],
    splitters: bytes,
    first_bucket: int,
    level: ShuffleLevel,
) -> Iterator[dict]:
    """Range-partition ``runs`` for ``level``, and hash each resulting block to a sub-partition of its range."""

    def make_block(range_index: int, headers: bytes, text: bytes | None) -> dict:
        partition_key = {
            "bucket": first_bucket + range_index * level.span,
            "part": zlib.crc32(headers) % level.parts,
        }
        return partition_key | {"heads": headers, "text": text}

    splitter_keys = np.frombuffer(splitters, sort_key_dtype(runs.width))
    runs, local_duplicates = runs.settle_copies()
    for range_index, range_runs in runs.deal(splitter_keys):
        yield make_block(range_index, *range_runs.pack())
    # Resolved duplicates are only passed through, so they can go to any bucket.
    duplicates = np.concatenate([*resolved_duplicates, local_duplicates])
    for start in range(0, len(duplicates), _REPEATS_PER_BLOCK):
        headers = pack_headers(duplicates[start : start + _REPEATS_PER_BLOCK])
        yield make_block(
            zlib.crc32(headers) // level.parts % (len(splitter_keys) + 1), headers, None
        )


def _open(blocks: pa.Table) -> tuple[list[tuple[bytes, bytes]], list[np.ndarray]]:
    """Split ``blocks`` into packed runs and headers of resolved duplicates, sorted so that arrival order has no effect."""
    pairs = sorted(
        zip(
            blocks["heads"].to_pylist(),
            blocks["text"].fill_null(b"").to_pylist(),
            strict=True,
        )
    )
    return [pair for pair in pairs if pair[1]], [
        unpack_headers(headers) for headers, text in pairs if not text
    ]


def _sort_bucket(width: int, blocks: pa.Table, boundary: pa.Table) -> pa.Table:
    packed_runs, resolved_duplicates = _open(blocks)
    packed_runs += [
        Runs.of_key(key, width).pack() for key in boundary["key"].to_pylist()
    ]
    headers = np.concatenate(
        [*resolved_duplicates, Runs.unpack(packed_runs, width).repeated()]
    )
    packed_spans = headers["start"].astype(np.int64) << _SIZE_BITS | headers["size"]
    return pa.table(
        {
            "_id": headers["_id"],
            "_variant": headers["_variant"],
            "stretch": packed_spans,
        }
    )


def _remove_chunk_duplicates(chunk: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(chunk["text"])
    packed_spans = chunk["stretches"].flatten().to_numpy()
    starts = np.repeat(
        texts.offsets[:-1], chunk["stretches"].value_lengths().fill_null(0)
    ) + (packed_spans >> _SIZE_BITS)
    ends = np.sort(starts + (packed_spans & (2**_SIZE_BITS - 1)))
    starts.sort()
    is_span_start = np.isin(starts, texts.offsets) & (
        np.diff(starts, prepend=-1) > 0
    ) | (starts > np.append(-1, ends)[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    starts_by_text = Ragged(starts, np.searchsorted(starts, texts.offsets))
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[starts_by_text.owners], ends - starts],
        ["start", "length"],
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": texts.sizes,
        "n_removed": starts_by_text.sums(ends - starts),
        "spans": pa.ListArray.from_arrays(
            pa.array(starts_by_text.offsets, pa.int32()), spans
        ),
        "kept": _remove_spans(texts, starts, ends),
        "text": _remove_spans(
            texts, *_align_to_utf8_boundaries(texts.values, starts, ends)
        ).view(pa.string()),
        **{name: chunk[name] for name in chunk.schema.names if name == "document"},
    }


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries without letting them overlap."""
    data = np.append(data, np.uint8(0))
    for _ in range(3):
        starts = starts - (data[starts] >> 6 == 0b10)
        ends = ends + (data[ends] >> 6 == 0b10)
    return np.maximum(starts, np.append(0, ends)[:-1]), ends


def _remove_spans(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts with the given spans removed. Spans must be sorted and non-overlapping."""
    sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    return texts.where(np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)).to_binary()
