"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each document first fills as many complete sequences as possible. Its remainder is assigned online to the fill level
that minimizes the sum of squared counts of open sequences per level. This keeps a wide range of gap sizes available,
so later documents are likely to find an exact fit.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import Batches, split_batches, map_batches
from foreshock.llm.corpus import select_id_and_text
from foreshock.llm.tokenizing import tokenize_texts

_SEQUENCE_BITS = 32
_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_PIECE_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: int = 32,
    shard_documents: int = 8192,
    max_open_tokens: int = 2**24,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the token ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence (contiguous from 0), and ``ids`` as little-endian unsigned 32-bit
    integers. Sequence ids are not consecutive.

    Documents are hash-partitioned into shards of about ``shard_documents`` rows and packed in hash order, so the result
    depends only on the input rows. Open sequences are flushed at the end of each shard: gaps larger than
    ``max_padding`` are filled by splitting the least full sequences. With ``max_padding=capacity``, a document that
    fits in one sequence is never split. A flush also occurs whenever open sequences buffer more than
    ``max_open_tokens`` tokens, which can happen if document sizes never sum to ``capacity``.

    Null or empty text produces only the end id. All rows are packed, including duplicates and rows with null ids. Other
    columns are ignored, and empty input produces empty output.
    """
    text_df = select_id_and_text(documents)
    num_shards = text_df.count() // shard_documents + 1
    hashed_df = text_df.withColumn("draw", F.xxhash64("doc_id", "text"))
    sharded_df = hashed_df.withColumn(
        "shard", F.pmod("draw", F.lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    schema = ", ".join(f"{name} long" for name in _PIECE_COLUMNS) + ", ids binary"
    pack = partial(
        _pack_shard, tokenizer, end_id, capacity, max_padding, max_open_tokens
    )
    return map_batches(sharded_df.sortWithinPartitions("draw"), pack, schema)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``, padding ``ids`` to ``capacity``.

    Sequences whose length is a power of two can be batched directly and are not padded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = F.rpad("ids", 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks open sequences by fill level.

    ``counts[level]`` is the number of open sequences with ``level`` tokens, and ``waiting[level]`` holds their pieces.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.waiting: defaultdict[int, list[list[Piece]]] = defaultdict(list)
        self.open_tokens = 0

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Level 0 opens a new sequence. Ties resolve to the highest level.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full sequences are excluded from the sum, so leaving level 0 or reaching capacity has no cost.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any sequences it completes."""
        while len(piece.ids) >= self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        if size := len(piece.ids):
            level = self.best_level(size)
            # Copy the ids so that a buffered piece does not keep its entire source batch in memory.
            sequence = [*self._take(level), piece._replace(ids=piece.ids.copy())]
            if level + size == self.capacity:
                yield sequence
            else:
                self.counts[level + size] += 1
                self.waiting[level + size].append(sequence)
                self.open_tokens += level + size

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush all open sequences, fullest first, filling gaps above ``max_padding`` from the least full ones."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts)
        remaining = [self._take(int(level)) for level in levels]
        while remaining:
            sequence = remaining.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in sequence)
            while gap > max_padding and remaining:
                head, tail = remaining[0].pop().cut(gap)
                sequence.append(head)
                gap -= len(head.ids)
                if len(tail.ids):
                    remaining[0].append(tail)
                elif not remaining[0]:
                    del remaining[0]
            yield sequence

    def _take(self, level: int) -> list[Piece]:
        if not level:
            return []
        self.counts[level] -= 1
        self.open_tokens -= level
        return self.waiting[level].pop()


def _pack_shard(
    tokenizer: str,
    end_id: int,
    capacity: int,
    max_padding: int,
    max_open_tokens: int,
    batches: Batches,
) -> Batches:
    packer, next_sequence_id = SumOfSquaresPacker(capacity), None

    def to_record_batch(sequences: list[list[Piece]]) -> pa.RecordBatch:
        nonlocal next_sequence_id
        rows = []
        for sequence in sequences:
            offset = 0
            for doc_id, doc_tokens, start, ids in sequence:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        next_sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
            next_sequence_id += 1
        return pa.RecordBatch.from_pylist(
            [dict(zip(_PIECE_SCHEMA.names, row)) for row in rows], _PIECE_SCHEMA
        )

    for chunk in split_batches(batches):
        if next_sequence_id is None:
            next_sequence_id = chunk["shard"][0].as_py() << _SEQUENCE_BITS
        token_ids, completed_sequences = (
            tokenize_texts(tokenizer, chunk["text"], end_id),
            [],
        )
        for row_index, doc_id in enumerate(chunk["doc_id"].to_pylist()):
            completed_sequences += packer.place(
                Piece(doc_id, len(token_ids[row_index]), 0, token_ids[row_index])
            )
            if packer.open_tokens > max_open_tokens:
                completed_sequences += packer.close(max_padding)
        yield to_record_batch(completed_sequences)
    yield to_record_batch(list(packer.close(max_padding)))
