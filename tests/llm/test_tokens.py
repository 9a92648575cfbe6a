"""Tests for tokenization, sequence packing and token files."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foreshock.llm import simple8b
from foreshock.llm.batches import Ragged, sizes_to_offsets
from foreshock.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from foreshock.llm.queries import packed_pieces, token_file_index
from foreshock.llm.token_files import read_token_files, write_token_files
from foreshock.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.samples import (
    edge_case_documents,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'!<sStTaé1Σ漢😀\u0301"]
EDGE_CASE_CHARS += ["'ll", "word", "<|endoftext|>", "<|startoftext|>"]
ID_RUN_STRATEGY = st.tuples(st.integers(0, 32), st.integers(0, 1), st.integers(1, 300))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name))


@cache
def forgetful(name: str) -> Encoder:
    return Encoder(read_tokenizer(name), memory_bytes=4000)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join)
        | st.text(),
        max_size=6,
    )
)
@example(texts=["\n\n", "."])
@example(texts=["Hello.\n\n", "", "Next  ", "last\n\n"])
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert forgetful(name).by_word
    ids = forgetful(name).encode(Ragged.of_bytes(pa.array(texts, pa.string())))
    assert ids.to_lists().to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(read_tokenizer(BYTES))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(tokenizer_config))
    assert not encoder.by_word
    ids = encoder.encode(Ragged.of_bytes(pa.array(["a.b\nc"])))
    assert ids.values.tolist() == encoder.tokenizer.encode("a.b\nc").ids


def test_packer_chooses_level_that_minimizes_sum_of_squares():
    rng = random.Random(5)
    packer = SumOfSquaresPacker(20)

    def placement_cost(level: int, size: int) -> int:
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return int((counts[1:-1] ** 2).sum())

    for doc_id in range(500):
        size = rng.randint(1, 19)
        levels = [
            level for level in range(21 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            levels, key=lambda level: (placement_cost(level, size), -level)
        )
        list(packer.place(Piece(doc_id, size, 0, np.zeros(size))))


@pytest.mark.parametrize("max_padding", [4, 256])
def test_every_token_is_packed_exactly_once_into_contiguous_sequences(
    spark, max_padding
):
    documents = [
        *((i, generate_text(i, i % 90)) for i in range(300)),
        *edge_case_documents(),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, documents),
        read_tokenizer(WORDS),
        2,
        256,
        max_padding,
        shard_documents=150,
    )
    pieces = packed_df.collect()
    packed_tokens = Counter()
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            4 * piece.offset == len(sequences[piece.sequence_id])
            and len(piece.ids) == 4 * piece.length > 0
        )
        sequences[piece.sequence_id] += piece.ids
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(ids, piece.start)
        )
    expected = [
        (doc_id, [*reference_token_ids(WORDS, text), 2]) for doc_id, text in documents
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in expected for pair in enumerate(ids)
    )

    pad_lengths = [256 - len(ids) // 4 for ids in sequences.values()]
    assert (
        min(pad_lengths) == 0
        and sum(pad_length > max_padding for pad_length in pad_lengths) <= 3
    )
    if max_padding == 256:
        assert all(piece.start % 256 == 0 for piece in pieces) and sum(
            pad_lengths
        ) < 0.1 * 256 * len(pad_lengths)
    for sequence_id, length, ids in build_padded_sequences(packed_df, 7, 256).collect():
        assert ids == sequences[sequence_id] + ids_to_bytes(
            [7] * (256 - length) * (length.bit_count() > 1)
        )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark):
    documents = [(i, generate_text(i, i)) for i in range(80)]
    tokenizer = read_tokenizer(WORDS)
    single_partition_df, multi_partition_df = (
        pack_documents(
            create_documents_df(spark, documents, n_partitions),
            tokenizer,
            2,
            128,
            8,
            30,
        )
        for n_partitions in (1, 5)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    assert pack_documents(create_documents_df(spark, []), tokenizer, 2).isEmpty()


def test_early_sequence_flush_is_independent_of_batch_size(spark, configure):
    documents = create_documents_df(
        spark, [(i, generate_text(i, 25)) for i in range(80)]
    )
    tokenizer = read_tokenizer(WORDS)

    def pack_with_batch_size(batch_size: int) -> list[tuple]:
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
        return collect_sorted_rows(
            pack_documents(documents, tokenizer, 2, 100, 8, max_open_tokens=300)
        )

    assert pack_with_batch_size(7) == pack_with_batch_size(1000)


def test_packed_pieces_query_has_low_padding_and_correct_checksums(spark, tables):
    pieces = packed_pieces(spark, tables).collect()
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )
    documents = collect_sorted_rows(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: [*reference_token_ids(WORDS, text), 2] for doc_id, text in documents
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(
                ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )


def to_ragged(documents: list[list[int]]) -> Ragged:
    return Ragged(
        np.array(sum(documents, []), "<u4"),
        sizes_to_offsets(np.array(list(map(len, documents)), int)),
    )


def test_simple8b_word_layout_matches_selector():
    encoded = simple8b.encode(
        to_ragged([[0] * 240, [1] * 60, [2**15 - 1, 1, 2, 3], [2**15, 1, 2, 2**32 - 1]])
    )
    assert encoded.words.to_lists().to_pylist() == [
        [0],
        [2 << 60 | 2**60 - 1],
        [12 << 60 | 3 << 45 | 2 << 30 | 1 << 15 | 2**15 - 1],
        [13 << 60 | 2 << 40 | 1 << 20 | 2**15, 14 << 60 | simple8b.ESCAPE_VALUE],
    ]
    assert encoded.escapes.to_lists().to_pylist() == [[], [], [], [2**32 - 1]]


@given(st.lists(st.lists(ID_RUN_STRATEGY, max_size=6), max_size=5))
@settings(max_examples=200, deadline=None)
def test_simple8b_round_trips_with_full_and_per_block_decoding(runs):
    documents = [
        [
            max(2**bits - 1 - delta, 0)
            for bits, delta, count in row
            for _ in range(count)
        ]
        for row in runs
    ]
    ids = to_ragged(documents)
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded, ids.sizes).to_lists().to_pylist() == documents
    for row, document in enumerate(documents):
        for block, start in enumerate(range(0, len(document), simple8b.BLOCK_SIZE)):
            decoded_block = simple8b.decode_block(encoded, row, len(document), block)
            assert (
                decoded_block.tolist() == document[start : start + simple8b.BLOCK_SIZE]
            )


def test_token_files_round_trip_all_rows_in_order(spark, as_if_large, tmp_path):
    documents = [*((i, generate_text(i, i)) for i in range(60)), *edge_case_documents()]
    write_token_files(
        create_documents_df(spark, documents),
        str(tmp_path / "ids"),
        read_tokenizer(BYTES),
        2**32 - 1,
    )
    rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path / "ids")),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
    )
    expected = [
        (doc_id, ids_to_bytes([*reference_token_ids(BYTES, text), 2**32 - 1]))
        for doc_id, text in documents
    ]
    assert in_order(row[2:] for row in rows) == in_order(expected)
    assert [row[0] for row in rows] == [0, *accumulate(row[1] for row in rows)][:-1]
    assert [row[2] for row in rows] == sorted(
        (row[2] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert len(list(tmp_path.glob("ids/*.parquet"))) > 1

    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "none"), read_tokenizer(BYTES), 0
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_token_file_index_checksums_match_reference_tokenizer(spark, few_tables):
    documents = collect_sorted_rows(
        spark.read.parquet(f"{few_tables}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, zlib.crc32(ids_to_bytes([*reference_token_ids(BYTES, text), 0])))
        for doc_id, text in documents
    ]
    assert (
        collect_sorted_rows(token_file_index(spark, few_tables), "doc_id", "ids_crc32")
        == expected
    )


def test_token_files_preserve_ids_of_texts_with_trailing_whitespace(spark, tmp_path):
    documents = [(i, generate_text(i, 9) + "\n\n \t"[: i % 5]) for i in range(40)]
    create_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [[*reference_token_ids(BYTES, text), 0] for _, text in documents]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, next(starts), len(token_ids), zlib.crc32(ids_to_bytes(token_ids)))
        for doc_id, token_ids in enumerate(ids)
    ]
    assert collect_sorted_rows(token_file_index(spark, str(tmp_path))) == expected
