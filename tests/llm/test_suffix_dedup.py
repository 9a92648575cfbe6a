import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreshock.llm.multikey import rank_suffixes
from foreshock.llm.queries import repeated_passages
from foreshock.llm.suffix_dedup import plan_shuffle_levels, remove_duplicate_substrings
from tests.llm.samples import (
    edge_case_documents,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows


def expected_removals(documents, width: int) -> list[tuple]:
    """Return each document's ID, size, removed byte count, removed spans and kept bytes by indexing every window."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + width]] < doc_id
            ):
                removed_mask[start : start + width] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                int(removed_mask.sum()),
                [(run[0], len(run)) for run in runs],
                kept_bytes,
            )
        )
    return in_order(results)


@given(
    st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 20]), max_size=80),
    st.integers(8, 30),
)
@settings(max_examples=200, deadline=None)
def test_multikey_quicksort_ranks_match_builtin_sort(parts, width):
    data = b"".join(parts)
    suffixes = [data[start : start + width] for start in range(len(data) - width + 1)]
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), width
    )
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))


@pytest.mark.parametrize(
    ("width", "bucket_bytes", "fan_out"),
    [(50, 4 * 2**20, 1024), (50, 1500, 1024), (16, 4000, 3), (33, 4000, 7)],
)
def test_removal_matches_brute_force_regardless_of_suffix_partitioning(
    spark, width, bucket_bytes, fan_out
):
    rng = random.Random(13)
    source = generate_text("source", 150)

    def join_random_excerpts() -> str:
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(0, 4))]
        return rng.choice(["", "~", "ü"]).join(
            source[start : start + rng.randint(40, 70)] for start in starts
        )

    documents = [
        (doc_id, join_random_excerpts()) for doc_id in range(-20, 100)
    ] + edge_case_documents(3000)
    documents += [(200 + i, f"{i}{source[:52]}{i}") for i in range(150)]
    documents += [(400 + i, "\x00" * (45 + i) + "ab" * 30) for i in range(12)]
    documents += [
        (500, source),
        (501, source),
        (501, source),
        (None, source),
        (502, "la " * 200),
        (-99, source[:49]),
    ]
    result = remove_duplicate_substrings(
        create_documents_df(spark, documents, 6), width, bucket_bytes, fan_out
    )
    assert collect_sorted_rows(result.drop("text")) == expected_removals(
        documents, width
    )


@pytest.mark.parametrize(
    ("text_bytes", "shuffles"), [(0, 1), (60 * 10**9, 1), (80 * 10**9, 2), (10**15, 2)]
)
def test_shuffle_plan_bounds_shuffle_count_and_partition_size(text_bytes, shuffles):
    bucket_bytes = 4 * 2**20
    n_buckets = text_bytes // bucket_bytes + 1
    levels = plan_shuffle_levels(n_buckets, bucket_bytes, 2**14)
    assert len(levels) == shuffles
    assert (
        levels[0].fan_out * levels[0].span >= n_buckets
        and levels[-1].span == levels[-1].parts == 1
    )
    assert all(
        level.fan_out <= 2**14 and level.span <= 4 * level.parts for level in levels
    )


def test_deduplicated_text_drops_partial_utf8_characters(spark):
    shared = generate_text("shared", 20)
    result = remove_duplicate_substrings(
        create_documents_df(spark, [(1, f"ä{shared}é"), (2, f"<Ĥ{shared}è>")])
    )
    assert collect_sorted_rows(result.where("doc_id = 2"), "kept", "text") == [
        (b"<\xc4\xa8>", "<>")
    ]
    assert remove_duplicate_substrings(create_documents_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, few_tables):
    documents = collect_sorted_rows(
        spark.read.parquet(f"{few_tables}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in expected_removals(documents, 50)
    ]
    assert collect_sorted_rows(repeated_passages(spark, few_tables)) == expected
