import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from foreshock.llm.queries import near_duplicates
from foreshock.llm.simhash import (
    embedding,
    choose_grid_masks,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from foreshock.llm.xxh64 import xxh64
from tests.llm.samples import (
    edge_case_documents,
    split_on_whitespace,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def brute_force_pairs(fingerprints, max_distance: int = 4):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]


def expected_groups(documents) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    component_by_fp = components(
        [fp for _, fp in fingerprints], brute_force_pairs(fp for _, fp in fingerprints)
    )
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return in_order(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in component_by_fp[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    )


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text("original", 600)
    edited_documents = [
        (i, f"{original[: 90 * i]} edit {original[90 * i :]}".upper())
        for i in range(30)
    ]
    documents = [
        *edited_documents,
        *((40 + i, generate_text(i // 2, 30)) for i in range(20)),
        *edge_case_documents(70_000),
    ]
    result = collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, documents))
    )
    assert result == expected_groups(documents)
    assert len({fp for _, fp, group_id in result if group_id == 0}) > 5
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, few_tables):
    documents = collect_sorted_rows(
        spark.read.parquet(f"{few_tables}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fp % 2**64:016x}", group_id)
        for doc_id, fp, group_id in expected_groups(documents)
    ]
    assert collect_sorted_rows(near_duplicates(spark, few_tables)) == expected


@pytest.mark.parametrize(
    ("reach", "tile_points"), [(4, 4096), (4, 10), (2, 10), (0, 10)]
)
def test_spanning_edges_preserve_components_in_chains_and_dense_cells(
    spark, as_if_large, configure, reach, tile_points
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng, fingerprints = random.Random(11), [0, -1]
    for _ in range(600):
        source = rng.choice(
            [0, fingerprints[-1], rng.choice(fingerprints), rng.getrandbits(64)]
        )
        fingerprints.append(
            to_signed_int64(
                source
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
        )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in set(fingerprints)], "fingerprint long"
    )
    assert components(
        fingerprints, find_spanning_edges(fingerprints_df, reach, tile_points).collect()
    ) == components(fingerprints, brute_force_pairs(fingerprints, reach))


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    pairs_df = spark.range(200).select(
        F.xxhash64("id").alias("one"), F.xxhash64("id", "id").alias("other")
    )
    for left, right, *embeddings in pairs_df.select(
        "*", embedding(F.col("one")), embedding(F.col("other"))
    ).collect():
        manhattan = sum(
            abs((left >> shift & 3).bit_count() - (right >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert distance(*embeddings) == manhattan <= distance(left, right)


@pytest.mark.parametrize("points", [0, 10**8, 10**11])
def test_at_least_one_grid_mask_excludes_any_four_bits(points):
    rng = random.Random(12)
    masks = choose_grid_masks(points, 4)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert len(masks) > 15 or not points


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_vectorized_xxh64_matches_xxhash_library(seed):
    rng = np.random.default_rng(1)
    data, lengths = rng.bytes(400), np.repeat(np.arange(300), 3)
    starts = np.append(rng.integers(0, 101, len(lengths)), 400 - lengths)
    lengths = np.tile(lengths, 2)
    expected = [
        xxhash.xxh64_intdigest(data[start : start + size], seed)
        for start, size in zip(starts, lengths)
    ]
    assert xxh64(data, starts, lengths, seed).tolist() == expected
