"""Test vector quantization and clustering against a reference k-means. All embeddings are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import product
from math import floor, isfinite

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from foreshock.llm.clustering import find_candidate_centroids, cluster_vectors, zone_map
from foreshock.llm.hilbert import hilbert_keys
from foreshock.llm.queries import embedding_clusters, embedding_codes
from foreshock.llm.vector_codes import (
    quantize_vectors,
    reassign_codes,
    reconstruct_vectors,
    iter_ring_candidates,
)
from foreshock.llm.vectors import to_matrix, squared_distances
from tests.llm.samples import in_order
from tests.support import collect_sorted_rows

CONFLICTING_COLUMNS = (
    "vector",
    "code",
    "error",
    "cluster",
    "distance",
    "place",
    "count",
    "length",
    "label_error",
)


def distances_to(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means(
    points: np.ndarray, k: int, n_iterations: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centroids = points[:k].copy()
    for _ in range(n_iterations):
        assignments = distances_to(points, centroids).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    distances = distances_to(points, centroids)
    return centroids, distances.argmin(axis=1), distances.min(axis=1)


def digest(values) -> str:
    return sha256(
        ",".join(str(int(value)) for value in np.ravel(values)).encode()
    ).hexdigest()


def usable(folder) -> list[tuple]:
    rows = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    return [
        (
            row["vec_id"],
            [floor(256 * value) for value in row["embedding"]],
            row["label"],
        )
        for row in rows
        if len(row["embedding"] or []) == 64
        and all(x is not None and isfinite(x) for x in row["embedding"])
    ]


def expected_codes(folder) -> list[tuple]:
    ids, vectors, labels = zip(
        *sorted(usable(folder), key=lambda row: (row[0] is None, *row[:2])), strict=True
    )
    fits = [
        reference_k_means(subvectors, 64, 2)
        for subvectors in np.split(np.array(vectors), 16, axis=1)
    ]
    codebooks, codes, errors = map(np.array, zip(*fits, strict=True))
    error_by_label = Counter()
    for label, error in zip(labels, errors.sum(axis=0), strict=True):
        error_by_label[label] += error
    return in_order(
        (
            vec_id,
            bytes(code.tolist()).hex(),
            error,
            error_by_label[label],
            digest(codebooks),
        )
        for vec_id, code, error, label in zip(
            ids, codes.T, errors.sum(axis=0), labels, strict=True
        )
    )


def expected_clusters(folder) -> list[tuple]:
    def sampling_key(row: tuple) -> tuple:
        return row[0] is None, sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]

    ids, vectors, _ = zip(*sorted(usable(folder), key=sampling_key), strict=True)
    centroids, clusters, distances = reference_k_means(np.array(vectors), 40, 5)
    return in_order(
        (
            vec_id,
            cluster,
            distance,
            distances[clusters == cluster].sum(),
            distances.sum(),
            digest(centroids[cluster]),
        )
        for vec_id, cluster, distance in zip(ids, clusters, distances, strict=True)
    )


def edge_case_embeddings(count: int) -> list[tuple]:
    """Generate embeddings with every third vector identical to force ties, followed by edge-case and invalid rows."""
    rng = np.random.default_rng(count)
    vectors = (
        rng.normal(0, 0.1, (count, 64))
        + rng.normal(0, 0.3, (5, 64))[np.arange(count) % 5]
    )
    vectors[::3] = vectors[0]
    rows = [
        (7 * i - 20, vector, i % 4 or None) for i, vector in enumerate(vectors.tolist())
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        *(
            [0.5] * 63 + [value]
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ),
    ]
    edge_case_rows = [
        rows[1],
        (rows[1][0], [-1e-9] * 64, 1),
        (None, [0.25] * 64, 2),
        (None, [-0.0] * 64, None),
    ]
    return [
        *rows,
        *edge_case_rows,
        (2**62, [20_000.5] * 64, 9),
        *((-100 - i, vector, 1) for i, vector in enumerate(invalid_vectors)),
    ]


def write_embeddings(folder, rows: list[tuple]) -> str:
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    pq.write_table(pa.table(columns | extra_columns), folder / "embeddings.parquet")
    return str(folder)


parametrize_queries = pytest.mark.parametrize(
    "query, expected",
    [(embedding_codes, expected_codes), (embedding_clusters, expected_clusters)],
)


@parametrize_queries
def test_query_matches_reference_k_means(spark, many_tables, query, expected):
    assert collect_sorted_rows(query(spark, many_tables)) == expected(many_tables)


@parametrize_queries
@pytest.mark.parametrize("count", [4, 700])
def test_handles_edge_cases_ties_and_fewer_vectors_than_centroids(
    spark, tmp_path, as_if_large, query, expected, count
):
    folder = write_embeddings(tmp_path, edge_case_embeddings(count))
    assert collect_sorted_rows(query(spark, folder)) == expected(folder)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, rows):
    folder = write_embeddings(tmp_path, rows)
    codes_df = embedding_codes(spark, folder)
    clusters_df = embedding_clusters(spark, folder)
    assert codes_df.collect() == clusters_df.collect() == []
    assert [dtype for _, dtype in codes_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]
    assert [dtype for _, dtype in clusters_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


def create_vectors_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "vector": points.tolist()})
    )


def test_reconstruction_error_matches_reported_error(spark):
    points = np.random.default_rng(1).integers(-99, 99, (400, 6))
    codes_df, codebooks = quantize_vectors(
        create_vectors_df(spark, points), parts=2, entries=200, rounds=1
    )
    reconstructed = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                reconstruct_vectors(codes_df, codebooks)
            )
        ]
    )
    assert list(
        enumerate(((reconstructed - points) ** 2).sum(axis=1))
    ) == collect_sorted_rows(codes_df, "vec_id", "error")


@given(
    codebooks=arrays(np.int64, (2, 6, 2), elements=st.integers(-3, 3)),
    points=arrays(np.int64, (20, 2), elements=st.integers(-4, 4)),
    before=arrays(np.int64, 20, elements=st.integers(0, 5)),
)
@settings(max_examples=300, deadline=None)
def test_reassignment_finds_nearest_codeword_and_breaks_ties_by_lowest_index(
    codebooks, points, before
):
    subspace = np.arange(20) % 2
    distances = ((points[:, None] - codebooks[subspace]) ** 2).sum(axis=2)
    nearest, min_distances = reassign_codes(points, codebooks, before + 6 * subspace)
    assert (nearest == distances.argmin(axis=1) + 6 * subspace).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_ring_candidates_skip_stable_region_and_include_only_nearest_neighbors():
    codebooks = np.array([[[0], [10], [-30], [200]]])
    points = np.array([4, 5, 14, 16])
    rings = iter_ring_candidates(codebooks, np.zeros(4, int), points**2)
    assert [
        (points[outside].tolist(), set(candidates)) for outside, candidates in rings
    ] == [([5, 14, 16], {1}), ([16], {2})]


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@given(*[arrays(np.int64, (count, 2), elements=st.integers(-6, 6)) for count in (3, 7)])
@settings(max_examples=300, deadline=None)
def test_bounding_box_pruning_keeps_all_nearest_centroids(points, centroids):
    distances = distances_to(points, centroids)
    _, nearest = np.nonzero(distances == distances.min(axis=1, keepdims=True))
    assert set(nearest) <= set(
        find_candidate_centroids(points.min(axis=0), points.max(axis=0), centroids)
    )


def test_zone_maps_prune_most_centroids_for_well_separated_clusters(spark):
    rng = np.random.default_rng(2)
    true_centroids = rng.integers(-2000, 2000, (20, 4))
    points = true_centroids[rng.integers(0, 20, 3000)] + rng.integers(
        -30, 30, (3000, 4)
    )
    blocks = zone_map(create_vectors_df(spark, points), 4, block_vectors=16).collect()
    assert sorted(vec_id for block in blocks for vec_id in block.vec_ids) == list(
        range(3000)
    )
    assert (
        np.mean(
            [
                len(find_candidate_centroids(block.low, block.high, true_centroids))
                for block in blocks
            ]
        )
        < 4
    )

    assignments_df, centroids = cluster_vectors(
        create_vectors_df(spark, points), 4, clusters=20, rounds=2, block_vectors=16
    )
    shuffled_ids = sorted(
        range(3000), key=lambda vec_id: sha256(f"0:{vec_id}".encode()).hexdigest()
    )
    expected, clusters, distances = reference_k_means(points[shuffled_ids], 20, 2)
    assert (centroids == expected).all() and collect_sorted_rows(
        assignments_df
    ) == sorted(zip(shuffled_ids, clusters, distances, strict=True))


def test_distances_are_exact_beyond_float64_precision_and_overflow_is_rejected():
    points = np.array([[2**28 - 1, -(2**28) + 3], [2**28 - 2, -(2**28) + 5]])
    assert squared_distances(points, points).tolist() == [[0, 5], [5, 0]]
    with pytest.raises(ValueError, match="too large"):
        to_matrix(pa.array([[-(2**63), 0]]), 2)
