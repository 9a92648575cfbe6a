"""Exact k-means with zone map pruning.

Vectors are sorted along a Hilbert curve to preserve locality, then stored in blocks together with their bounding box
(the minimum and maximum of each dimension). The distance from a centroid to any vector in a block lies between its
distances to the box's nearest point and farthest corner. A centroid whose lower bound exceeds another's upper bound
cannot be nearest to any vector in the block, so it is pruned and only the remaining candidates are compared.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import Batches, Ragged, map_batches, sizes_to_offsets
from foreshock.llm.corpus import stored
from foreshock.llm.hilbert import hilbert_keys
from foreshock.llm.vectors import (
    take_vectors_by_rank,
    to_matrix,
    update_centroids,
    squared_distances,
    squared_norms,
)

VECTORS_PER_BLOCK = 128
GRID_BITS = 4

_BLOCK_SCHEMA = (
    "low array<int>, high array<int>, vec_ids array<long>, components array<int>"
)


class ClusteringResult(NamedTuple):
    """``rows`` holds ``vec_id``, ``cluster`` (an index into ``centroids``) and the squared ``distance`` to the centroid."""

    rows: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    seed: int = 0,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> ClusteringResult:
    """Run ``rounds`` k-means iterations on integer vectors of length ``dimensions``, then a final assignment pass.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with null ids last. Fewer
    vectors than ``clusters`` therefore yield fewer centroids, and empty input yields no rows. Ties go to the lowest
    cluster index, and an empty cluster keeps its centroid. Duplicate rows are each counted and get identical results.
    Vectors of any other length are dropped, and extra columns are ignored.

    The vectors are shuffled once. Each iteration reads the materialized blocks and shuffles only per-task partial sums.
    """
    valid_df = vectors_df.select("vec_id", "vector").where(
        F.size("vector") == dimensions
    )
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = take_vectors_by_rank(valid_df, sample_hash, clusters, dimensions)
    blocks_df = zone_map(valid_df, dimensions, block_vectors)
    for _ in range(rounds):
        centroids = update_centroids(
            centroids,
            blocks_df.drop("vec_ids"),
            partial(_find_nearest_centroids, centroids),
        )
    assigned_df = map_batches(
        blocks_df,
        partial(_assign_clusters, centroids),
        "vec_id long, cluster int, distance long",
    )
    return ClusteringResult(stored(assigned_df, "clusters"), centroids)


def zone_map(
    vectors_df: DataFrame, dimensions: int, block_vectors: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Materialize Hilbert-ordered blocks with ``vec_ids``, ``components`` and a bounding box from ``low`` to ``high``.

    Rows are range-partitioned by both Hilbert key and id, so duplicate vectors do not create a hot key.
    """
    min_value, max_value = vectors_df.agg(
        F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()

    def add_hilbert_keys(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            cells = (
                (to_matrix(batch["vector"], dimensions) - min_value) << GRID_BITS
            ) // (max_value - min_value + 1)
            keys = hilbert_keys(cells, GRID_BITS)
            binary_keys = Ragged(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            ).to_binary()
            int32_vectors = batch["vector"].cast(pa.list_(pa.int32()))
            yield pa.record_batch(
                {
                    "place": binary_keys,
                    "vec_id": batch["vec_id"],
                    "vector": int32_vectors,
                }
            )

    def build_blocks(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            points = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            block_offsets = np.append(
                np.arange(0, len(points), block_vectors), len(points)
            )
            corner_offsets = np.arange(len(block_offsets)) * dimensions
            yield pa.record_batch(
                {
                    "low": Ragged(
                        np.minimum.reduceat(points, block_offsets[:-1]).ravel(),
                        corner_offsets,
                    ).to_lists(),
                    "high": Ragged(
                        np.maximum.reduceat(points, block_offsets[:-1]).ravel(),
                        corner_offsets,
                    ).to_lists(),
                    "vec_ids": pa.ListArray.from_arrays(
                        pa.array(block_offsets, pa.int32()), batch["vec_id"]
                    ),
                    "components": Ragged(
                        points.ravel(), block_offsets * dimensions
                    ).to_lists(),
                }
            )

    keyed_df = map_batches(
        vectors_df, add_hilbert_keys, "place binary, vec_id long, vector array<int>"
    )
    sorted_df = keyed_df.repartitionByRange("place", "vec_id").sortWithinPartitions(
        "place", "vec_id"
    )
    return stored(
        map_batches(sorted_df.drop("place"), build_blocks, _BLOCK_SCHEMA), "zone-map"
    )


def find_candidate_centroids(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of centroids that may be nearest, or tied for nearest, to a point in the bounding box."""
    below, above = low - centroids, centroids - high
    lower_bounds = squared_norms(np.maximum(np.maximum(below, above), 0))
    upper_bounds = squared_norms(np.minimum(below, above))
    return np.flatnonzero(lower_bounds <= upper_bounds.min())


def _find_nearest_centroids(
    centroids: np.ndarray, blocks: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors in the blocks and the index of each vector's nearest centroid."""
    dimensions = centroids.shape[1]
    points, lows, highs = (
        to_matrix(blocks[name], dimensions) for name in ("components", "low", "high")
    )
    block_offsets = (
        sizes_to_offsets(blocks["components"].value_lengths().to_numpy()) // dimensions
    )
    nearest = np.empty(len(points), np.int32)
    for (start, end), low, high in zip(
        pairwise(block_offsets), lows, highs, strict=True
    ):
        candidates = find_candidate_centroids(low, high, centroids)
        if len(candidates) > 1:
            candidates = candidates[
                squared_distances(points[start:end], centroids[candidates]).argmin(
                    axis=1
                )
            ]
        nearest[start:end] = candidates
    return points, nearest


def _assign_clusters(centroids: np.ndarray, batches: Batches) -> Batches:
    for blocks in batches:
        points, nearest = _find_nearest_centroids(centroids, blocks)
        distances = squared_norms(points - centroids[nearest])
        yield pa.record_batch(
            {
                "vec_id": blocks["vec_ids"].flatten(),
                "cluster": nearest,
                "distance": distances,
            }
        )
