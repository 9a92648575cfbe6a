"""Integer vector utilities for embeddings, and the centroid update step shared by the k-means variants.

All arithmetic is on integers, so results do not depend on partitioning or summation order.
"""

from collections.abc import Callable, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import Batches, map_batches

_MAX_SAFE_INTEGER = 2**53


def to_integer_vectors(
    embeddings: DataFrame, scale: int = 256, carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``vec_id``, the ``carried`` pass-through columns, and ``floor(embedding * scale)`` as ``vector``.

    Rows are dropped if the embedding is null or has a null, NaN or infinite component.
    """
    values = F.col("embedding").cast("array<double>")
    return embeddings.where(
        F.forall(values, lambda value: F.abs(value) < float("inf"))
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        *carried,
        F.transform(values, lambda value: F.floor(value * scale)).alias("vector"),
    )


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Reshape a list column into rows of ``dimensions`` values. Raises if squared distances could overflow a long."""
    matrix = (
        vectors.flatten()
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(-1, dimensions)
    )
    limit = isqrt((2**59 - 1) // dimensions)
    if matrix.max(initial=0) > limit or matrix.min(initial=0) < -limit:
        raise ValueError(
            f"A scaled component is beyond {limit}, too large for exact distances. Use a smaller scale."
        )
    return matrix


def take_vectors_by_rank(
    vectors: DataFrame, rank: Column, count: int, dimensions: int
) -> np.ndarray:
    """Collect the first ``count`` vectors by ascending ``rank`` (nulls last), breaking ties by vector value."""
    top_rows = (
        vectors.orderBy(rank.asc_nulls_last(), "vector")
        .limit(count)
        .select("vector")
        .collect()
    )
    return to_matrix(
        pa.array([row.vector for row in top_rows], pa.list_(pa.int64())), dimensions
    )


def squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the (point, centroid) squared distance matrix. Dot products use faster float64 when that is exact."""
    max_dot_product = (
        int(np.abs(points).max(initial=0))
        * int(np.abs(centroids).max(initial=0))
        * points.shape[1]
    )
    dtype = np.float64 if max_dot_product < _MAX_SAFE_INTEGER else np.int64
    dot_products = (points.astype(dtype) @ centroids.T.astype(dtype)).astype(np.int64)
    return squared_norms(points)[:, None] + squared_norms(centroids) - 2 * dot_products


def update_centroids(
    centroids: np.ndarray,
    df: DataFrame,
    get_assignments: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Recompute each centroid as the floored mean of its points. Centroids of empty clusters are left unchanged.

    ``get_assignments`` returns the points in a batch of ``df`` and the centroid index of each. Each task emits one
    partial sum per centroid and component, so a dominant cluster is not a hot key and the driver collects only as much
    data as it sent.
    """
    n_centroids, dimensions = centroids.shape

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((dimensions + 1, n_centroids), np.int64)
        for points, labels in map(get_assignments, batches):
            for totals, values in zip(sums, [*points.T, 1], strict=True):
                np.add.at(totals, labels, values)
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

    partial_sums = map_batches(df, compute_partial_sums, "cell long, total long")
    sums = np.zeros((dimensions + 1, n_centroids), object)
    for cell, total in (
        partial_sums.groupBy("cell")
        .agg(F.sum(F.col("total").cast("decimal(28, 0)")))
        .collect()
    ):
        sums.flat[cell] = int(total)
    updated = centroids.copy()
    has_points = sums[-1] > 0
    updated[has_points] = (sums[:-1, has_points] // sums[-1, has_points]).T
    return updated
