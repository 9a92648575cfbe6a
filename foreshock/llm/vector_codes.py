"""Product quantization (Jégou et al., 2011) with codebooks trained by ball k-means (Xia et al., 2020).

Each vector is split into subvectors, and each subvector is replaced by the index of a centroid in its subspace's
codebook. A centroid and the subvectors assigned to it in the previous iteration form a *ball*, whose radius is the
distance to the farthest of them. These can only be reassigned to centroids within twice the radius, its *neighbors*.
Subvectors closer than halfway to the nearest neighbor form the *stable region* and need no comparisons. The rest lie in
*rings* between the halfway distances, and a subvector in the n-th ring is compared only with the n nearest neighbors.
The resulting codes are identical to those of standard k-means.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.llm.batches import Batches, Ragged, map_batches, sizes_to_offsets
from foreshock.llm.corpus import stored
from foreshock.llm.vectors import (
    take_vectors_by_rank,
    to_matrix,
    update_centroids,
    squared_distances,
    squared_norms,
)

_CODE_SCHEMA = StructType().add("code", "binary").add("error", "long")


class QuantizedVectors(NamedTuple):
    """``rows`` have a ``code`` with one byte per subvector; ``codebooks`` has axes (subspace, centroid, component)."""

    rows: DataFrame
    codebooks: np.ndarray


def quantize_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> QuantizedVectors:
    """Train codebooks on all integer ``vectors`` and replace each ``vector`` with its ``code`` and squared ``error``.

    The codebooks are initialized from the vectors with the smallest ``vec_id`` (nulls last), so fewer vectors than
    ``entries`` produce smaller codebooks and empty input produces no rows. Ties go to the lower index, and a centroid
    with no assignments is left unchanged. Duplicate rows each count toward training and get the same code. All vectors
    must split the same way, so only those with the most common length that is a positive multiple of ``parts`` are
    kept. Other columns pass through, except that existing ``code`` and ``error`` columns are replaced.

    Each iteration materializes the rows and their codes to shared storage, and the next builds its balls from them.
    """
    if not 0 < entries <= 256:
        raise ValueError("An entry's index has to fit one byte.")
    dimensions = _most_common_dimension(vectors, parts)
    rows = vectors.drop(*_CODE_SCHEMA.names).where(F.size("vector") == dimensions)
    subvector_dim = dimensions // parts
    seeds = take_vectors_by_rank(rows, F.col("vec_id"), entries, dimensions)
    codebooks = seeds.reshape(len(seeds), parts, subvector_dim).swapaxes(0, 1)
    schema = StructType([*rows.schema, *_CODE_SCHEMA])

    def get_assignments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return to_matrix(batch["vector"], subvector_dim), _to_global_entry_ids(
            batch["code"], parts, len(seeds)
        )

    for _ in range(rounds):
        rows = stored(
            map_batches(rows, partial(_assign_codes, codebooks), schema), "vector-codes"
        )
        updated = update_centroids(
            codebooks.reshape(-1, subvector_dim),
            rows.select("vector", "code"),
            get_assignments,
        )
        codebooks = updated.reshape(codebooks.shape)
    encoded = map_batches(rows, partial(_assign_codes, codebooks), schema).drop(
        "vector"
    )
    return QuantizedVectors(stored(encoded, "vector-codes"), codebooks)


def reconstruct_vectors(df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Return each row's ``vec_id`` and the integer ``vector`` decoded from its ``code``."""
    parts, entries, subvector_dim = codebooks.shape

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = codebooks.reshape(-1, subvector_dim)[
                _to_global_entry_ids(batch["code"], parts, entries)
            ].ravel()
            vectors = Ragged(values, np.arange(len(batch) + 1) * parts * subvector_dim)
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": vectors.to_lists()}
            )

    return map_batches(
        df.select("vec_id", "code"), decode_batches, "vec_id long, vector array<long>"
    )


def iter_ring_candidates(
    codebooks: np.ndarray, labels: np.ndarray, distances: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each ring, yield the indices of the subvectors in or beyond it and the candidate centroid it adds for each.

    Centroid ids are global across codebooks. ``labels`` holds each subvector's current centroid and ``distances`` the
    squared distance to it. Radii are computed from the given subvectors only, which is a tighter bound than using the
    whole table. A subvector exactly at a halfway distance counts as beyond it, because the neighbor may win the tie.
    """
    entries = codebooks.shape[1]
    pairwise = np.concatenate(
        [squared_distances(codebook, codebook) for codebook in codebooks]
    )
    radii = np.full(len(pairwise), -1)
    np.maximum.at(radii, labels, distances)
    is_other = np.arange(entries) != np.arange(len(pairwise))[:, None] % entries
    ball, index = np.nonzero(is_other & (pairwise <= 4 * radii[:, None]))
    nearest_first = np.lexsort((pairwise[ball, index], ball))
    neighbors = (ball - ball % entries + index)[nearest_first]
    thresholds = pairwise[ball, index][nearest_first]
    offsets = sizes_to_offsets(np.bincount(ball, minlength=len(pairwise)))

    active = np.arange(len(labels))
    for ring in range(np.diff(offsets).max(initial=0)):
        slots = offsets[labels[active]] + ring
        is_beyond = (slots < offsets[labels[active] + 1]) & (
            thresholds.take(slots, mode="clip") <= 4 * distances[active]
        )
        active = active[is_beyond]
        yield active, neighbors[slots[is_beyond]]


def reassign_codes(
    points: np.ndarray, codebooks: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid and the squared distance to it, given the previous ``labels``."""
    centroids = codebooks.reshape(-1, points.shape[1])
    current_dists = squared_norms(points - centroids.take(labels, axis=0))
    nearest = labels.copy()
    min_dists = current_dists.copy()
    for active, candidates in iter_ring_candidates(codebooks, labels, current_dists):
        dists = squared_norms(
            points.take(active, axis=0) - centroids.take(candidates, axis=0)
        )
        is_better = (dists < min_dists[active]) | (
            (dists == min_dists[active]) & (candidates < nearest[active])
        )
        nearest[active[is_better]], min_dists[active[is_better]] = (
            candidates[is_better],
            dists[is_better],
        )
    return nearest, min_dists


def _most_common_dimension(vectors: DataFrame, parts: int) -> int:
    length = F.col("length")
    lengths = vectors.select(F.size("vector").alias("length")).where(
        (length > 0) & (length % parts == 0)
    )
    most_common = (
        lengths.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    return most_common.length if most_common else parts


def _to_global_entry_ids(codes: pa.Array, parts: int, entries: int) -> np.ndarray:
    """Convert codes to a flat array of centroid ids, one per subvector, that are unique across codebooks."""
    return (
        Ragged.of_bytes(codes).values.reshape(-1, parts) + entries * np.arange(parts)
    ).ravel()


def _assign_codes(codebooks: np.ndarray, batches: Batches) -> Batches:
    """Assign each subvector to its nearest centroid. Rows with no previous code are compared with every centroid."""
    parts, entries, subvector_dim = codebooks.shape
    for batch in filter(len, batches):
        points = to_matrix(batch["vector"], subvector_dim)
        if "code" in batch.column_names:
            nearest, min_dists = reassign_codes(
                points, codebooks, _to_global_entry_ids(batch["code"], parts, entries)
            )
            batch = batch.drop_columns(_CODE_SCHEMA.names)
        else:
            nearest, min_dists = np.empty((2, len(points)), np.int64)
            for subspace, codebook in enumerate(codebooks):
                dists = squared_distances(points[subspace::parts], codebook)
                nearest[subspace::parts], min_dists[subspace::parts] = dists.argmin(
                    axis=1
                ), dists.min(axis=1)
        codes = Ragged(
            (nearest % entries).astype(np.uint8), np.arange(len(batch) + 1) * parts
        )
        yield batch.append_column("code", codes.to_binary()).append_column(
            "error", pa.array(codes.sums(min_dists))
        )
