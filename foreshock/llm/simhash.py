"""Find near-duplicate groups with SimHash (Charikar, 2002), using a segment-popcount embedding to find candidates.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its 2-bit segments; wider segments
would distinguish far fewer points. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on their Hamming distance, and the search becomes a range join on points:

1. Coordinates are grouped into blocks. Points within distance ``r`` differ in at most ``r`` blocks, so they share a
   unit cell in at least one of the grids that ignore ``r`` blocks. Larger inputs use more, and therefore finer, grids.
2. Each cell is scanned in order of coordinate sum, which also differs by at most ``r`` between neighbors.
3. Candidate pairs within Manhattan distance ``r`` are verified by Hamming distance. Each task emits only a spanning
   forest of the matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import (
    Batches,
    Ragged,
    find_words,
    is_ascii_whitespace,
    map_batches,
    map_chunks,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from foreshock.llm.corpus import select_id_and_text, stored
from foreshock.llm.union_find import UnionFind, find_component_roots
from foreshock.llm.xxh64 import xxh64
from foreshock.operators.joins import SkewSafeLookup

SEED = 42
NUM_SEGMENTS = 32
POINTS_PER_TILE = 4096

_LOW_BITS = 0x5555555555555555
# Probability that two random fingerprints match on a coordinate, and the target maximum of random points per cell.
_CHANCE_EQUAL, _POINTS_PER_CELL = 3 / 8, 256
_MAX_GRIDS = 2000
_SAMPLES_PER_TILE = 64
_SHINGLE_BATCH_SIZE = 2**16
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_points: int = POINTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group) for each input row.

    Fingerprints match if they differ in at most ``max_distance`` bits, and groups are the connected components of the
    matches. Identical fingerprints are deduplicated before the search. Cells with more than ``tile_points`` points are
    split across tasks, which does not affect the result.

    Null and blank texts have fingerprint 0 and match like any other. Matching uses only the text, so duplicate rows
    get identical results and a null id gets the minimum non-null id in its group, if any. Other columns are ignored.
    Long texts are not truncated, tied bits resolve to 0, and empty input produces empty output.
    """
    grouped_df = stored(
        assign_fingerprint_groups(
            select_id_and_text(documents), shingle_words, max_distance, tile_points
        ),
        "groups",
    )
    group_stats_df = grouped_df.groupBy("group").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("members")
    )
    min_id_lookup = SkewSafeLookup(
        stored(group_stats_df.where("members > 1").drop("members"), "group-names"),
        ["group"],
    )
    component_id = F.coalesce("least_id", "doc_id").alias("component_id")
    return min_id_lookup.join(grouped_df, "left").select(
        "doc_id", "fingerprint", component_id
    )


def assign_fingerprint_groups(
    df: DataFrame,
    shingle_words: int,
    max_distance: int,
    tile_points: int = POINTS_PER_TILE,
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``group``, the minimum fingerprint in the row's connected component."""
    fingerprints_df = stored(fingerprints(df, shingle_words), "fingerprints")
    points_df = stored(fingerprints_df.select("fingerprint").distinct(), "points")
    roots_df = find_component_roots(
        find_spanning_edges(points_df, max_distance, tile_points)
    )
    joined_df = SkewSafeLookup(
        roots_df.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    ).join(fingerprints_df, "left")
    return joined_df.select(
        *fingerprints_df.columns, F.coalesce("root", "fingerprint").alias("group")
    )


def fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with a 64-bit ``fingerprint`` made of the bits set in more than half of its shingle hashes.

    Text is ASCII-lowercased and split on whitespace. Each shingle is joined with spaces and hashed with XXH64, and
    repeated shingles count every time. A text with fewer than ``shingle_words`` words yields one shingle, and a text
    with no words has fingerprint 0.
    """
    schema = f"{df.drop('text').schema.toDDL()}, fingerprint long"
    return map_chunks(df, partial(_compute_fingerprints, shingle_words), schema)


def find_spanning_edges(
    points_df: DataFrame, max_distance: int, tile_points: int
) -> DataFrame:
    """Return ``node``, ``root`` edges that connect distinct fingerprints just as all pairs within ``max_distance`` would."""
    if not 0 <= max_distance < NUM_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {NUM_SEGMENTS - 1}.")
    masks = F.array(
        *[
            F.lit(mask).cast("long")
            for mask in choose_grid_masks(points_df.count(), max_distance)
        ]
    )
    point = embedding(F.col("fingerprint")).alias("point")
    exploded_df = points_df.select("fingerprint", point, F.explode(masks).alias("mask"))
    cell = F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask")))
    tiled_df = _split_skewed_cells(
        exploded_df.select("fingerprint", cell.alias("cell")), tile_points
    )
    # The sort order has no ties, so a retried task produces the same spanning forest as the failed attempt.
    sorted_df = tiled_df.repartition("cell").sortWithinPartitions(
        "cell", F.bit_count("fingerprint"), "fingerprint"
    )
    embedded_df = sorted_df.select("*", point)
    return map_batches(
        embedded_df, partial(_link_within_cells, max_distance), "node long, root long"
    )


def embedding(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so that XOR and popcount give the Manhattan distance."""
    low = fingerprint.bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(_LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def choose_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, as a signed long, that selects the coordinates the grid uses."""

    def is_too_coarse(num_blocks: int) -> bool:
        return (
            num_points
            * _CHANCE_EQUAL ** (NUM_SEGMENTS * (1 - max_distance / num_blocks))
            > _POINTS_PER_CELL
        )

    num_blocks = min(max_distance + 2, NUM_SEGMENTS)
    while (
        num_blocks < NUM_SEGMENTS
        and is_too_coarse(num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MAX_GRIDS
    ):
        num_blocks += 1
    block_masks = [
        sum(0b11 << 2 * segment for segment in range(block, NUM_SEGMENTS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]


def _split_skewed_cells(cells_df: DataFrame, tile_points: int) -> DataFrame:
    """Hash-partition each oversized cell into strips, and make each pair of strips a separate cell.

    Any split finds the same matches, so cell sizes are estimated from a sample of the points.
    """
    sample_interval = max(tile_points // _SAMPLES_PER_TILE, 1)
    sample_df = cells_df.where(
        F.pmod(F.hash("fingerprint"), F.lit(sample_interval)) == 0
    )
    sizes_df = (
        sample_df.groupBy("cell")
        .agg((F.count("*") * sample_interval).alias("count"))
        .where(F.col("count") > tile_points)
    )
    skewed_df = stored(
        sizes_df.select(
            "cell", F.ceil(2 * F.col("count") / tile_points).alias("strips")
        ),
        "crowded-cells",
    )
    if skewed_df.isEmpty():
        return cells_df
    salted_df = (
        SkewSafeLookup(skewed_df, ["cell"])
        .join(cells_df, "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "strips"))
    )
    other_strips = F.array_remove(
        F.sequence(F.lit(0), F.col("strips") - 1), F.col("own")
    )
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return salted_df.withColumn("other", F.explode_outer(other_strips)).select(
        "fingerprint", tile.alias("cell")
    )


def _compute_fingerprints(shingle_words: int, chunk: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(pc.ascii_lower(chunk["text"]))
    words, lengths = find_words(texts)
    word_starts = sizes_to_offsets(lengths + 1)
    normalized = np.insert(
        texts.values[~is_ascii_whitespace(texts.values)], np.cumsum(lengths), ord(" ")
    ).tobytes()
    shingle_counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = (
        word_starts[
            first_words
            + np.repeat(np.minimum(words.sizes, shingle_words), shingle_counts)
        ]
        - 1
    )
    hashes = xxh64(normalized, starts, ends - starts, SEED)

    bit_counts = np.zeros((len(texts), 8, 8))
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        start_row = row_indices[batch][0]
        end_row = row_indices[batch][-1] + 1
        bin_offsets = (row_indices[batch] - start_row) * 256
        for byte_index, values in enumerate(
            hashes[batch].view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + values, minlength=(end_row - start_row) * 256
            ).reshape(-1, 256)
            bit_counts[start_row:end_row, byte_index] += histogram @ _BYTE_TO_BITS
    majority_bits = np.packbits(2 * bit_counts > shingle_counts[:, None, None], axis=2)
    passthrough_columns = {
        name: chunk[name] for name in chunk.schema.names if name != "text"
    }
    return passthrough_columns | {"fingerprint": majority_bits.ravel().view("<i8")}


def _link_within_cells(max_distance: int, batches: Batches) -> Batches:
    for cells, simhashes, points in rebatch_by_key(
        batches, "cell", "fingerprint", "point"
    ):
        forest = UnionFind(simhashes)
        for left, right in _find_pairs_within_distance(cells, points, max_distance):
            candidates = np.flatnonzero(
                forest.may_be_apart(forest.nodes[left], forest.nodes[right])
            )
            matches = candidates[
                np.bitwise_count(
                    simhashes[left[candidates]] ^ simhashes[right[candidates]]
                )
                <= max_distance
            ]
            forest.unite(forest.nodes[left[matches]], forest.nodes[right[matches]])
        yield pa.record_batch(forest.edges())


def _find_pairs_within_distance(
    cells: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices in the same cell within Manhattan distance ``max_distance``, by increasing row offset."""
    sort_keys = np.cumsum(
        np.diff(cells, prepend=cells[:1]) != 0
    ) * 4 * NUM_SEGMENTS + np.bitwise_count(points)
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    order = np.argsort(candidate_counts)
    candidate_counts = candidate_counts[order]
    for offset in range(1, candidate_counts.max(initial=0) + 1):
        left = order[candidate_counts.searchsorted(offset) :]
        left = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        if len(left):
            yield left, left + offset
