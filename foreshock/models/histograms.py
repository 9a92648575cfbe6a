"""Per-task histogram aggregation for one tree level, and split selection from the merged histograms.

A *block* is a tuple of a seed, the binned feature values, the labels and, for boosting, the margins. A tree is a list
of ``SPLIT_DTYPE`` arrays, one per level; node i in a level of n nodes has children i and n + i. Histograms hold integer
values, so their sums do not depend on how blocks are distributed across tasks.
"""

import gc
import math
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32
# A row's node index must fit in one byte.
MAX_DEPTH = 8
# Rows in bins above ``cut`` go right. ``left`` and ``right`` each hold a total weight and a weighted target sum.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i2"),
        ("cut", "u1"),
        ("gain", "f8"),
        ("left", "f8", 2),
        ("right", "f8", 2),
    ]
)
RESIDUAL_UNIT = 2.0**-18

_BLOCK_ROWS = 2**15
# A row count and a residual sum are packed into one integer. The count increment, ``_ONE_ROW``, is more than twice
# the largest possible residual sum of ``_MOST_ROWS_IN_ONE`` rows.
_ONE_ROW, _MOST_ROWS_IN_ONE = 2**42, 2**20
_NUM_RANDOM_VALUES = 2**16
_GAIN_EPSILON = 1e-24
# Aggregating features in pairs halves the work per row, as long as the joint histograms stay small.
_MAX_PAIRED_NODES = 4
# Well above the number of objects a task creates, but below the number its imported modules hold.
_MAX_OBJECTS_SCANNED = 20_000

Block = tuple[int, np.ndarray, np.ndarray, np.ndarray | None]
SplitRules = Sequence[tuple[np.ndarray, np.ndarray]]


def pack_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's ``inputs`` and pack them with ``label`` into evenly sized blocks, one byte per value."""

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        inputs = batch["inputs"].flatten().to_numpy().reshape(-1, len(thresholds))
        return np.array(
            [*map(np.searchsorted, thresholds, inputs.T), batch["label"].to_numpy()],
            np.uint8,
        )

    if binned_batches := [bin_batch(batch) for batch in batches if batch.num_rows]:
        columns = np.concatenate(binned_batches, axis=1)
        for block in np.array_split(
            columns, math.ceil(columns.shape[1] / _BLOCK_ROWS), axis=1
        ):
            yield pa.record_batch({"block": [block.tobytes()]})


def unpack_block(features: int, row: Sequence[bytes]) -> Block:
    """Deserialize a block. Its seed is a checksum of its content, so it samples the same rows in any task."""
    columns = np.frombuffer(row[0], np.uint8).reshape(features + 1, -1)
    return zlib.crc32(row[0]), columns[:-1], columns[-1], None


def with_modules_frozen(blocks: Iterable[Block]) -> Iterable[Block]:
    """Exclude the loaded modules from the worker's garbage collection and return ``blocks`` unchanged.

    Workers run GC after every task. With pandas and Arrow loaded, that takes as long as aggregating a million rows.
    """
    if len(gc.get_objects()) > _MAX_OBJECTS_SCANNED:
        gc.collect()
        gc.freeze()
    return blocks


def get_split_rules(levels: Sequence[np.ndarray]) -> SplitRules:
    """Return the features and cuts of each level, the only split fields that tasks need."""
    return [(level["feature"].copy(), level["cut"].copy()) for level in levels]


def _traverse_levels(
    right_masks: Iterable[np.ndarray], rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Route rows through the levels and return each row's final node index and each final node's row bitmask."""
    node_masks = np.full((1, math.ceil(rows / 8)), 255, np.uint8)
    node_ids = np.zeros(rows, np.uint8)
    for depth, level_masks in enumerate(right_masks):
        right = node_masks & level_masks
        node_masks = np.concatenate([node_masks ^ right, right])
        node_ids += np.unpackbits(np.bitwise_or.reduce(right), count=rows) * 2**depth
    return node_ids, node_masks


def assign_nodes(right_masks: Iterable[np.ndarray], rows: int) -> np.ndarray:
    """Return each row's final node index, given a bitmask per level and node of the rows that would go right."""
    return _traverse_levels(right_masks, rows)[0]


def _right_branch_masks(bins: np.ndarray, turns: SplitRules) -> Iterator[np.ndarray]:
    return (np.packbits(bins[feature] > cut[:, None], axis=1) for feature, cut in turns)


def _random_uint16(rows: int, *seeds: int) -> np.ndarray:
    return np.random.PCG64(seeds).random_raw(math.ceil(rows / 4)).view(np.uint16)[:rows]


def _route_to_counted_child(
    split_masks: np.ndarray, turns: SplitRules, counts_left: np.ndarray, rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's node index at the last level of ``turns``, and whether it goes to that node's counted child.

    ``split_masks`` holds, for each feature and cut, a bitmask of the rows that would go right.
    """
    node_ids = np.zeros(rows, np.uint8)
    if not turns:
        return node_ids, np.ones(rows, bool)
    node_masks = np.empty((2 ** len(turns), split_masks.shape[1]), np.uint8)
    node_masks[0] = 255
    for depth, (feature, cut) in enumerate(turns):
        current = node_masks[: 2**depth]
        right = node_masks[2**depth : 2 ** (depth + 1)]
        split_masks.take(
            feature.astype(np.intp) * MAX_BINS + cut, axis=0, out=right, mode="clip"
        )
        right &= current
        goes_right = np.bitwise_or.reduce(right)
        if depth < len(turns) - 1:
            current ^= right
            node_ids += np.unpackbits(goes_right, count=rows) * 2**depth
    return node_ids, np.unpackbits(
        goes_right ^ np.bitwise_or.reduce(current[counts_left]), count=rows
    ).view(bool)


def _joint_bin_indices(bins: np.ndarray) -> np.ndarray:
    """Return each row's index into the joint histogram of each feature pair."""
    indices = np.multiply(bins[::2], MAX_BINS, dtype=np.uint16)
    indices[: len(bins) // 2] += bins[1::2]
    return indices


def _histogram_indices(
    bins: np.ndarray, labels: np.ndarray, pair_features: bool
) -> np.ndarray:
    """Return each row's index into the class histogram of each feature or feature pair."""
    indices = _joint_bin_indices(bins) if pair_features else bins.astype(np.uint16)
    return np.ascontiguousarray((indices * 2 + labels).T)


def _marginalize_pairs(
    counts: np.ndarray, features: int, per_cell: int = 2
) -> np.ndarray:
    joint = counts.reshape(len(counts), -1, MAX_BINS, MAX_BINS, per_cell)
    marginals = np.stack([joint.sum(axis, counts.dtype) for axis in (3, 2)], axis=1)
    return marginals.reshape(2 * len(counts), -1)[:features]


def class_counts(
    turns: SplitRules,
    counts_left: np.ndarray,
    seed: int,
    bootstrap: bool,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each forest tree's index and the row counts for one child of each node, by feature, node, bin and class.

    The nodes are those at the last level of ``turns``, and ``counts_left`` selects the child. If ``turns`` is empty,
    the root is counted. With ``bootstrap``, each tree samples each row a Poisson(1)-distributed number of times.
    """
    num_trees = len(counts_left)
    num_nodes = counts_left.shape[-1]
    poisson_cdf = (
        np.cumsum([_NUM_RANDOM_VALUES / math.e / math.factorial(k) for k in range(12)])
        if bootstrap
        else [0]
    )
    weight_by_draw = np.searchsorted(
        poisson_cdf, np.arange(_NUM_RANDOM_VALUES) + 0.5
    ).astype(np.int32)
    min_sampled_draw = int(np.count_nonzero(weight_by_draw == 0))
    pair_features = num_nodes <= _MAX_PAIRED_NODES
    cells_per_node = MAX_BINS ** (1 + pair_features) * 2
    rules_by_tree = [
        [(feature[tree], cut[tree]) for feature, cut in turns]
        for tree in range(num_trees)
    ]
    counts = None
    for block_seed, bins, labels, _ in blocks:
        (num_features, num_rows), indices = bins.shape, _histogram_indices(
            bins, labels, pair_features
        )
        split_masks = np.stack(
            [np.packbits(bins > cut, axis=1) for cut in range(MAX_BINS)], axis=1
        ).reshape(num_features * MAX_BINS, -1)
        if counts is None:
            counts = np.zeros(
                (num_trees, indices.shape[1], num_nodes * cells_per_node), np.int32
            )
        for tree, tree_rules in enumerate(rules_by_tree):
            node_ids, is_counted = _route_to_counted_child(
                split_masks, tree_rules, counts_left[tree], num_rows
            )
            draws = _random_uint16(num_rows, seed, tree, block_seed)
            sampled_rows = np.flatnonzero(is_counted & (draws >= min_sampled_draw))
            weights = weight_by_draw.take(draws.take(sampled_rows))
            sampled_indices = indices.take(sampled_rows, axis=0).T.copy()
            if num_nodes > 1:
                sampled_indices += np.multiply(
                    node_ids.take(sampled_rows), cells_per_node, dtype=np.uint16
                )
            for histogram, cell_indices in zip(
                counts[tree], sampled_indices, strict=True
            ):
                np.add.at(histogram, cell_indices.astype(np.intp), weights)
    for tree, tree_counts in enumerate(() if counts is None else counts):
        yield tree, (
            _marginalize_pairs(tree_counts, num_features)
            if pair_features
            else tree_counts
        ).reshape(num_features, num_nodes, MAX_BINS, 2)


def derive_child_histograms(
    parents: np.ndarray, counted: np.ndarray, counts_left: np.ndarray
) -> np.ndarray:
    """Return a level's histograms, subtracting each counted child from its parent to derive the sibling."""
    right = np.where(counts_left[:, None, None], parents - counted, counted)
    return np.concatenate([parents - right, right], axis=1)


def residual_sums(
    turns: SplitRules,
    wanted: np.ndarray,
    seeds: Sequence[int],
    row_share: float,
    features: int,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield the row counts and residual sums of a boosting round, by feature, ``wanted`` node and bin.

    The first tree fits the labels encoded as -1 and 1; later trees fit the negative gradient of the log loss. Features
    are aggregated in pairs, in joint histograms that accumulate across many blocks.
    """
    slot_by_node = np.full(2 ** len(turns), len(wanted), np.uint8)
    slot_by_node[wanted] = np.arange(len(wanted))
    sums = np.zeros((features, len(wanted) * MAX_BINS, 2))
    joint = np.zeros((math.ceil(features / 2), len(wanted) * MAX_BINS**2), np.int64)
    buffered_rows = 0

    def flush_joint_histograms() -> None:
        counts, totals = np.divmod(
            _marginalize_pairs(joint, features, per_cell=1) + _ONE_ROW // 2, _ONE_ROW
        )
        sums[..., 0] += counts
        sums[..., 1] += totals - _ONE_ROW // 2
        joint.fill(0)

    for block_seed, bins, labels, margins in blocks:
        node_ids, node_masks = _traverse_levels(
            _right_branch_masks(bins, turns), len(labels)
        )
        is_counted = np.unpackbits(
            np.bitwise_or.reduce(node_masks[wanted]), count=len(labels)
        ).view(bool)
        sampled_rows = np.flatnonzero(
            is_counted
            & (
                _random_uint16(len(labels), *seeds, block_seed)
                < round(row_share * _NUM_RANDOM_VALUES)
            )
        )
        if (buffered_rows := buffered_rows + len(sampled_rows)) > _MOST_ROWS_IN_ONE:
            flush_joint_histograms()
            buffered_rows = len(sampled_rows)
        signs = labels.take(sampled_rows) * 2.0 - 1
        residuals = (
            signs
            if margins is None
            else 4 * signs / (1 + np.exp(2 * signs * margins.take(sampled_rows)))
        )
        packed_values = np.rint(residuals / RESIDUAL_UNIT).astype(np.int64) + _ONE_ROW
        indices = _joint_bin_indices(bins).take(sampled_rows, axis=1)
        if len(wanted) > 1:
            index_dtype = np.min_scalar_type(joint.shape[1])
            indices = indices + np.multiply(
                slot_by_node.take(node_ids.take(sampled_rows)),
                MAX_BINS**2,
                dtype=index_dtype,
            )
        for histogram, cell_indices in zip(joint, indices, strict=True):
            np.add.at(histogram, cell_indices.astype(np.intp), packed_values)
    flush_joint_histograms()
    yield sums.reshape(features, len(wanted), MAX_BINS, 2)


def with_tree_added(turns: SplitRules, steps: np.ndarray, block: Block) -> Block:
    """Return the block with each row's margin incremented by its leaf's value in ``steps``."""
    block_seed, bins, labels, margins = block
    margin_deltas = steps.astype(np.float32).take(
        assign_nodes(_right_branch_masks(bins, turns), len(labels))
    )
    return (
        block_seed,
        bins,
        labels,
        margin_deltas if margins is None else margins + margin_deltas,
    )


def find_best_splits(
    histograms: np.ndarray,
    sampled_features: np.ndarray,
    is_splittable: np.ndarray,
    weight_matrix: np.ndarray,
) -> np.ndarray:
    """For each splittable node, find the split among ``sampled_features`` with the largest variance reduction.

    ``weight_matrix`` maps a bin's two statistics to a weight and a weighted sum. For two classes, variance is half the
    Gini impurity. A node that is not split has zero gain and sends all its rows left.
    """
    cumulative = histograms.cumsum(axis=2).swapaxes(0, 1)
    left, right = (
        (side @ weight_matrix).reshape(len(cumulative), -1, 2)
        for side in (cumulative, cumulative[:, :, -1:] - cumulative)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[..., 1] / left[..., 0] - right[..., 1] / right[..., 0]
        gains = np.nan_to_num(
            left[..., 0]
            * right[..., 0]
            * (mean_diff / (left[..., 0] + right[..., 0])) ** 2
        )
    node_ids = np.arange(len(cumulative))
    best = np.where(
        is_splittable & (gains.max(axis=1) > _GAIN_EPSILON),
        gains.argmax(axis=1),
        MAX_BINS - 1,
    )
    splits = np.empty(len(node_ids), SPLIT_DTYPE)
    splits["feature"], splits["cut"] = (
        sampled_features[best // MAX_BINS, node_ids],
        best % MAX_BINS,
    )
    splits["gain"], splits["left"], splits["right"] = (
        gains[node_ids, best],
        left[node_ids, best],
        right[node_ids, best],
    )
    return splits
