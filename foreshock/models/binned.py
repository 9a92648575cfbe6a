"""Histogram-based training of random forests and boosted trees on large matrices, cached as one byte per feature.

Spark ML stores a sample count and a node id per row and tree, which takes kilobytes per row for a forest. This module
recomputes both on each pass. The algorithm matches Spark ML's: 32 bins, one full pass per level, and the same sampling
rates, split criterion and loss. Only the random draws differ, and the result is a standard Spark ML model.
"""

import math
import re
from collections.abc import Mapping, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from foreshock.models import histograms
from foreshock.models.histograms import (
    MAX_BINS,
    MAX_DEPTH,
    RESIDUAL_UNIT,
    find_best_splits,
    derive_child_histograms,
    get_split_rules,
)
from foreshock.models.tree_files import Tree, build_spark_model
from foreshock.workspace import get_scratch_root

ROUNDS_PER_CHECKPOINT = 25

# Approximate sample size for computing bin thresholds, as in Spark ML. The trees are trained on all rows.
_THRESHOLD_SAMPLE_ROWS = 10_000
_MOST_ROWS_PER_TASK = 8_000_000
_MAX_DRIVER_PARTIAL_SUMS = 64
_CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_SHARED_PARAMETERS = {"maxDepth", "featureSubsetStrategy", "seed"}
_SUPPORTED_PARAMETERS = {
    RandomForestClassifier: _SHARED_PARAMETERS | {"numTrees", "bootstrap"},
    GBTClassifier: _SHARED_PARAMETERS
    | {"maxIter", "stepSize", "subsamplingRate", "lossType"},
}


class FittedTrees(NamedTuple):
    """Fitted trees, their weights, and the bin thresholds of each feature."""

    trees: list[Tree]
    weights: list[float]
    thresholds: list[np.ndarray]

    def model(self, spark: SparkSession, estimator: Estimator) -> Model:
        """Build a Spark ML model from the trees, truncated to ``estimator``'s max depth.

        A forest's upper levels do not depend on the depth it was trained to.
        """
        trees = [tree[: estimator.getMaxDepth()] for tree in self.trees]
        return build_spark_model(spark, estimator, trees, self.weights, self.thresholds)


def can_fit_binned(kind: type[Estimator], parameters: Mapping[str, object]) -> bool:
    """Return whether ``fit_binned`` supports these parameters. Features per split must be a count or a fraction."""
    return (
        parameters.keys() <= _SUPPORTED_PARAMETERS.get(kind, set())
        and 1 <= parameters.get("maxDepth", 1) <= MAX_DEPTH
        and re.fullmatch(r"\d*\.?\d+", parameters.get("featureSubsetStrategy", ""))
        is not None
    )


def fit_binned(
    estimator: Estimator,
    rows: DataFrame,
    size: int,
    class_weights: Sequence[float],
    rows_worth_a_task: int,
) -> FittedTrees:
    """Fit the trees configured by ``estimator`` to ``size`` materialized rows with an ``inputs`` array and a ``label``.

    Only random forests are trained with class weights.
    """
    spark = rows.sparkSession
    get_scratch_root(spark)
    sample = rows.sample(
        min(_THRESHOLD_SAMPLE_ROWS / size, 1.0), estimator.getSeed()
    ).collect()
    weights = np.take(class_weights, [int(row.label) for row in sample])
    thresholds = [
        _compute_bin_thresholds(values, weights)
        for values in np.array([row.inputs for row in sample]).T
    ]

    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        min(math.ceil(size / rows_worth_a_task), cores), size // _MOST_ROWS_PER_TASK
    )
    packed = rows.mapInArrow(
        partial(histograms.pack_blocks, thresholds), "block binary"
    ).repartition(num_tasks)
    blocks = packed.rdd.map(partial(histograms.unpack_block, len(thresholds))).persist(
        _CACHE_STORAGE_LEVEL
    )
    try:
        if isinstance(estimator, GBTClassifier):
            trees, tree_weights = _boosted_trees(estimator, blocks, len(thresholds))
        else:
            trees = _fit_random_forest(
                estimator, blocks, len(thresholds), class_weights
            )
            tree_weights = [1.0] * len(trees)
    finally:
        blocks.unpersist()
    return FittedTrees(trees, tree_weights, thresholds)


def _compute_bin_thresholds(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent values, or those nearest the weighted quantiles if there are too many."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    nearest = np.searchsorted(
        (cum_weights[:-2] + cum_weights[1:-1]) / 2,
        cum_weights[-1] * np.arange(1, MAX_BINS) / MAX_BINS,
    )
    return midpoints[np.unique(nearest)]


def _sample_node_features(
    rng: np.random.Generator, estimator: Estimator, features: int, nodes: int
) -> np.ndarray:
    """Sample the candidate split features of each node, as one column per node in ascending order."""
    strategy = estimator.getFeatureSubsetStrategy()
    subset_size = (
        int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * features)
    )
    return np.sort(
        rng.random((features, nodes)).argsort(axis=0)[:subset_size], axis=0
    ).astype(np.int16)


def _active_child_mask(splits: np.ndarray) -> np.ndarray:
    return np.concatenate([splits["gain"] > 0] * 2, axis=-1)


def _fit_random_forest(
    estimator: Estimator, blocks: RDD, features: int, class_weights: Sequence[float]
) -> list[Tree]:
    """Grow all trees one level per pass. Histograms are reduced by tree, and only splits are collected to the driver.

    Only each node's smaller child is aggregated, so a level's histograms stay cached until the next level is computed.
    """
    num_trees = estimator.getNumTrees()
    seed = estimator.getSeed() % 2**64
    rng, (negative_weight, positive_weight) = np.random.default_rng(seed), class_weights
    weight_matrix = np.array([[negative_weight, 0], [positive_weight, positive_weight]])
    to_row_counts = np.linalg.inv(weight_matrix).sum(axis=1)
    num_tasks = min(blocks.getNumPartitions(), num_trees)

    def build_histograms(levels: list[np.ndarray], use_left: np.ndarray) -> RDD:
        count_classes = partial(
            histograms.class_counts,
            get_split_rules(levels),
            use_left,
            seed,
            estimator.getBootstrap(),
        )
        return blocks.mapPartitions(count_classes).reduceByKey(
            partial(np.add, dtype=np.int64), num_tasks
        )

    def build_child_histograms(levels: list[np.ndarray], parent_hists: RDD) -> RDD:
        use_left = (
            levels[-1]["left"] @ to_row_counts < levels[-1]["right"] @ to_row_counts
        )
        joined = parent_hists.join(build_histograms(levels, use_left), num_tasks)
        return joined.map(
            lambda kv: (kv[0], derive_child_histograms(*kv[1], use_left[kv[0]])),
            preservesPartitioning=True,
        )

    def find_level_splits(levels: list[np.ndarray], hists: RDD) -> np.ndarray:
        is_active = (
            _active_child_mask(levels[-1]) if levels else np.ones((num_trees, 1), bool)
        )
        nodes = np.arange(is_active.shape[1])
        candidates = np.array(
            [
                _sample_node_features(rng, estimator, features, len(nodes))
                for _ in range(num_trees)
            ]
        )

        def find_tree_splits(tree: int, hist: np.ndarray) -> tuple[int, np.ndarray]:
            return tree, find_best_splits(
                hist[candidates[tree], nodes],
                candidates[tree],
                is_active[tree],
                weight_matrix,
            )

        return np.array(
            [
                splits
                for _, splits in sorted(
                    hists.map(lambda kv: find_tree_splits(*kv)).collect()
                )
            ]
        )

    levels = []
    parent_hists = hists = build_histograms(levels, np.ones((num_trees, 1), bool))
    try:
        for _ in range(estimator.getMaxDepth() - 1):
            levels.append(
                find_level_splits(levels, hists.persist(_CACHE_STORAGE_LEVEL))
            )
            if parent_hists is not hists:
                parent_hists.unpersist()
            parent_hists, hists = hists, build_child_histograms(levels, hists)
        levels.append(find_level_splits(levels, hists))
    finally:
        parent_hists.unpersist()
        hists.unpersist()
    return list(zip(*levels, strict=True))


def _boosted_trees(
    estimator: Estimator, blocks: RDD, features: int
) -> tuple[list[Tree], list[float]]:
    """Fit boosted trees and return them with their weights.

    Each iteration caches the rows with updated margins and unpersists the previous ones.
    """
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    trees = [_fit_boosted_tree(estimator, blocks, features, 0)]
    prev_blocks = blocks
    try:
        for iteration, weight in enumerate(weights[:-1], 1):
            update_margins = partial(
                histograms.with_tree_added,
                get_split_rules(trees[-1]),
                weight * _leaf_means(trees[-1]),
            )
            prev_blocks, blocks = blocks, blocks.map(update_margins).persist(
                _CACHE_STORAGE_LEVEL
            )
            if iteration % ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            trees.append(_fit_boosted_tree(estimator, blocks, features, iteration))
            prev_blocks.unpersist()
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()
    return trees, weights


def _fit_boosted_tree(
    estimator: Estimator, blocks: RDD, features: int, iteration: int
) -> Tree:
    """Fit one tree, aggregating only each node's smaller child and deriving its sibling by histogram subtraction."""
    seeds = (estimator.getSeed() % 2**64, iteration)
    rng = np.random.default_rng(seeds)
    weight_matrix = np.diag([1, RESIDUAL_UNIT])
    use_tree_reduce = blocks.getNumPartitions() > _MAX_DRIVER_PARTIAL_SUMS
    subsampling_rate = estimator.getSubsamplingRate()
    levels = []

    def build_histograms(node_ids: np.ndarray) -> np.ndarray:
        sum_residuals = partial(
            histograms.residual_sums,
            get_split_rules(levels),
            node_ids,
            seeds,
            subsampling_rate,
            features,
        )
        partial_sums = blocks.mapPartitions(
            histograms.with_modules_frozen
        ).mapPartitions(sum_residuals)
        return (
            partial_sums.treeReduce(add)
            if use_tree_reduce
            else partial_sums.reduce(add)
        )

    hists = build_histograms(np.arange(1))
    is_active = np.ones(1, bool)
    while True:
        nodes = np.arange(len(is_active))
        candidates = _sample_node_features(rng, estimator, features, len(nodes))
        levels.append(
            splits := find_best_splits(
                hists[candidates, nodes], candidates, is_active, weight_matrix
            )
        )
        is_active = _active_child_mask(splits)
        if len(levels) == estimator.getMaxDepth() or not is_active.any():
            return levels
        right_is_smaller = splits["right"][:, 0] < splits["left"][:, 0]
        smaller_hists = build_histograms(nodes + len(nodes) * right_is_smaller)
        hists = derive_child_histograms(hists, smaller_hists, ~right_is_smaller)


def _leaf_means(tree: Tree) -> np.ndarray:
    counts, sums = np.concatenate([tree[-1]["left"], tree[-1]["right"]]).T
    return sums / np.maximum(counts, 1)
