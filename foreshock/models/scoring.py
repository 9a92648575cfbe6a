"""Vectorized batch scoring with the trees of a saved model.

Spark ML gives every task its own copy of all nodes and traverses all trees row by row, which is memory-bound. This
module evaluates a batch one tree at a time, using a row bitmask per split rule. The scores match Spark ML's.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.models.histograms import MAX_DEPTH, assign_nodes

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlatTrees(NamedTuple):
    """Trees padded to a uniform depth. A rule is a feature index and the threshold above which rows go right.

    Each array in ``levels`` holds a rule index per tree and node. ``leaves`` holds, per tree and leaf, the two class
    probabilities for a forest or the weighted prediction for boosting.
    """

    rules: list[tuple[int, float]]
    levels: list[np.ndarray]
    leaves: np.ndarray
    is_forest: bool

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. ``inputs`` must be finite and have shape (features, rows)."""
        num_rows = inputs.shape[1]
        rule_masks = np.array(
            [
                np.packbits(inputs[feature] > threshold)
                for feature, threshold in self.rules
            ]
        )
        sums = np.zeros((num_rows, self.leaves.shape[2]))
        for tree, leaves in enumerate(self.leaves):
            sums += leaves.take(
                assign_nodes(
                    (rule_masks[level[tree]] for level in self.levels), num_rows
                ),
                axis=0,
            )
        return (
            sums[:, 1] / (sums[:, 0] + sums[:, 1])
            if self.is_forest
            else 1 - 1 / (1 + np.exp(2 * sums[:, 0]))
        )

    def score(self, inputs: Column) -> Column:
        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.scores(batch.flatten().to_numpy().reshape(len(batch), -1).T.copy())
            )

        return F.arrow_udf(score_batch, "double")(inputs)


def flatten_trees(model: Model, nodes_df: DataFrame) -> FlatTrees | None:
    """Flatten a binary classifier's trees. Return None if they exceed ``MAX_DEPTH`` or have categorical splits."""
    is_forest = isinstance(model, RandomForestClassificationModel)
    node = F.col("nodeData")
    split = F.col("nodeData.split")
    threshold = F.when(
        node.leftChild >= 0, F.get(split.leftCategoriesOrThreshold, 0)
    ).otherwise(np.inf)
    value_cols = (
        [F.get(node.impurityStats, label) for label in (0, 1)]
        if is_forest
        else [node.prediction]
    )
    index_cols = [
        "treeID",
        node.id,
        node.leftChild,
        node.rightChild,
        F.greatest(split.featureIndex, F.lit(0)),
    ]
    table = nodes_df.select(
        *index_cols, split.numCategories, threshold, *value_cols
    ).toArrow()
    columns = [column.to_numpy() for column in table.columns]
    sort_order = np.lexsort((columns[1], columns[0]))
    _, ids, left, right, features, num_categories, thresholds, *node_values = (
        column[sort_order] for column in columns
    )
    if (num_categories >= 0).any():
        return None

    rules, rule_by_node = np.unique(
        np.stack([features, thresholds], axis=1), axis=0, return_inverse=True
    )
    frontier = roots = np.flatnonzero(ids == 0)[:, None]
    levels = []
    while (is_split := left[frontier] >= 0).any():
        if len(levels) == MAX_DEPTH:
            return None
        levels.append(rule_by_node[frontier].astype(np.int32))
        frontier = np.concatenate(
            [
                np.where(is_split, roots + child[frontier], frontier)
                for child in (left, right)
            ],
            axis=1,
        )
    leaves = np.stack(node_values, axis=1)[frontier]
    if is_forest:
        totals = leaves.sum(axis=2, keepdims=True)
        leaves = leaves / np.where(totals == 0, 1, totals)
    else:
        leaves = leaves * np.array(model.treeWeights)[:, None, None]
    return FlatTrees(
        [(int(feature), threshold) for feature, threshold in rules.tolist()],
        levels,
        leaves,
        is_forest,
    )
