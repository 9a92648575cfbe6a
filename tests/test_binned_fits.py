"""Test tree training on binned features against Spark ML, using a synthetic feature matrix."""

import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator

from foreshock.models import binned, ensembles, histograms
from foreshock.models.ensembles import (
    BOOSTED_TREES,
    ENSEMBLES,
    RANDOM_FOREST,
    TrainingSet,
    with_score,
)
from foreshock.sources.landing import Landing
from tests import brute_force
from tests.support import day, write_landing, collect_sorted_rows, small


@pytest.fixture(scope="module")
def matrix(spark, tmp_path_factory):
    """Build a matrix of low-cardinality features, so every binning strategy produces the same bins."""
    rng = np.random.default_rng(3)
    rows = [
        {
            "ticker": f"T{n // 300}",
            "trade_date": day(n % 300),
            "label": (label := int(rng.random() < 0.25)),
            "vol_21d": float(rng.binomial(12, 0.4 + 0.2 * label)),
            "vol_7d": float(rng.integers(20 + 5 * label)),
            "close_price": float(rng.integers(30)),
        }
        for n in range(6000)
    ]
    return Landing(
        spark, write_landing(tmp_path_factory.mktemp("archive"), feature_archive=rows)
    ).table("feature_archive")


def scores(matrix, model) -> list[float]:
    return [
        score
        for *_, score in collect_sorted_rows(
            with_score(matrix, model), "ticker", "trade_date", "score"
        )
    ]


def force_large_dataset_path(monkeypatch) -> None:
    monkeypatch.setattr(ensembles, "BINNED_FROM_ROWS", 0)
    monkeypatch.setattr(binned, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 701)
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("Many rows were left to Spark ML.")
    )


@pytest.mark.parametrize(
    "ensemble",
    [
        RANDOM_FOREST.with_parameters(
            numTrees=2, maxDepth=4, featureSubsetStrategy="13", bootstrap=False
        ),
        BOOSTED_TREES.with_parameters(
            maxIter=5, maxDepth=3, featureSubsetStrategy="1.0", subsamplingRate=1.0
        ),
    ],
    ids=lambda ensemble: ensemble.name,
)
def test_saved_model_matches_spark_ml_without_sampling(
    matrix, monkeypatch, warehouse, ensemble
):
    training_set = TrainingSet(matrix)
    expected = training_set.fit(ensemble)
    force_large_dataset_path(monkeypatch)
    model = warehouse.models.load(
        warehouse.models.register("binned", training_set.fit(ensemble))
    ).model
    assert (model.totalNumNodes, model.treeWeights) == (
        expected.totalNumNodes,
        expected.treeWeights,
    )
    assert scores(matrix, model) == pytest.approx(scores(matrix, expected), abs=1e-6)
    assert model.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-5
    )


@pytest.mark.parametrize("ensemble", ENSEMBLES, ids=lambda ensemble: ensemble.name)
def test_sampled_fit_matches_spark_ml_auc_and_is_independent_of_task_count(
    matrix, monkeypatch, ensemble
):
    training_set = TrainingSet(matrix)
    labels = [
        label
        for *_, label in collect_sorted_rows(matrix, "ticker", "trade_date", "label")
    ]
    expected = scores(matrix, training_set.fit(small(ensemble)))
    force_large_dataset_path(monkeypatch)
    single_task_scores = scores(matrix, training_set.fit(small(ensemble)))
    assert brute_force.roc_auc(single_task_scores, labels) == pytest.approx(
        brute_force.roc_auc(expected, labels), abs=0.02
    )
    assert np.mean(single_task_scores) == pytest.approx(np.mean(expected), abs=0.03)
    monkeypatch.setattr(binned, "_MOST_ROWS_PER_TASK", 2000)
    assert scores(matrix, training_set.fit(small(ensemble))) == single_task_scores


def test_partition_count_rounds_up_when_rows_nearly_fill_two_tasks(
    spark, matrix, monkeypatch
):
    force_large_dataset_path(monkeypatch)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    partition_counts = []
    original_fit = binned._boosted_trees

    def fit_spy(estimator, blocks, features):
        partition_counts.append(blocks.getNumPartitions())
        return original_fit(estimator, blocks, features)

    monkeypatch.setattr(binned, "_boosted_trees", fit_spy)
    TrainingSet(matrix).fit(
        replace(
            BOOSTED_TREES.with_parameters(maxIter=1, maxDepth=1), rows_worth_a_task=320
        )
    )
    assert partition_counts == [2]


def test_rows_are_sampled_at_configured_rate_and_independently_per_tree():
    num_rows = 2**15
    block = (
        7,
        np.zeros((1, num_rows), np.uint8),
        np.ones(num_rows, np.uint8),
        np.full(num_rows, -30, np.float32),
    )
    sample_sizes = [
        counts.sum()
        for _, counts in histograms.class_counts(
            [], np.zeros((5, 1, 1), int), 42, True, [block]
        )
    ]
    assert len(set(sample_sizes)) == 5 and sample_sizes == pytest.approx(
        [num_rows] * 5, rel=0.02
    )
    for sampling_rate in (0.8, 1.0):
        (sums,) = histograms.residual_sums(
            [], np.arange(1), (42, 1), sampling_rate, 1, [block]
        )
        count, total = sums[0, 0, 0]
        assert (
            count == pytest.approx(sampling_rate * num_rows, rel=0.01)
            and total * histograms.RESIDUAL_UNIT == 4 * count
        )


@pytest.mark.parametrize("depth", [1, 2, 3, 4, 7])
def test_forest_counts_one_child_and_derives_sibling_by_histogram_subtraction(depth):
    rng = np.random.default_rng(depth)
    num_rows = 3001
    num_features = 5
    num_parents = 2 ** (depth - 1)
    bins = rng.integers(32, size=(num_features, num_rows), dtype=np.uint8)
    labels = rng.integers(2, size=num_rows, dtype="u1")
    sizes = [(1, 2**level) for level in range(depth)]
    splits = [
        (rng.integers(num_features, size=size), rng.integers(32, size=size))
        for size in sizes
    ]
    nodes = np.zeros(num_rows, int)
    expected = np.zeros((num_features, 2 * num_parents, 32, 2), int)
    for level, ((feature,), (threshold,)) in enumerate(splits):
        nodes += (
            bins[feature[nodes], np.arange(num_rows)] > threshold[nodes]
        ) * 2**level
    np.add.at(expected, (np.arange(num_features)[:, None], nodes, bins, labels), 2)

    is_left_counted, (left, right) = rng.random((1, num_parents)) < 0.5, np.split(
        expected, 2, axis=1
    )
    ((_, child_counts),) = histograms.class_counts(
        splits, is_left_counted, 42, False, [(7, bins, labels, None)] * 2
    )
    assert np.array_equal(
        child_counts, np.where(is_left_counted[0, :, None, None], left, right)
    )
    assert np.array_equal(
        histograms.derive_child_histograms(
            left + right, child_counts, is_left_counted[0]
        ),
        expected,
    )


@pytest.mark.parametrize("features", [1, 4, 13])
def test_boosting_sums_are_exact_when_features_are_aggregated_in_pairs(
    monkeypatch, features
):
    rng = np.random.default_rng(features)
    num_rows = 3001
    bins = rng.integers(32, size=(features, num_rows), dtype=np.uint8)
    labels = rng.integers(2, size=num_rows, dtype="u1")
    splits = [
        (rng.integers(features, size=2**level), rng.integers(32, size=2**level))
        for level in range(7)
    ]
    nodes = np.zeros(num_rows, int)
    expected = np.zeros((features, 128, 32, 2))
    selected_nodes = rng.permutation(128)[:64]
    for level, (feature, threshold) in enumerate(splits):
        nodes += (
            bins[feature[nodes], np.arange(num_rows)] > threshold[nodes]
        ) * 2**level
    row_stats = np.stack(
        [np.ones(num_rows), (labels * 2.0 - 1) / histograms.RESIDUAL_UNIT], axis=1
    )
    np.add.at(expected, (np.arange(features)[:, None], nodes, bins), 5 * row_stats)

    monkeypatch.setattr(histograms, "_MOST_ROWS_IN_ONE", num_rows)
    (sums,) = histograms.residual_sums(
        splits, selected_nodes, (42, 0), 1.0, features, [(7, bins, labels, None)] * 5
    )
    assert np.array_equal(sums, expected[:, selected_nodes])


def test_millions_of_max_residuals_in_one_bin_do_not_overflow():
    num_rows, num_blocks = 2**15, 80
    block = (
        7,
        np.zeros((2, num_rows), np.uint8),
        np.zeros(num_rows, np.uint8),
        np.full(num_rows, 30, np.float32),
    )
    (sums,) = histograms.residual_sums(
        [], np.arange(1), (42, 1), 1.0, 2, [block] * num_blocks
    )
    assert (
        sums[:, 0, 0].tolist()
        == [
            [
                num_rows * num_blocks,
                -4 * num_rows * num_blocks / histograms.RESIDUAL_UNIT,
            ]
        ]
        * 2
    )


def test_bins_have_equal_weight_and_constant_features_have_no_thresholds():
    values = np.arange(3200.0)
    assert (
        np.bincount(
            np.searchsorted(
                binned._compute_bin_thresholds(values, np.ones(3200)), values
            )
        ).tolist()
        == [100] * 32
    )
    assert binned._compute_bin_thresholds(np.zeros(9), np.ones(9)).size == 0


def test_binned_fit_accepts_only_supported_parameters(matrix):
    training_set = TrainingSet(matrix)
    assert all(
        binned.can_fit_binned(ensemble.estimator, training_set.parameters(ensemble))
        for ensemble in ENSEMBLES
    )
    for unsupported_param in (
        {"minInstancesPerNode": 5},
        {"maxDepth": 9},
        {"featureSubsetStrategy": "log2"},
    ):
        assert not binned.can_fit_binned(
            RANDOM_FOREST.estimator,
            training_set.parameters(RANDOM_FOREST) | unsupported_param,
        )


def test_boosting_pass_keeps_gc_tracked_object_count_low(spark):
    gc_object_count = spark.sparkContext.accumulator(0)
    block = (7, np.array([[0, 1]], np.uint8), np.array([0, 1], np.uint8), None)
    blocks = spark.sparkContext.parallelize([block], 1).map(
        lambda x: gc_object_count.add(len(gc.get_objects())) or x
    )
    stump = BOOSTED_TREES.with_parameters(maxIter=1, maxDepth=1)
    binned._boosted_trees(stump.estimator(**stump.parameters), blocks, 1)
    assert 0 < gc_object_count.value < 21_000
