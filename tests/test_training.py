"""Tests for training, backtests and the model store. Most use small ensembles; some fit the full models."""

import csv
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from foreshock.models.ensembles import (
    BOOSTED_TREES,
    ENSEMBLES,
    RANDOM_FOREST,
    TrainingSet,
    with_score,
)
from foreshock.models.validation import allocate_fit_parallelism
from foreshock.plans.health.model import health_model_checks
from foreshock.sources.landing import Landing
from foreshock.stores.model_store import CHALLENGER, CHAMPION
from tests.support import day, write_landing, collect_sorted_rows, small

FOREST = small(RANDOM_FOREST)
BOOSTED = small(BOOSTED_TREES)


def make_archive_rows() -> list[dict]:
    """Generate a year of rows for ten tickers. Only ``vol_21d`` is predictive; some values are null, NaN or infinite."""
    rng = np.random.default_rng(1)
    return [
        {
            "ticker": f"T{ticker_index}",
            "trade_date": day(n),
            "label": (label := int(rng.random() < 0.2)),
            "vol_21d": rng.normal(2.5 * label),
            "sentiment_score": rng.choice(
                [0.1, -0.2, None, float("nan"), float("inf")]
            ),
            "close_price": 10.0 + ticker_index,
            "vol_7d": 1.0,
            "vol_14d": 1.0,
        }
        for ticker_index in range(10)
        for n in range(0, 365, 3)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("archive"), feature_archive=make_archive_rows()
    )


@pytest.fixture(scope="module")
def one_class(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("calm"),
        feature_archive=[row | {"label": 0} for row in make_archive_rows()[:200]],
    )


def test_boosting_runs_all_fits_concurrently_with_few_tasks_and_forests_use_remaining_cores():
    assert [
        BOOSTED_TREES.tasks(row_count) for row_count in (0, 12_000, 120_000, 10**9)
    ] == [1, 1, 3, 5000]
    assert [
        RANDOM_FOREST.tasks(row_count) for row_count in (0, 12_000, 120_000, 10**9)
    ] == [1, 2, 8, 5000]
    assert [
        allocate_fit_parallelism(ENSEMBLES, 12_000, 6, cores) for cores in (8, 14, 400)
    ] == [[6, 2], [6, 4], [6, 6]]
    assert allocate_fit_parallelism([RANDOM_FOREST], 12_000, 6, 8) == [4]


def test_production_ensembles_have_expected_hyperparameters():
    assert RANDOM_FOREST.balanced and RANDOM_FOREST.parameters == {
        "numTrees": 200,
        "maxDepth": 8,
        "seed": 42,
    }
    param_names = (
        "maxIter",
        "maxDepth",
        "stepSize",
        "subsamplingRate",
        "featureSubsetStrategy",
        "lossType",
        "seed",
    )
    assert [BOOSTED_TREES.parameters[name] for name in param_names] == [
        300,
        6,
        0.05,
        0.8,
        "0.8",
        "logistic",
        42,
    ]


def test_seeded_scores_are_deterministic_across_core_counts(
    spark, tables, monkeypatch, configure
):
    def fit_and_score(cores: int) -> list[float]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        configure({"spark.sql.shuffle.partitions": str(cores)})
        matrix_df = Landing(spark, tables).table("feature_archive").repartition(cores)
        scored_df = with_score(matrix_df, TrainingSet(matrix_df).fit(FOREST))
        return [
            score
            for *_, score in collect_sorted_rows(
                scored_df, "ticker", "trade_date", "score"
            )
        ]

    assert fit_and_score(1) == pytest.approx(fit_and_score(16), abs=1e-9)


def test_serving_prefers_champion_then_challenger_then_latest_version(
    spark, folder, warehouse
):
    model_store = warehouse.models
    model = TrainingSet(Landing(spark, folder).table("feature_archive")).fit(BOOSTED)
    assert model_store.load_serving() is None
    assert [model_store.register(name, model) for name in "abc"] == [1, 2, 3]
    assert model_store.load_serving().label == "c/v3"
    model_store.set_alias(CHALLENGER, 2)
    assert model_store.load_serving().label == "b/v2"
    model_store.set_alias(CHAMPION, 1)
    assert model_store.load_serving().label == "a/v1"
    for part_file in Path(model_store.location(1).path).rglob("part-*"):
        part_file.write_text("Damage made up for the test.")
    assert model_store.load_serving().label == "b/v2"


def test_model_checks_use_saved_model_and_fail_without_one(spark, folder, warehouse):
    output_dir = warehouse.folder.path
    assert (
        health_model_checks(spark, folder, output_dir, first_model=None)
        .first()
        .spread_status
        == "FAIL"
    )
    result = health_model_checks(spark, folder, output_dir, BOOSTED).first()
    assert (result.rows_scored, result.out_of_range, result.spread_status) == (
        1220,
        0,
        "PASS",
    )
    assert 0 <= result.min_score < result.mean_score < result.max_score <= 1
    assert (
        health_model_checks(spark, folder, output_dir, first_model=None).first()
        == result
    )
