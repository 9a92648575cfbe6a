"""Test batch scoring of saved tree models against Spark ML's scores, using a synthetic feature matrix."""

import numpy as np
import pytest
from pyspark.ml import Transformer

from foreshock.models.ensembles import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    TrainingSet,
    with_score,
)
from foreshock.sources.landing import Landing
from tests.support import day, write_landing, collect_sorted_rows


@pytest.fixture(scope="module")
def matrix(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    rows = [
        {
            "ticker": f"T{n // 100}",
            "trade_date": day(n % 100),
            "label": (label := int(rng.random() < 0.3)),
            "vol_21d": rng.normal(label),
            "vol_7d": rng.choice([0.1, -0.2, None, float("nan"), float("inf")]),
            "close_price": float(rng.integers(8)),
        }
        for n in range(1001)
    ]
    return Landing(
        spark, write_landing(tmp_path_factory.mktemp("archive"), feature_archive=rows)
    ).table("feature_archive")


def scores(matrix, model) -> list[float]:
    """Score the matrix plus a copy with close prices shifted by 0.5, which puts them exactly on the split thresholds."""
    scoring_df = matrix.union(
        matrix.withColumn("close_price", matrix.close_price + 0.5)
    )
    return [
        score
        for *_, score in collect_sorted_rows(
            with_score(scoring_df, model),
            "ticker",
            "trade_date",
            "close_price",
            "score",
        )
    ]


@pytest.mark.parametrize(
    "ensemble",
    [
        RANDOM_FOREST.with_parameters(numTrees=5),
        RANDOM_FOREST.with_parameters(numTrees=2, maxDepth=0),
        BOOSTED_TREES.with_parameters(maxIter=3),
    ],
    ids=["forest", "roots_alone", "boosted"],
)
def test_saved_model_batch_scores_match_spark_ml(
    matrix, warehouse, monkeypatch, ensemble
):
    fitted_model = TrainingSet(matrix).fit(ensemble)
    expected = scores(matrix, fitted_model)
    saved_model = warehouse.models.load(
        warehouse.models.register("saved", fitted_model)
    ).model
    monkeypatch.setattr(
        Transformer,
        "transform",
        lambda *_: pytest.fail("The rows were scored one by one."),
    )
    assert scores(matrix, saved_model) == pytest.approx(expected, abs=1e-14)
    assert scores(matrix.where("label > 1"), saved_model) == []


def test_deep_trees_are_scored_to_full_depth(matrix, warehouse):
    fitted_model = TrainingSet(matrix).fit(
        RANDOM_FOREST.with_parameters(numTrees=2, maxDepth=11)
    )
    saved_model = warehouse.models.load(
        warehouse.models.register("deep", fitted_model)
    ).model
    assert max(tree.depth for tree in saved_model.trees) > 8 and scores(
        matrix, saved_model
    ) == scores(matrix, fitted_model)
