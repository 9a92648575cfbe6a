"""Tests for restarting a training run. The feature matrix and file corruption are synthetic."""

from pathlib import Path

import numpy as np
import pytest

from foreshock.models.ensembles import BOOSTED_TREES, TrainingSet
from foreshock.models.validation import cross_validate, assign_stratified_folds
from foreshock.sources.landing import Landing
from tests.support import day, write_landing, small

BOOSTED = small(BOOSTED_TREES)
ROW_COUNT = 200


def matrix_rows(shift: float = 0.0) -> list[dict]:
    rng = np.random.default_rng(2)
    constant_features = dict.fromkeys(
        ("close_price", "vol_7d", "vol_14d", "sentiment_score"), 1.0
    )
    return [
        constant_features
        | {
            "ticker": "A",
            "trade_date": day(n),
            "label": n % 2,
            "vol_21d": rng.normal(n % 2) + shift,
        }
        for n in range(ROW_COUNT)
    ]


@pytest.fixture
def fitted(monkeypatch) -> list[int]:
    """Record the training row count of each ``TrainingSet.fit`` call."""
    row_counts, original_fit = [], TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet,
        "fit",
        lambda training_set, ensemble: row_counts.append(training_set.size)
        or original_fit(training_set, ensemble),
    )
    return row_counts


def test_cached_fits_are_reused_unless_corrupt_or_inputs_change(
    spark, tmp_path, warehouse, fitted
):
    def run_cross_validation(ensemble=BOOSTED, shift=0.0):
        fitted.clear()
        landing = Landing(
            spark,
            write_landing(
                tmp_path / f"landed-{shift}", feature_archive=matrix_rows(shift)
            ),
        )
        folds_df = assign_stratified_folds(landing.table("feature_archive"), 2)
        model, scores_df = cross_validate(
            folds_df, TrainingSet(folds_df), ensemble, 2, 3, warehouse.fits
        )
        return sorted(fitted), model.featureImportances, sorted(scores_df.collect())

    all_fit_sizes, *results = run_cross_validation()
    assert all_fit_sizes == [ROW_COUNT // 2, ROW_COUNT // 2, ROW_COUNT]
    assert run_cross_validation() == ([], *results)

    for patterns in (
        ["fold-0/data-*/*/part-*", "refit/*/data/part-*"],
        ["fold-1/manifest/0*", "refit/index/0*"],
    ):
        for path in (
            path
            for pattern in patterns
            for path in Path(warehouse.fits.path).glob(f"*/{pattern}")
        ):
            path.write_text("Damage made up for the test.")
        assert run_cross_validation() == ([ROW_COUNT // 2, ROW_COUNT], *results)

    assert (
        run_cross_validation(shift=1.0)[0]
        == run_cross_validation(BOOSTED.with_parameters(stepSize=0.5))[0]
        == all_fit_sizes
    )
