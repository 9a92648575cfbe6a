"""Tests for model selection by racing candidates. All feature matrices are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from foreshock.models import selection
from foreshock.models.ensembles import Ensemble
from foreshock.models.selection import (
    AucGap,
    assign_verdicts,
    compute_auc_gaps,
    race_candidates,
)
from foreshock.plans.training.selection import LEADERBOARD_SCHEMA, model_selection_run
from tests import brute_force
from tests.support import day, write_landing, collect_sorted_rows


def forest(name: str, depth: int) -> Ensemble:
    parameters = {
        "numTrees": 3,
        "maxDepth": depth,
        "featureSubsetStrategy": "all",
        "seed": 1,
    }
    return Ensemble(name, RandomForestClassifier, parameters)


def test_auc_gaps_are_computed_per_fold():
    gaps = compute_auc_gaps(
        {
            "steady": [0.59, 0.89, 0.74],
            "erratic": [0.69, 0.79, 0.74],
            "best": [0.6, 0.9, 0.75],
        }
    )
    assert gaps["best"] == (0, 0)
    assert gaps["steady"] == pytest.approx((0.01, 0))
    assert gaps["erratic"] == pytest.approx((0.01, 0.1 / 3**0.5))
    assert assign_verdicts(gaps) == {
        "steady": "worse",
        "erratic": "chosen",
        "best": "as_good",
    }


def test_single_fold_tie_selects_first_candidate():
    gaps = compute_auc_gaps({"a": [0.5], "b": [0.75], "c": [0.75]})
    assert gaps["a"] == AucGap(0.25, 0)
    assert assign_verdicts(gaps) == {"a": "worse", "b": "chosen", "c": "as_good"}


@pytest.mark.parametrize("candidates", [[], [forest("same", 1), forest("same", 2)]])
def test_rejects_empty_candidates_and_duplicate_names(candidates):
    with pytest.raises(ValueError, match="name of its own"):
        race_candidates(None, candidates, [0])


def test_dropped_candidate_skips_remaining_folds(
    spark, tmp_path, warehouse, monkeypatch
):
    rng = np.random.default_rng(2)
    # The last ticker never has a layoff, so ROC AUC is undefined for its fold.
    labelled = [
        (ticker_idx, n, int(ticker_idx < 4 and n % 4 == 0))
        for ticker_idx in range(5)
        for n in range(120)
    ]
    rows = [
        {
            "ticker": f"T{ticker_idx}",
            "trade_date": day(n),
            "label": label,
            "vol_21d": rng.normal(2 * label),
        }
        for ticker_idx, n, label in labelled
    ]
    score_fold, fold_aucs = selection.score_fold, {}

    def score_and_record_auc(folds_df, prepared, fold, candidate, constant):
        scored_df = score_fold(folds_df, prepared, fold, candidate, constant)
        tickers, scores, labels = zip(
            *collect_sorted_rows(scored_df, "ticker", "score", "label"), strict=True
        )
        assert set(tickers) == {f"T{fold}"}
        fold_aucs[candidate.name, fold] = brute_force.roc_auc(scores, labels)
        return scored_df

    monkeypatch.setattr(selection, "score_fold", score_and_record_auc)
    candidates = [forest("blind", 0), forest("small", 2), forest("twin", 2)]
    landing_dir = write_landing(tmp_path / "landed", feature_archive=rows)
    leaderboard = model_selection_run(
        spark, landing_dir, warehouse.folder.path, candidates=candidates
    )
    verdicts = collect_sorted_rows(leaderboard, "model_name", "verdict", "folds_run")
    assert verdicts == [
        ("blind", "dropped", 3),
        ("small", "chosen", 4),
        ("twin", "as_good", 4),
    ]
    stored = collect_sorted_rows(
        warehouse.read("model_selection/folds"), "model_name", "fold", "roc_auc"
    )
    assert {(name, fold): auc for name, fold, auc in stored} == pytest.approx(fold_aucs)
    for row in leaderboard.collect():
        aucs = np.array(
            [fold_aucs[row.model_name, fold] for fold in range(row.folds_run)]
        )
        gaps = [fold_aucs["small", fold] for fold in range(row.folds_run)] - aucs
        expected = (
            aucs.mean(),
            aucs.std(),
            gaps.mean(),
            gaps.std(ddof=1) / len(aucs) ** 0.5,
        )
        assert (
            row.roc_auc_mean,
            row.roc_auc_std,
            row.roc_auc_gap,
            row.gap_error,
        ) == pytest.approx(expected)


@pytest.mark.parametrize("days", [0, 5], ids=["empty", "one class"])
def test_empty_or_single_class_matrix_returns_empty_leaderboard(spark, tmp_path, days):
    rows = [{"ticker": "A", "trade_date": day(n), "label": 0} for n in range(days)]
    leaderboard = model_selection_run(
        spark, write_landing(tmp_path, feature_archive=rows)
    )
    assert leaderboard.columns == LEADERBOARD_SCHEMA.names and leaderboard.isEmpty()


def test_selects_one_default_candidate_on_landing_data(spark, tables):
    leaderboard = model_selection_run(spark, tables).collect()
    (chosen,) = [row for row in leaderboard if row.verdict == "chosen"]
    assert len(leaderboard) == 3 and chosen.folds_run == 5
    assert chosen.roc_auc_gap <= chosen.gap_error and chosen.roc_auc_mean > 0.6
