"""Tests for model metrics and drift statistics against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.functions.lattice import gap_tails
from foreshock.operators import drift
from foreshock.operators.backfill import compute_cumulative_metrics
from foreshock.plans.monitoring.drift import (
    MONITORED_FEATURES,
    feature_drift,
    feature_drift_approx,
    ticker_drift_exact,
)
from foreshock.plans.monitoring.spread import score_summary_approx
from foreshock.schemas import FEATURES
from tests import brute_force
from tests.support import day, write_landing, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    """Return labelled score groups covering heavy ties, near-identical scores and single-class labels."""
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 1500)
    scores = np.clip(rng.normal(0.4 + 0.2 * labels, 0.25), 0, 1)
    groups = {
        "tied": (scores.round(1), labels),
        "crowded": (0.3 + scores * 1e-9, labels),
        "constant": (scores * 0 + 0.5, labels),
        "negative": (scores, labels * 0),
        "positive": (scores, labels * 0 + 1),
    }
    days = [day(int(offset)) for offset in rng.integers(0, 12, 1500)]
    dfs = [
        pd.DataFrame({"name": name, "day": days, "score": s, "label": y})
        for name, (s, y) in groups.items()
    ]
    return pd.concat(dfs, ignore_index=True)


def test_cumulative_metrics_across_score_buckets(spark, as_if_large, configure, cases):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    cutoffs = [day(-1), day(0), day(3), day(4), day(9)]
    history = compute_cumulative_metrics(
        spark.createDataFrame(cases), ["name"], "day", cutoffs
    ).collect()
    assert len(history) == 5 * len(cutoffs)
    for row in history:
        cases_to_date = cases[(cases.name == row.name) & (cases.day <= row.cutoff)]
        assert (row.cases, row.positives) == (
            len(cases_to_date),
            cases_to_date.label.sum(),
        )
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(cases_to_date.score, cases_to_date.label), abs=1e-12
        )


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    rng = np.random.default_rng(8)
    period = rng.choice([0, 0, 1, 2], 4000)
    dirty = rng.choice([np.nan, np.inf, -np.inf, 1e300, -0.0, 0.0, 1.0], 4000)
    sparse = np.where((period == 0) | (rng.random(4000) < 0.005), 1.0, np.nan)
    columns = {
        "smooth": rng.normal(0.2 * period),
        "tied": rng.poisson(1 + period) * 1.0,
        "dirty": dirty,
    }
    return pd.DataFrame({"period": period, "sparse": sparse, **columns})


def finite_values(df: pd.DataFrame, feature: str) -> np.ndarray:
    return df[feature][np.isfinite(df[feature])].to_numpy()


@pytest.mark.parametrize(
    "method, tolerance",
    [(drift.ks_statistics, 1e-12), (drift.sketched_ks_statistics, 0.003)],
)
def test_ks_statistics(spark, as_if_large, samples, method, tolerance):
    features = ["smooth", "tied", "dirty", "sparse"]
    splits = (samples.query("period == 0"), samples.query("period > 0"))
    stacked_df = drift.stack_samples(*map(spark.createDataFrame, splits), features)
    results = drift.with_drift_flag(method(stacked_df, features)).collect()
    assert {row.feature: row.drifted for row in results} == {
        "smooth": True,
        "tied": True,
        "dirty": False,
    }
    for row in results:
        baseline, current = (finite_values(split, row.feature) for split in splits)
        assert (row.n_baseline, row.n_current) == (len(baseline), len(current))
        assert row.ks_stat == pytest.approx(
            brute_force.ks_statistic(baseline, current), abs=tolerance
        )


def test_ks_statistics_by_period(spark, as_if_large, samples):
    samples_df = spark.createDataFrame(samples).withColumn(
        "period", F.nullif("period", F.lit(0))
    )
    results = drift.ks_statistics_by_period(
        samples_df, "period", ["smooth", "tied", "dirty"]
    ).collect()
    assert len(results) == 6
    for row in results:
        splits = [
            finite_values(samples[samples.period == period], row.feature)
            for period in (0, row.period)
        ]
        assert row.ks_stat == pytest.approx(
            brute_force.ks_statistic(*splits), abs=1e-12
        )


def test_approximate_drift_covers_all_features(spark, odd_tables):
    archive = run_sql(
        "SELECT *, trade_date < DATE '2024-01-01' AS old FROM feature_archive",
        odd_tables,
    ).to_pandas()
    splits = archive[archive.old], archive[~archive.old]
    expected = {
        name: brute_force.ks_statistic(
            *[finite_values(split, name) for split in splits]
        )
        for name in FEATURES
    }
    actual = dict(
        collect_sorted_rows(
            feature_drift_approx(spark, odd_tables), "feature", "ks_stat"
        )
    )
    assert actual == pytest.approx(expected, abs=0.003)


def test_monthly_score_summaries(spark, odd_tables):
    predictions = run_sql(
        "SELECT * FROM prediction_log WHERE score BETWEEN 0 AND 1", odd_tables
    ).to_pandas()
    monthly_groups = predictions.groupby(
        predictions.prediction_date.map(lambda d: d.replace(day=1))
    )
    for (month, month_df), row in zip(
        monthly_groups,
        sorted(score_summary_approx(spark, odd_tables).collect()),
        strict=True,
    ):
        assert (row.month_start, row.predictions) == (month, len(month_df))
        assert row.tickers == pytest.approx(month_df.ticker.nunique(), rel=0.05, abs=2)
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (month_df.score < value).mean() <= quantile + 0.005 and (
                month_df.score <= value
            ).mean() >= quantile - 0.005


def compute_tail_probabilities(test_cases: list[tuple[int, int, int]]) -> list[float]:
    return gap_tails(*map(pd.Series, zip(*test_cases, strict=True))).tolist()


def test_exact_p_values_match_exhaustive_enumeration():
    gaps = {
        (m, n): np.array(brute_force.enumerate_ks_statistics(m, n))
        for m in range(1, 8)
        for n in range(1, 8)
    }
    test_cases = [(m, n, gap) for m, n in gaps for gap in range(m * n + 2)]
    assert compute_tail_probabilities(test_cases) == pytest.approx(
        [(gaps[m, n] >= gap).mean() for m, n, gap in test_cases], abs=1e-14
    )


def test_exact_p_values_keep_precision_in_extreme_tail():
    test_cases = [
        (30, 30, 900),
        (250, 124, 30_000),
        (31, 900, 7000),
        (700, 700, 21_000),
        (1000, 999, 400_000),
    ]
    assert compute_tail_probabilities(test_cases) == pytest.approx(
        [brute_force.exact_p_value(*case) for case in test_cases], rel=1e-9, abs=0
    )
    assert compute_tail_probabilities([(10**6, 10**6, 10**11)]) == [0]


def test_drift_is_computed_per_ticker(spark, odd_tables, caplog):
    archive = run_sql("FROM feature_archive", odd_tables).to_pandas()
    expected = {}
    for ticker, ticker_df in archive.groupby("ticker"):
        for feature in MONITORED_FEATURES:
            finite_df = ticker_df[np.isfinite(ticker_df[feature])]
            baseline, current = (
                finite_df[
                    (finite_df.trade_date < defaults.BASELINE_END) == is_baseline
                ][feature]
                for is_baseline in (True, False)
            )
            if min(m := len(baseline), n := len(current)) >= 30:
                statistic = brute_force.ks_statistic(baseline, current)
                p_value = brute_force.exact_p_value(m, n, round(statistic * m * n))
                expected[ticker, feature] = pytest.approx(
                    (m, n, statistic, p_value, p_value < 0.05), abs=1e-12
                )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(ticker_drift_exact(spark, odd_tables))
    } == expected
    total_tests = 9 * archive.ticker.nunique(dropna=False)
    assert (
        f"Skipped {total_tests - len(expected)} of {total_tests} drift tests"
        in caplog.text
    )


def test_exact_drift_handles_ties_signed_zeros_and_small_samples(spark, tmp_path):
    rows = [
        {"ticker": "A", "trade_date": day(n), "vol_14d": -0.0 if n < 30 else 0.0}
        | {
            "vol_21d": float(n % 30 + n // 30 * 9),
            "debt_to_equity": math.nan if n == 0 else float(n),
        }
        for n in range(60)
    ]
    landing_dir = write_landing(tmp_path, feature_archive=rows)
    shifted_result = (
        pytest.approx(0.3),
        pytest.approx(brute_force.exact_p_value(30, 30, 270)),
        False,
    )
    expected = [
        ("A", "vol_14d", 30, 30, 0.0, 1.0, False),
        ("A", "vol_21d", 30, 30, *shifted_result),
    ]
    assert (
        collect_sorted_rows(ticker_drift_exact(spark, landing_dir, day(30))) == expected
    )
    for row in feature_drift(
        spark, landing_dir, baseline_end=day(30), exact=True
    ).collect():
        assert row.p_value == pytest.approx(
            brute_force.exact_p_value(30, 60, round(row.ks_stat * 1800))
        )
