"""Detect feature drift against the training baseline with Kolmogorov-Smirnov (KS) tests."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.operators import drift
from foreshock.plans.features.matrix import feature_matrix
from foreshock.plans.features.staging import Sources
from foreshock.plans.quality.gates import add_missing_columns
from foreshock.schemas import FEATURES, MATRIX_SCHEMA
from foreshock.sources.landing import Landing
from foreshock.stores.run_log import DRIFT_RUN, RunLog
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import materialize

log = logging.getLogger(__name__)

MONITORED_FEATURES = (
    "vol_14d",
    "vol_21d",
    "debt_to_equity",
    "current_ratio",
    "profit_margin",
    "sentiment_score",
    "mention_velocity",
    "unemployment_rate_total",
    "layoff_rate_total",
)

_COMPARISON_DECIMALS = 6


def check_drift(
    samples: DataFrame,
    run_log: RunLog,
    features: Sequence[str] = MONITORED_FEATURES,
    exact: bool = False,
) -> DataFrame:
    """Run a KS test per feature, log its statistic and p-value, and warn on drift or insufficient sample size."""
    results = materialize(
        drift.with_drift_flag(drift.ks_statistics(samples, features), exact=exact)
    )
    results_by_feature = {row.feature: row for row in results.collect()}
    for feature in features:
        if feature not in results_by_feature:
            log.warning(
                "Skipping the drift test of %s: under %d values on a side",
                feature,
                drift.MIN_SAMPLE_SIZE,
            )
        elif (result := results_by_feature[feature]).drifted:
            log.warning(
                "%s has drifted: KS statistic %.4f, p-value %.4g",
                feature,
                result.ks_stat,
                result.p_value,
            )
    if results_by_feature:
        metric_keys = product(results_by_feature, ("ks_stat", "p_value"))
        run_log.append(
            DRIFT_RUN,
            {
                f"{feature}_{metric}": results_by_feature[feature][metric]
                for feature, metric in metric_keys
            },
        )
    return results


def build_snapshot_samples(matrix: DataFrame, baseline_end: date) -> DataFrame:
    """Flag all rows as the current sample and those before ``baseline_end`` as the baseline, so one scan covers both."""
    return matrix.withColumns(
        {"in_baseline": F.col("trade_date") < baseline_end, "in_current": F.lit(True)}
    )


def build_baseline_samples(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Build drift samples from two matrices. A missing feature is filled with nulls, so only its own test is skipped.

    Both samples are rounded to six decimals so that floating-point noise does not break ties.
    """
    aligned_matrices = (
        add_missing_columns(matrix, MATRIX_SCHEMA) for matrix in (baseline, current)
    )
    samples = drift.stack_samples(*aligned_matrices, MONITORED_FEATURES)
    return samples.withColumns(
        {name: F.bround(name, _COMPARISON_DECIMALS) for name in MONITORED_FEATURES}
    )


def feature_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    baseline_end: date = defaults.BASELINE_END,
    exact: bool = False,
) -> DataFrame:
    """Test the monitored features of the training matrix for drift against its rows before ``baseline_end``.

    P-values are asymptotic unless ``exact`` is set. The difference matters for small samples.
    """
    samples = build_snapshot_samples(
        Landing(spark, input_dir).table("feature_archive"), baseline_end
    )
    return check_drift(samples, Warehouse(spark, output_dir).run_log, exact=exact)


def ticker_drift_exact(
    spark: SparkSession, input_dir: str, baseline_end: date = defaults.BASELINE_END
) -> DataFrame:
    """Test each ticker's features from ``baseline_end`` onward against its earlier rows, with exact p-values.

    Tests with fewer than 30 values in either sample are skipped, and the number skipped is logged.
    """
    is_baseline = F.col("trade_date") < baseline_end
    matrix = Landing(spark, input_dir).table("feature_archive")
    samples = matrix.select(
        "ticker",
        *MONITORED_FEATURES,
        is_baseline.alias("in_baseline"),
        (~is_baseline).alias("in_current"),
    )
    statistics = materialize(
        drift.ks_statistics_by_entity(samples, ["ticker"], MONITORED_FEATURES)
    )
    skipped_count, test_count = statistics.agg(
        F.count_if(~drift.has_min_sample_size()), F.count("*")
    ).first()
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(
        level,
        "Skipped %d of %d drift tests: under %d values on a side",
        skipped_count,
        test_count,
        drift.MIN_SAMPLE_SIZE,
    )
    return drift.with_drift_flag(statistics, exact=True)


def feature_ecdf_pairs(
    spark: SparkSession, input_dir: str, baseline_end: date = defaults.BASELINE_END
) -> DataFrame:
    """Return the baseline and current empirical CDFs of each monitored feature, to show where they diverge."""
    samples = build_snapshot_samples(
        Landing(spark, input_dir).table("feature_archive"), baseline_end
    )
    return drift.ecdf_pairs(samples, MONITORED_FEATURES)


def feature_drift_monthly(
    spark: SparkSession, input_dir: str, baseline_end: date = defaults.BASELINE_END
) -> DataFrame:
    """Test each month after the baseline separately to find when a feature began to drift."""
    month_start = F.when(
        F.col("trade_date") >= baseline_end, F.trunc("trade_date", "month")
    )
    matrix = (
        Landing(spark, input_dir)
        .table("feature_archive")
        .withColumn("month_start", month_start)
    )
    return drift.with_drift_flag(
        drift.ks_statistics_by_period(matrix, "month_start", MONITORED_FEATURES)
    )


def feature_drift_approx(
    spark: SparkSession, input_dir: str, baseline_end: date = defaults.BASELINE_END
) -> DataFrame:
    """Approximate all features' KS statistics in one pass, comparing rows from ``baseline_end`` onward to earlier rows."""
    matrix = Landing(spark, input_dir).spread("feature_archive")
    is_baseline = F.col("trade_date") < baseline_end
    samples = matrix.withColumns(
        {"in_baseline": is_baseline, "in_current": ~is_baseline}
    )
    return drift.sketched_ks_statistics(samples, FEATURES).where(
        drift.has_min_sample_size()
    )


def fresh_mart_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build features from the raw feeds and test them for drift against the training matrix."""
    landing = Landing(spark, input_dir)
    current = feature_matrix(Sources.from_landing(landing, labelled=False))
    samples = build_baseline_samples(landing.spread("feature_archive"), current)
    return drift.with_drift_flag(drift.ks_statistics(samples, MONITORED_FEATURES))
