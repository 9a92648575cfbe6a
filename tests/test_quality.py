"""Tests for validation gates, column tests and health checks on invalid data. The corrupt files are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from foreshock.plans.features.matrix import publish_matrix
from foreshock.plans.features.registry import feature_profile, read_registry
from foreshock.plans.health import data, scorecard
from foreshock.plans.health.artifacts import run_artifact_checks
from foreshock.plans.quality import data_tests, gates, keys
from foreshock.plans.quality.gates import ValidationFailed
from foreshock.schemas import FEATURES, MATRIX_SCHEMA, SCORES_SCHEMA
from foreshock.workspace import create_literal_df
from tests.support import day, write_landing, timestamp_at, collect_sorted_rows


@pytest.fixture
def matrix(spark):
    rows = [
        (ticker, day(n), *[1.0 + n] * len(FEATURES), int(n == 9))
        for ticker in "AB"
        for n in range(10)
    ]
    return create_literal_df(spark, rows, MATRIX_SCHEMA)


@pytest.fixture
def scores(spark):
    return create_literal_df(
        spark,
        [
            (t, day(0), day(90), s, "v1")
            for t, s in [("A", 0.0), ("B", 1.0), ("C", 0.5)]
        ],
        SCORES_SCHEMA,
    )


def override_first_day(column: str, value):
    return {
        column: F.when(F.col("trade_date") == day(0), F.lit(value)).otherwise(
            F.col(column)
        )
    }


@pytest.mark.parametrize(
    "gate, damage",
    [
        ("columns: close_price", lambda df: df.drop("close_price")),
        ("not_empty", lambda df: df.limit(0)),
        ("null_tickers", lambda df: df.withColumns(override_first_day("ticker", None))),
        ("critical_columns", lambda df: df.withColumn("vol_7d", F.lit(float("nan")))),
        (
            "blank_tickers",
            lambda df: df.withColumns(override_first_day("ticker", "  ")),
        ),
        ("positive_labels", lambda df: df.withColumn("label", F.lit(0))),
    ],
)
def test_first_failed_gate_is_blocking(matrix, gate, damage):
    with pytest.raises(ValidationFailed, match=gate):
        gates.validate_matrix(damage(matrix))
    results = gates.evaluate_matrix_gates(damage(matrix)).collect()
    assert len(results) == 6 and [row.gate for row in results if row.blocking] == [
        gate.split(":")[0]
    ]


def test_allows_null_optional_features_and_unlabelled_scoring_data(matrix):
    gates.validate_matrix(
        matrix.withColumn("sentiment_score", F.lit(None).cast("double"))
    )
    gates.validate_matrix(matrix.drop("label"), require_positive=False)


@pytest.mark.parametrize(
    "message, damage",
    [
        ("lack score", lambda df: df.drop("score")),
        ("no predictions", lambda df: df.limit(0)),
        ("1 invalid.*1.5", lambda df: df.replace(0.5, 1.5)),
        ("1 invalid.*-0.1", lambda df: df.replace(0.5, -0.1)),
        ("1 invalid.*nan", lambda df: df.replace(0.5, float("nan"))),
        ("3 invalid", lambda df: df.withColumn("ticker", F.lit(" "))),
    ],
)
def test_invalid_predictions_raise(scores, message, damage):
    gates.validate_predictions(scores)
    with pytest.raises(ValidationFailed, match=message):
        gates.validate_predictions(damage(scores))


def test_strict_mode_raises_on_invalid_landing_tables(spark, tables):
    gates.matrix_validation_gates(spark, tables, strict=True)
    with pytest.raises(ValidationFailed) as exc_info:
        gates.prediction_validation(spark, tables, strict=True)
    assert str(exc_info.value).count("prediction_id") == 5
    with pytest.raises(ValidationFailed, match="price_bars.close_price"):
        data_tests.column_tests(spark, tables, strict=True)


def test_failed_column_tests_report_row_counts(matrix):
    assert data_tests.check_matrix_columns(matrix, strict=True) == []
    invalid_df = matrix.withColumns(
        override_first_day("label", 2) | override_first_day("close_price", None)
    )
    assert data_tests.check_matrix_columns(invalid_df) == [
        "not_null fails on 2 rows of matrix.close_price",
        "accepted_values fails on 2 rows of matrix.label",
    ]


def test_unique_key_migration_is_idempotent(spark, tables, warehouse, tmp_path):
    deleted_df = keys.unique_key_migration(spark, tables, warehouse.folder.path)
    for name in ("prediction_log", "layoff_notices"):
        original_df = spark.read.parquet(f"{tables}/{name}.parquet")
        cleaned_df = warehouse.read(f"cleaned_{name}")
        diff_df = original_df.exceptAll(cleaned_df)
        assert collect_sorted_rows(diff_df, diff_df.columns[0]) == collect_sorted_rows(
            deleted_df.where(F.col("table_name") == name), "deleted_id"
        )
        cleaned_df.write.parquet(f"{tmp_path}/again/{name}.parquet")
    assert keys.unique_key_migration(spark, f"{tmp_path}/again").isEmpty()


def test_source_checks_detect_each_failure_mode(spark, tmp_path):
    rows = [{"fetched_at": timestamp_at(0), "scraped_at": timestamp_at(0)}]
    landing_dir = write_landing(
        tmp_path,
        price_bars=rows,
        feed_entries=rows,
        statement_responses=None,
        macro_responses=None,
    )
    spark.range(20).write.parquet(f"{landing_dir}/macro_responses.parquet")
    (tmp_path / "layoff_notices.parquet").write_text("junk")
    assert collect_sorted_rows(
        data.health_source_checks(spark, landing_dir, day(8)),
        "table_name",
        "status",
        "points",
    ) == [
        ("feed_entries", "WARN", 4),
        ("layoff_notices", "FAIL", 0),
        ("macro_responses", "FAIL", 1),
        ("price_bars", "FAIL", 2),
        ("statement_responses", "FAIL", 0),
    ]


def test_matrix_checks_flag_small_incomplete_matrix(spark, matrix):
    companies = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    checks = data.run_matrix_checks(
        matrix.drop("vol_21d").withColumns(override_first_day("vol_14d", None)),
        companies,
    )
    assert collect_sorted_rows(checks) == [
        ("market_null_rate", 2, 10.0, "WARN", 3),
        ("positive_labels", 2, 10.0, "WARN", 3),
        ("shape", 20, None, "WARN", 3),
        ("ticker_coverage", 2, 200 / 3, "FAIL", 1),
    ]


def test_missing_tables_fail_or_skip_only_their_own_checks(spark, tmp_path, caplog):
    landing_dir = write_landing(
        tmp_path,
        feature_archive=None,
        prediction_log=None,
        feed_entries=[{"fetched_at": timestamp_at(0)}],
    )
    assert collect_sorted_rows(
        scorecard.health_scorecard(spark, landing_dir, day(1))
    ) == [
        ("matrix", 4, 3, 0, 5, 0.0, "NEEDS ATTENTION", False),
        ("predictions", 4, 4, 0, 0, 0.0, "NEEDS ATTENTION", False),
        ("sources", 5, 0, 13, 25, 52.0, "NEEDS ATTENTION", False),
        ("total", 13, 7, 13, 30, 1300 / 30, "NEEDS ATTENTION", False),
    ]
    assert "FAIL matrix/shape: 0 of 5 points" in caplog.text
    with pytest.raises(ValidationFailed):
        scorecard.health_scorecard(spark, landing_dir, day(1), strict=True)


def test_artifact_checks_reflect_warehouse_state(warehouse, matrix):
    def get_statuses(now=None):
        return dict(
            collect_sorted_rows(
                run_artifact_checks(warehouse, now), "check_name", "status"
            )
        )

    missing_artifacts = {"model_files": "FAIL", "prediction_log": "FAIL"}
    assert get_statuses() == {
        "feature_registry": "FAIL",
        "versioned_snapshots": "WARN",
        "file_ages": "WARN",
        **missing_artifacts,
    }
    warehouse.features.feature_notes.write(
        {"features": {"vol_7d": {"description": "edited"}}}
    )
    assert get_statuses()["feature_registry"] == "WARN"

    publish_matrix(warehouse, matrix, day(0))
    for table in (
        warehouse.market,
        warehouse.fundamentals,
        warehouse.sentiment,
        warehouse.macro,
        warehouse.notices,
    ):
        table.clear()
    assert get_statuses() == {
        "feature_registry": "PASS",
        "versioned_snapshots": "PASS",
        "file_ages": "PASS",
        **missing_artifacts,
    }
    assert get_statuses(datetime.now(UTC) + timedelta(days=4))["file_ages"] == "WARN"
    assert read_registry(warehouse.features)["vol_7d"] == {"description": "edited"}


def test_feature_profile_counts_only_finite_values(spark, tmp_path):
    rows = [{"close_price": price} for price in (1.0, 3.0, None, float("inf"))]
    profile = {
        row.feature: row
        for row in feature_profile(
            spark, write_landing(tmp_path, feature_archive=rows)
        ).collect()
    }
    assert tuple(profile) == FEATURES
    assert profile["close_price"][-5:] == (2, 50.0, 1.0, 2.0, 3.0)
    assert profile["vol_7d"][-5:] == (0, 100.0, None, None, None)
