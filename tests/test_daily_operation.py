"""Tests for scoring, the prediction log, monitoring and the daily run that orchestrates them."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest

from foreshock import cli, defaults
from foreshock.models.ensembles import RANDOM_FOREST
from foreshock.plans.daily import DailyRun, daily_backfill, daily_run
from foreshock.plans.health.scorecard import is_unhealthy, warehouse_scorecard
from foreshock.plans.monitoring.run import monitoring_run, warehouse_monitoring_run
from foreshock.plans.quality.gates import ValidationFailed
from foreshock.plans.serving import dashboard
from foreshock.plans.serving.prediction_log import (
    predictions_upsert,
    rejected_predictions,
)
from foreshock.plans.serving.scoring import batch_scoring_run
from foreshock.schemas import ARRIVAL_TIME_COLUMNS, FEATURES, LANDING_SCHEMAS
from foreshock.sources.guard import MissingColumns
from foreshock.specs import build_spec_query
from foreshock.stores.feature_store import CURRENT
from foreshock.stores.model_store import CHAMPION
from tests.support import (
    assert_matches_sql,
    day,
    write_landing,
    collect_sorted_rows,
    run_sql,
    small,
)

FOREST = small(RANDOM_FOREST)


def test_predictions_upsert_is_idempotent_across_batch_counts(spark, tables, warehouse):
    for num_batches in (3, 1):
        stored_df = predictions_upsert(
            spark, tables, warehouse.folder.path, num_batches
        )
        assert_matches_sql(stored_df, build_spec_query("stored_predictions"), tables)
    reason_expr = "concat_ws(',', if(blank_ticker, 'blank_ticker', NULL), if(bad_score, 'bad_score', NULL))"
    expected_sql = f"SELECT prediction_id, {reason_expr} AS reason FROM ({build_spec_query('offending_predictions')})"
    assert_matches_sql(
        rejected_predictions(warehouse).read().select("prediction_id", "reason"),
        expected_sql,
        tables,
    )


def test_scoring_overwrites_same_day_predictions_and_is_idempotent(
    spark, few_tables, warehouse, tmp_path
):
    output_dir = warehouse.folder.path
    key_columns = ("ticker", "prediction_date")
    scores_df = batch_scoring_run(spark, few_tables, output_dir, first_model=FOREST)
    existing_keys = set(
        collect_sorted_rows(
            spark.read.parquet(f"{few_tables}/prediction_log.parquet"), *key_columns
        )
    )
    archive_df = spark.read.parquet(f"{few_tables}/feature_archive.parquet")
    assert collect_sorted_rows(scores_df, "ticker") == collect_sorted_rows(
        archive_df.select("ticker").distinct()
    )
    for row in scores_df.collect():
        assert (row.target_date, row.model_version) == (
            row.prediction_date + timedelta(days=90),
            "random_forest/v1",
        )
        assert row.score == round(row.score, 6) and row.replaced == (
            row[:2] in existing_keys
        )

    archive_df.drop("label").toDF(
        *[name.upper() for name in archive_df.columns[:-1]]
    ).write.parquet(f"{tmp_path}/shouting")
    assert collect_sorted_rows(
        batch_scoring_run(
            spark, few_tables, output_dir, matrix_dir=f"{tmp_path}/shouting"
        )
    ) == collect_sorted_rows(scores_df)
    stored_df = warehouse.predictions.read()
    assert collect_sorted_rows(stored_df, *key_columns) == sorted(
        existing_keys | set(collect_sorted_rows(scores_df, *key_columns))
    )
    assert set(collect_sorted_rows(scores_df, *key_columns, "score")) <= set(
        collect_sorted_rows(stored_df, *key_columns, "score")
    )
    assert stored_df.select("prediction_id").distinct().count() == stored_df.count()

    archive_df.drop("vol_14d", "profit_margin").write.parquet(f"{tmp_path}/narrow")
    with pytest.raises(MissingColumns, match="vol_14d, profit_margin"):
        batch_scoring_run(
            spark, few_tables, output_dir, matrix_dir=f"{tmp_path}/narrow"
        )


@pytest.mark.parametrize("hits, promoted", [(7, True), (6, False), (0, False)])
def test_candidate_promotion_requires_70_percent_precision(
    spark, tmp_path, warehouse, caplog, hits, promoted
):
    predictions = [
        {"prediction_id": 10 * day_offset + n, "ticker": f"T{n}", "score": 0.5}
        | {"prediction_date": day(day_offset), "target_date": day(day_offset + 90)}
        for day_offset in (0, 90)
        for n in range(10)
    ]
    input_dir = write_landing(
        tmp_path,
        prediction_log=predictions,
        confirmed_layoffs=[
            {"ticker": f"T{n}", "event_date": day(90 if n < hits else 89)}
            for n in range(10)
        ],
        run_metrics=[{"registered_version": version} for version in (4, 12, None)],
        feature_archive=None,
    )
    summary = monitoring_run(spark, input_dir, warehouse.folder.path).first()
    assert summary == (
        0,
        "",
        *((hits / 10, 1.0, 0.5) if hits else (None,) * 3),
        12,
        promoted,
    )
    assert warehouse.models.alias(CHAMPION) == (12 if promoted else None)
    assert warehouse.run_log.read().count() == (3 if hits else 0)
    assert "Skipping the drift tests" in caplog.text


def test_monitoring_logs_drift_metrics_and_skipped_features(
    spark, tmp_path, warehouse, caplog
):
    rows = [
        {"trade_date": day(n), "vol_14d": float(n), "vol_21d": 1.0 if n > 20 else None}
        for n in range(200)
    ]
    summary_df = monitoring_run(
        spark,
        write_landing(tmp_path, feature_archive=rows),
        warehouse.folder.path,
        baseline_end=day(50),
    )
    assert summary_df.first() == (1, "vol_14d", None, None, None, None, False)
    logged_metrics = dict(
        collect_sorted_rows(warehouse.run_log.read(), "metric_name", "metric_value")
    )
    assert logged_metrics == pytest.approx(
        {"vol_14d_ks_stat": 0.75, "vol_14d_p_value": 0}
    )
    assert "Skipping the drift test of vol_21d" in caplog.text
    assert "vol_14d has drifted: KS statistic 0.7500" in caplog.text

    missing_column_df = spark.read.parquet(f"{tmp_path}/feature_archive.parquet").drop(
        "vol_21d"
    )
    missing_column_df.write.parquet(f"{tmp_path}/narrow/feature_archive.parquet")
    assert monitoring_run(spark, f"{tmp_path}/narrow", baseline_end=day(50)).first()[
        :2
    ] == (1, "vol_14d")


def test_dashboard_tables_match_standalone_reports(spark, tables, warehouse):
    dashboard.dashboard_refresh(spark, tables, warehouse.folder.path)
    panel_specs = {
        "alerts": "risk_alerts",
        "histogram": "score_histogram",
        "top_companies": "top_risk_companies",
    }
    for panel, spec_name in panel_specs.items():
        assert_matches_sql(
            warehouse.read(f"dashboard/{panel}"), build_spec_query(spec_name), tables
        )


def test_score_filter_applies_to_all_panels(spark, tmp_path, warehouse):
    scores = [
        ("A", 0, 0.95),
        ("B", 0, 0.6),
        ("A", 1, 0.99),
        ("A", 1, 0.2),
        ("B", 1, 0.3),
    ]
    predictions = [
        {
            "prediction_id": prediction_id,
            "ticker": ticker,
            "prediction_date": day(day_offset),
            "score": score,
        }
        for prediction_id, (ticker, day_offset, score) in enumerate(scores)
    ]
    input_dir = write_landing(tmp_path, prediction_log=predictions)
    predictions_upsert(spark, input_dir, warehouse.folder.path)
    warehouse.macro.clear()
    panels_df = dashboard.warehouse_dashboard_refresh(
        spark, warehouse.folder.path, [0, 50], ticker=" a"
    )
    assert collect_sorted_rows(
        panels_df.where("min_score_pct = 50 AND value > 0").drop("min_score_pct")
    ) == [
        ("alerts", 1, "A", day(0), 0.95),
        ("histogram", 31, None, None, 1),
        ("histogram", 48, None, None, 1),
        ("top", 1, "A", day(0), 0.95),
        ("top", 2, "B", day(0), 0.6),
        ("trend", 1, "A", day(0), 0.95),
    ]
    assert collect_sorted_rows(
        panels_df.where("min_score_pct = 0 AND panel = 'top'"), "position", "item"
    ) == [(1, "B"), (2, "A")]
    assert (
        collect_sorted_rows(
            panels_df.where("panel = 'freshness' AND value = 0"), "position", "item"
        )
        == [(4, "macro")] * 2
    )
    assert (
        warehouse.read("dashboard/freshness")
        .where("written_at = 'not yet generated'")
        .count()
        == 5
    )
    assert collect_sorted_rows(
        warehouse.read("dashboard/figures"), "min_score_pct", "latest_date"
    ) == [(0, day(1)), (50, day(0))]
    assert collect_sorted_rows(
        dashboard.score_trend(spark, input_dir, "A", min_score=0.5), "score"
    ) == [(0.95,)]


def test_metric_history_can_include_demo_runs(spark, tables):
    all_runs_df = dashboard.metric_history(spark, tables, include_demo=True)
    assert all_runs_df.count() == 90
    non_demo_df = all_runs_df.where("NOT is_demo").drop("is_demo")
    assert collect_sorted_rows(non_demo_df) == collect_sorted_rows(
        dashboard.metric_history(spark, tables)
    )


def test_end_to_end_from_first_run_to_scorecard(spark, few_tables, warehouse, caplog):
    output_dir = warehouse.folder.path
    with pytest.raises(ValidationFailed, match="close_price"):
        daily_run(spark, few_tables, output_dir, strict=True, first_model=None)
    assert not warehouse.predictions.exists()
    assert_matches_sql(
        warehouse.matrix.read(), build_spec_query("feature_matrix"), few_tables
    )

    initial_write_times = warehouse.market.written_at(), warehouse.matrix.written_at()
    assert daily_run(spark, few_tables, output_dir, first_model=None).isEmpty()
    assert (
        warehouse.market.written_at(),
        warehouse.matrix.written_at(),
    ) == initial_write_times
    assert "there is no saved model" in caplog.text

    report_df = daily_run(spark, few_tables, output_dir, first_model=FOREST)
    assert_matches_sql(
        warehouse.matrix.read(), build_spec_query("feature_matrix"), few_tables
    )
    assert_matches_sql(
        report_df.drop("score", "model_version"),
        build_spec_query("run_report"),
        few_tables,
    )
    assert warehouse.predictions.read().count() == report_df.count() > 0

    assert warehouse_monitoring_run(spark, output_dir).first() == (
        70,
        9,
        "",
        *[None] * 5,
        1,
        False,
        None,
    )
    dashboard.warehouse_dashboard_refresh(spark, output_dir, [0])
    kpis = warehouse.read("dashboard/figures").first()
    assert (kpis.companies_tracked, kpis.latest_date) == (
        report_df.count(),
        defaults.RUN_DATE,
    )
    checks = warehouse_scorecard(
        spark, few_tables, output_dir, defaults.RUN_DATE
    ).collect()
    assert {
        row.stage_pct
        for row in checks
        if row.stage in ("sources", "predictions", "artifacts")
    } == {100}
    assert len(checks) == 22 and checks[0].total_pct >= 75

    stale_scorecard_df = warehouse_scorecard(
        spark, few_tables, output_dir, checked_at=datetime.now(UTC) + timedelta(days=8)
    )
    points = dict(collect_sorted_rows(stale_scorecard_df, "check_name", "points"))
    assert [
        points[name] for name in ("market", "freshness", "file_ages", "local_log")
    ] == [4, 3, 3, 5]


def test_empty_warehouse_passes_no_health_checks(spark, few_tables, warehouse):
    scorecard_df = warehouse_scorecard(spark, few_tables, warehouse.folder.path)
    statuses = dict(collect_sorted_rows(scorecard_df, "check_name", "status"))
    assert len(statuses) == 22 and "PASS" not in statuses.values()
    assert [statuses[name] for name in ("model_file", "scoring", "snapshots")] == [
        "FAIL",
        "SKIP",
        "WARN",
    ]
    assert is_unhealthy(scorecard_df) and not warehouse.folder.exists()


def write_landing_through(cutoff_date: date, tables: str, landing_dir) -> str:
    arrival_filters = {
        name: f"{column}::DATE <= '{cutoff_date}'"
        for name, column in ARRIVAL_TIME_COLUMNS.items()
    }
    rows = {
        name: run_sql(
            f"FROM {name} WHERE {arrival_filters.get(name, True)}", tables
        ).to_pylist()
        for name in LANDING_SCHEMAS
    }
    return write_landing(landing_dir, **rows)


def test_backfill_is_point_in_time_correct_resumable_and_idempotent(
    spark, few_tables, warehouse, tmp_path, monkeypatch
):
    start_date = date(2025, 3, 4)
    end_date = date(2025, 3, 5)
    backfill = partial(
        daily_backfill,
        spark,
        few_tables,
        warehouse.folder.path,
        start_date,
        end_date,
        FOREST,
    )
    attempted_dates, original_run = [], DailyRun.run

    def interrupt_once_on_end_date(self, serving_model):
        attempted_dates.append(self.run_date)
        if attempted_dates == [start_date, end_date]:
            raise InterruptedError
        return original_run(self, serving_model)

    monkeypatch.setattr(DailyRun, "run", interrupt_once_on_end_date)
    with pytest.raises(InterruptedError):
        backfill()
    result_df = backfill()
    assert attempted_dates == [start_date, end_date, end_date]
    latest_features_sql = ", ".join(
        f"arg_max({name}, trade_date) AS {name}" for name in FEATURES
    )
    stats_sql = "count(*) AS matrix_rows, sum(label)::BIGINT AS positive_rows, max(trade_date) AS last_trade_date"
    for run_date in (start_date, end_date):
        daily_df = result_df.where(result_df.prediction_date == run_date).drop(
            "prediction_date", "target_date", "score"
        )
        snapshot_dir = write_landing_through(
            run_date, few_tables, tmp_path / str(run_date)
        )
        assert_matches_sql(
            daily_df,
            f"SELECT ticker, {stats_sql}, {latest_features_sql} FROM ({build_spec_query('feature_matrix')}) GROUP BY 1",
            snapshot_dir,
        )

    assert collect_sorted_rows(
        backfill(), *result_df.columns[:7]
    ) == collect_sorted_rows(result_df, *result_df.columns[:7])
    assert warehouse.predictions.read().count() == result_df.count()
    assert warehouse.features.pointer(CURRENT).name.startswith("20250305")


def test_cli_runs_jobs_and_returns_nonzero_on_failure(spark, few_tables, tmp_path):
    output_path = tmp_path / "trend"
    assert (
        cli.main(
            [
                "score_trend",
                "--input-dir",
                few_tables,
                "--ticker",
                "qzvora",
                "--save",
                str(output_path),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(output_path)).count()
        == run_sql(build_spec_query("score_trend"), few_tables).num_rows
    )
    assert cli.main(["column_tests", "--input-dir", few_tables, "--strict"]) == 1
    assert (
        cli.main(
            [
                "health_scorecard",
                "--input-dir",
                write_landing(tmp_path / "empty"),
                "--run-date",
                "2025-07-03",
            ]
        )
        == 1
    )


def test_cli_run_date_defaults_to_today():
    args = cli.build_parser().parse_args(["daily_run", "--input-dir", "landed"])
    assert args.job is daily_run and abs(args.run_date - date.today()) <= timedelta(
        days=1
    )
