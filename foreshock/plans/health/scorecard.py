"""Health checks rolled up into a score and a grade per stage."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.functions.numeric import safe_divide
from foreshock.plans.health import artifacts, data
from foreshock.plans.health.model import run_model_checks
from foreshock.plans.health.verdicts import CHECK_SCHEMA, FAIL, MAX_POINTS, PASS, SKIP
from foreshock.plans.quality.gates import ValidationFailed
from foreshock.plans.serving.dashboard import newest
from foreshock.sources.landing import Landing
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse, age_in_days
from foreshock.workspace import (
    run_concurrently,
    materialize,
    create_literal_df,
    union_all,
)

log = logging.getLogger(__name__)

# Minimum percentage required for each grade.
GRADE_THRESHOLDS = {"EXCELLENT": 90, "GOOD": 75, "FAIR": 55, "NEEDS ATTENTION": 0}
MIN_HEALTHY_PCT = 75
TOTAL_STAGE = "total"


def roll_up_checks(checks: DataFrame) -> DataFrame:
    """Aggregate check results into one graded row per ``stage``, plus a grand total row."""
    not_skipped = F.col("status") != SKIP.status
    pct = F.col("pct")
    stage_totals = checks.rollup("stage").agg(
        F.count("*").cast("int").alias("checks"),
        F.count_if(~not_skipped).cast("int").alias("skipped"),
        F.sum(F.when(not_skipped, F.col("points")).otherwise(0))
        .cast("int")
        .alias("points"),
        (MAX_POINTS * F.count_if(not_skipped)).cast("int").alias("max_points"),
    )
    scored = stage_totals.fillna({"stage": TOTAL_STAGE}).withColumn(
        "pct", safe_divide(100 * F.col("points"), F.col("max_points"))
    )
    grade = F.coalesce(
        *[F.when(pct >= min_pct, name) for name, min_pct in GRADE_THRESHOLDS.items()]
    )
    return scored.withColumns({"grade": grade, "healthy": pct >= MIN_HEALTHY_PCT})


def is_unhealthy(result: DataFrame) -> bool:
    """Return whether a job's result is a per-stage or per-check scorecard with a total below ``MIN_HEALTHY_PCT``."""
    if "total_pct" in result.columns:
        return result.first().total_pct < MIN_HEALTHY_PCT
    return (
        "healthy" in result.columns
        and not result.where(F.col("stage") == TOTAL_STAGE).first().healthy
    )


def run_checks(
    spark: SparkSession, stages: Mapping[str, Callable[[], DataFrame]], strict: bool
) -> DataFrame:
    """Run the stages concurrently and log every check and total. With ``strict``, raise if the total is unhealthy."""

    def run_stage(stage: str) -> DataFrame:
        renamed = stages[stage]().withColumnsRenamed(
            {"table_name": "check_name", "row_count": "amount"}
        )
        return materialize(
            renamed.select(F.lit(stage).alias("stage"), *CHECK_SCHEMA.names)
        )

    checks = union_all(
        run_concurrently(spark, [partial(run_stage, stage) for stage in stages])
    )
    for stage, name, _, status, points in checks.collect():
        level = logging.INFO if status == PASS.status else logging.WARNING
        log.log(
            level, "%s %s/%s: %d of %d points", status, stage, name, points, MAX_POINTS
        )
    totals = {row.stage: row for row in roll_up_checks(checks).collect()}
    for stage, row in totals.items():
        log.info(
            "%s: %d of %d points, %s", stage, row.points, row.max_points, row.grade
        )
    if strict and not totals[TOTAL_STAGE].healthy:
        raise ValidationFailed(f"The health score is under {MIN_HEALTHY_PCT}%")
    return checks


def health_scorecard(
    spark: SparkSession,
    input_dir: str,
    run_date: date = defaults.HEALTH_CHECK_DATE,
    strict: bool = False,
) -> DataFrame:
    """Grade the landed sources, the training matrix and the prediction log."""
    stages = {
        "sources": partial(data.health_source_checks, spark, input_dir, run_date),
        "matrix": partial(data.health_matrix_checks, spark, input_dir),
        "predictions": partial(
            data.health_prediction_checks, spark, input_dir, run_date
        ),
    }
    return roll_up_checks(run_checks(spark, stages, strict))


def _run_stored_source_checks(warehouse: Warehouse, now: datetime) -> DataFrame:
    def check_table(table: Table, date_col: str, min_rows: int = 1) -> DataFrame:
        df, today = table.if_readable(), now.date()
        last_written = today - timedelta(days=age_in_days(table.written_at(), now) or 0)
        return data.run_source_check(
            warehouse.spark,
            table.folder.name,
            df,
            [],
            date_col,
            min_rows,
            today,
            last_written,
        )

    checks = [
        check_table(warehouse.market, "trade_date", data.MIN_PRICE_ROWS),
        check_table(warehouse.fundamentals, "fiscal_date"),
        check_table(warehouse.sentiment, "run_date"),
        check_table(warehouse.macro, "month_end", data.MIN_MACRO_ROWS),
        check_table(warehouse.labels, "event_date"),
    ]
    return union_all(checks)


def warehouse_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date = defaults.HEALTH_CHECK_DATE,
    checked_at: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Grade a deployment's stored sources, matrix, model, predictions and artifacts, returning one row per check.

    Prediction freshness is measured as of ``run_date`` and file ages as of ``checked_at`` (UTC if naive, default now).
    Only the tracked companies are read from ``input_dir``, and the warehouse is not modified.
    """
    warehouse = Warehouse(spark, output_dir)
    now = (
        checked_at.replace(tzinfo=checked_at.tzinfo or UTC)
        if checked_at
        else datetime.now(UTC)
    )
    companies = Landing(spark, input_dir, optional=["companies"]).table("companies")
    matrix = warehouse.matrix.if_readable()
    predictions = warehouse.predictions.if_readable()
    model_file_result = artifacts.model_files(warehouse)

    def to_checks_df(**results: artifacts.CheckResult) -> DataFrame:
        return create_literal_df(
            spark,
            [(name, None, *verdict) for name, (*_, verdict) in results.items()],
            CHECK_SCHEMA,
        )

    def run_matrix_stage() -> DataFrame:
        store_checks = to_checks_df(
            registry=artifacts.feature_registry(warehouse),
            snapshots=artifacts.snapshots(warehouse),
        )
        return union_all([data.run_matrix_checks(matrix, companies), store_checks])

    def run_model_stage() -> DataFrame:
        matrix_to_score = matrix if model_file_result[-1] == PASS else None
        return union_all(
            [
                to_checks_df(model_file=model_file_result),
                run_model_checks(warehouse.models, matrix_to_score),
            ]
        )

    def run_artifact_stage() -> DataFrame:
        has_dashboard_rows = (
            predictions is not None and not newest(predictions, 1).isEmpty()
        )
        return to_checks_df(
            dashboard_query=(None, "", PASS if has_dashboard_rows else FAIL),
            file_ages=artifacts.check_table_ages(
                warehouse.write_times() | {"labels": warehouse.labels.written_at()}, now
            ),
            local_log=artifacts.prediction_log(warehouse),
        )

    stages = {
        "sources": partial(_run_stored_source_checks, warehouse, now),
        "matrix": run_matrix_stage,
        "model": run_model_stage,
        "predictions": partial(data.prediction_checks, spark, predictions, run_date),
        "artifacts": run_artifact_stage,
    }
    checks = run_checks(spark, stages, strict)
    scorecard = roll_up_checks(checks)
    total = scorecard.where(F.col("stage") == TOTAL_STAGE).first()
    with_stage_pct = checks.join(
        scorecard.select("stage", F.col("pct").alias("stage_pct")), "stage"
    )
    return with_stage_pct.withColumns(
        {"total_pct": F.lit(total.pct), "total_grade": F.lit(total.grade)}
    )
