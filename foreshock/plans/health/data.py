"""Health checks for tables. An unreadable table is passed as None, which fails or skips only that table's checks."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.functions.columns import explode_rows
from foreshock.functions.numeric import is_probability, safe_divide
from foreshock.plans.health.verdicts import (
    CHECK_SCHEMA,
    FAIL,
    PASS,
    SKIP,
    WARN,
    Verdict,
    evaluate_rules,
)
from foreshock.plans.quality.coverage import ARRIVAL_COLUMNS
from foreshock.plans.quality.gates import min_non_null_count, add_missing_columns
from foreshock.schemas import (
    DATE,
    DOUBLE,
    INT,
    LANDING_SCHEMAS,
    LONG,
    MATRIX_SCHEMA,
    PREDICTIONS_SCHEMA,
    STRING,
    schema_of,
)
from foreshock.sources.guard import find_missing_columns
from foreshock.sources.landing import Landing
from foreshock.sources.predictions import PREDICTION_KEY
from foreshock.workspace import run_concurrently, create_literal_df, union_all

MIN_PRICE_ROWS = 365
MIN_MACRO_ROWS = 12
STALE_AFTER_DAYS = 7

_VERDICT_FIELDS = {"status": STRING, "points": INT}
_SOURCE_CHECK_SCHEMA = schema_of(
    table_name=STRING,
    row_count=LONG,
    first_date=DATE,
    last_date=DATE,
    age_days=INT,
    **_VERDICT_FIELDS
)
_MATRIX_CHECK_SCHEMA = schema_of(
    check_name=STRING, amount=LONG, pct=DOUBLE, **_VERDICT_FIELDS
)


def run_source_check(
    spark: SparkSession,
    table_name: str,
    df: DataFrame | None,
    required_cols: Sequence[str],
    date_col: str,
    min_rows: int,
    run_date: date,
    last_written: date | None = None,
) -> DataFrame:
    """Check a table's required columns, row count and freshness, returning one summary row.

    Age is measured from ``last_written`` if given, otherwise from the latest value of ``date_col``.
    """
    if df is None:
        return create_literal_df(
            spark, [(table_name, 0, None, None, None, *FAIL)], _SOURCE_CHECK_SCHEMA
        )
    row_date = (F.col(date_col) if date_col in df.columns else F.lit(None)).try_cast(
        "date"
    )
    profile = df.agg(
        F.count("*").alias("row_count"),
        F.min(row_date).alias("first_date"),
        F.max(row_date).alias("last_date"),
    )
    age_days = F.datediff(
        F.lit(run_date), F.lit(last_written) if last_written else F.col("last_date")
    )
    verdict_cols = evaluate_rules(
        (bool(find_missing_columns(df, required_cols)), Verdict("FAIL", 1)),
        (F.col("row_count") < min_rows, Verdict("FAIL", 2)),
        (age_days > STALE_AFTER_DAYS, Verdict("WARN", 4)),
    )
    return profile.withColumns(
        {"table_name": F.lit(table_name), "age_days": age_days, **verdict_cols}
    ).select(*_SOURCE_CHECK_SCHEMA.names)


def run_landed_source_checks(landing: Landing, run_date: date) -> DataFrame:
    """Apply ``run_source_check`` to each raw feed, using its arrival column as the date column."""
    min_rows = {"price_bars": MIN_PRICE_ROWS, "macro_responses": MIN_MACRO_ROWS}

    def check_feed(name: str, arrival_col: str) -> DataFrame:
        df = landing.as_found(name)
        required_cols = LANDING_SCHEMAS[name].names
        return run_source_check(
            landing.spark,
            name,
            df,
            required_cols,
            arrival_col,
            min_rows.get(name, 1),
            run_date,
        )

    return union_all(
        run_concurrently(
            landing.spark,
            [
                partial(check_feed, name, col)
                for name, (col, _) in ARRIVAL_COLUMNS.items()
            ],
        )
    )


def run_matrix_checks(matrix: DataFrame | None, companies: DataFrame) -> DataFrame:
    """Check the matrix's shape, positive label count, market data null rate and ticker coverage."""
    if matrix is None:
        skipped = [
            (name, None, None, *SKIP)
            for name in ("positive_labels", "market_null_rate", "ticker_coverage")
        ]
        return create_literal_df(
            companies.sparkSession,
            [("shape", None, None, *FAIL), *skipped],
            _MATRIX_CHECK_SCHEMA,
        )
    has_missing_cols = bool(find_missing_columns(matrix, MATRIX_SCHEMA.names))
    matrix = add_missing_columns(matrix, MATRIX_SCHEMA)
    matrix_tickers = matrix.select("ticker", F.lit(True).alias("present")).distinct()
    coverage = companies.join(matrix_tickers, "ticker", "left").agg(
        F.struct(F.count("present").alias("found"), F.count("*").alias("tracked"))
    )
    metrics = matrix.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        (F.count("*") - min_non_null_count()).alias("gaps"),
    ).withColumn("universe", coverage.scalar())

    row_count = F.col("rows")
    positive_count = F.col("positives")
    null_count = F.col("gaps")
    covered_count = F.col("universe.found")
    tracked_count = F.col("universe.tracked")
    positive_pct = safe_divide(100 * positive_count, row_count)
    null_pct = safe_divide(100 * null_count, row_count)
    coverage_pct = safe_divide(100 * covered_count, tracked_count)

    def build_row(
        name: str, amount: Column, pct: Column, *rules: tuple[Column | bool, Verdict]
    ) -> dict:
        return {
            "check_name": name,
            "amount": amount,
            "pct": pct,
            **evaluate_rules(*rules),
        }

    return metrics.select(
        explode_rows(
            build_row(
                "shape", row_count, F.lit(None).cast("double"), (has_missing_cols, WARN)
            ),
            build_row(
                "positive_labels",
                positive_count,
                positive_pct,
                (positive_count == 0, FAIL),
                (positive_count < 5, WARN),
            ),
            build_row(
                "market_null_rate",
                null_count,
                null_pct,
                (null_pct > 20, FAIL),
                (null_pct > 5, WARN),
            ),
            build_row(
                "ticker_coverage",
                covered_count,
                coverage_pct,
                (covered_count == tracked_count, PASS),
                (coverage_pct >= 70, WARN),
                (True, Verdict("FAIL", 1)),
            ),
        )
    )


def prediction_checks(
    spark: SparkSession, logged: DataFrame | None, run_date: date
) -> DataFrame:
    """Check the raw prediction log's row count, key uniqueness, freshness and score validity in a single pass."""
    if logged is None:
        check_names = ("row_count", "no_duplicates", "freshness", "score_validity")
        return create_literal_df(
            spark, [(name, None, *SKIP) for name in check_names], CHECK_SCHEMA
        )
    counts_per_key = (
        add_missing_columns(logged, PREDICTIONS_SCHEMA)
        .groupBy(*PREDICTION_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(~is_probability(F.col("score"))).alias("invalid"),
        )
    )
    metrics = counts_per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
        F.count_if(F.col("copies") > 1).alias("no_duplicates"),
        F.datediff(F.lit(run_date), F.max("prediction_date"))
        .cast("long")
        .alias("freshness"),
        F.coalesce(F.sum("invalid"), F.lit(0)).alias("score_validity"),
    )
    rules = {
        "row_count": [(F.col("row_count") > 0, PASS)],
        "no_duplicates": [(F.col("no_duplicates") == 0, PASS)],
        "freshness": [(F.col("freshness") <= 1, PASS), (F.col("freshness") <= 3, WARN)],
        "score_validity": [(F.col("score_validity") == 0, PASS)],
    }
    rows = [
        {
            "check_name": name,
            "amount": F.col(name),
            **evaluate_rules(*check_rules, otherwise=FAIL),
        }
        for name, check_rules in rules.items()
    ]
    return metrics.select(explode_rows(*rows))


def health_source_checks(
    spark: SparkSession, input_dir: str, run_date: date = defaults.HEALTH_CHECK_DATE
) -> DataFrame:
    """Profile the five raw sources for required columns, row count, date range and freshness."""
    return run_landed_source_checks(Landing(spark, input_dir), run_date)


def health_matrix_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the landed training matrix for shape, label balance, market data null rate and ticker coverage."""
    landing = Landing(spark, input_dir, optional=["companies"])
    return run_matrix_checks(
        landing.as_found("feature_archive"), landing.table("companies")
    )


def health_prediction_checks(
    spark: SparkSession, input_dir: str, run_date: date = defaults.HEALTH_CHECK_DATE
) -> DataFrame:
    """Check the landed prediction log for row count, duplicate keys, freshness and score validity."""
    return prediction_checks(
        spark, Landing(spark, input_dir).as_found("prediction_log"), run_date
    )
