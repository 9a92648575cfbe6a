"""The feature matrix: one row per ticker and trading day with 13 features and the forward label."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.functions.columns import any_of
from foreshock.operators.temporal import AsOfSource, asof_join, asof_join_shared
from foreshock.plans.features.alignment import (
    PUBLICATION_LAG_DAYS,
    forward_label,
    next_event_source,
)
from foreshock.plans.features.registry import register_features
from foreshock.plans.features.staging import (
    Sources,
    stage_fundamentals,
    stage_macro,
    stage_market,
    stage_sentiment,
)
from foreshock.plans.quality.data_tests import check_matrix_columns
from foreshock.schemas import (
    FEATURES,
    LANDING_SCHEMAS,
    MACRO_FEATURES,
    SENTIMENT_FEATURES,
)
from foreshock.sources.landing import Landing
from foreshock.sources.prices import TICKER_DAY_KEY
from foreshock.stores.warehouse import Warehouse

# Layoff rates are published about five weeks after the month they describe.
MACRO_LAG_DAYS = 35


def feature_matrix(
    sources: Sources, report_lag_days: int = 0, macro_lag_days: int = 0
) -> DataFrame:
    """Join all sources to the market's trading days with a single shuffle by ticker.

    Reports and monthly macro values are forward-filled from their date plus the given lag. Sentiment is matched on
    the exact date and defaults to 0, so all-zero sentiment rows are filtered out before the shuffle and sort.
    """
    nonzero_sentiment = stage_sentiment(sources.sentiment).where(
        any_of(F.col(name) != 0 for name in SENTIMENT_FEATURES)
    )
    joined = asof_join(
        stage_market(sources.market),
        ["ticker"],
        "trade_date",
        AsOfSource(
            stage_fundamentals(sources.fundamentals),
            "fiscal_date",
            lag_days=report_lag_days,
        ),
        AsOfSource(nonzero_sentiment, "run_date", "exact"),
        next_event_source(sources.labels),
    )
    with_macro = asof_join_shared(
        joined, "trade_date", stage_macro(sources.macro), "month_end", macro_lag_days
    )
    return with_macro.fillna(0.0, list(SENTIMENT_FEATURES)).select(
        *TICKER_DAY_KEY, *FEATURES, forward_label()
    )


def build_exact_date_matrix(sources: Sources) -> DataFrame:
    """Build the matrix by joining each feature source on the exact date, without forward-filling or imputation."""
    joined = asof_join(
        stage_market(sources.market),
        ["ticker"],
        "trade_date",
        AsOfSource(stage_fundamentals(sources.fundamentals), "fiscal_date", "exact"),
        AsOfSource(sources.sentiment, "run_date", "exact"),
        next_event_source(sources.labels),
    )
    monthly_macro = F.broadcast(
        sources.macro.select(F.col("month_end").alias("trade_date"), *MACRO_FEATURES)
    )
    return joined.join(monthly_macro, "trade_date", "left").select(
        *TICKER_DAY_KEY, *FEATURES, forward_label()
    )


def publish_matrix(
    warehouse: Warehouse, matrix: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite the matrix table, publish it to the feature store, and return the stored table."""
    warehouse.matrix.replace(matrix)
    stored_matrix = warehouse.matrix.read()
    warehouse.features.publish(stored_matrix, run_date)
    register_features(warehouse.features)
    return stored_matrix


def feature_mart_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Build, publish and validate the feature matrix from the raw feeds. Invalid rows are reported but not dropped."""
    matrix = feature_matrix(Sources.from_landing(Landing(spark, input_dir)))
    stored_matrix = publish_matrix(Warehouse(spark, output_dir), matrix, run_date)
    check_matrix_columns(stored_matrix, strict)
    return stored_matrix


def exact_date_matrix_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Build and publish the fallback matrix. Only prices are required; other sources may be missing or unreadable."""
    landing = Landing(
        spark, input_dir, optional=LANDING_SCHEMAS.keys() - {"price_bars"}
    )
    return publish_matrix(
        Warehouse(spark, output_dir),
        build_exact_date_matrix(Sources.from_landing(landing)),
        run_date,
    )


def point_in_time_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the feature matrix with publication lags applied to reports and labour statistics."""
    return feature_matrix(
        Sources.from_landing(Landing(spark, input_dir)),
        PUBLICATION_LAG_DAYS,
        MACRO_LAG_DAYS,
    )


def list_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the feature store versions with their date, fingerprint and size."""
    return Warehouse(spark, output_dir).features.catalog()
