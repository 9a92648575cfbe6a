"""Ticker coverage and data freshness reports for the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.functions.columns import explode_rows
from foreshock.sources.landing import Landing
from foreshock.workspace import materialize, union_all

TICKER_TABLES = (
    "price_bars",
    "statement_responses",
    "feed_entries",
    "feature_archive",
    "prediction_log",
)

# Maps each raw source to its arrival timestamp column and the column that freshness is grouped by, if any.
ARRIVAL_COLUMNS = {
    "price_bars": ("fetched_at", "ticker"),
    "statement_responses": ("fetched_at", "ticker"),
    "feed_entries": ("fetched_at", "feed_name"),
    "macro_responses": ("fetched_at", None),
    "layoff_notices": ("scraped_at", "state_code"),
}

HOURLY_STALE_AFTER_HOURS = 2
DAILY_STALE_FROM_HOURS = 72


def ticker_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each ticker in each source as 'covered', 'missing' or 'unexpected' relative to the companies table."""
    landing = Landing(spark, input_dir)
    table_names = ("companies", *TICKER_TABLES)
    ticker_rows = union_all(
        landing.table(name).select("ticker", F.lit(name).alias("found_in"))
        for name in table_names
    )
    counts = [F.count_if(F.col("found_in") == name).alias(name) for name in table_names]
    per_ticker = materialize(ticker_rows.dropna().groupBy("ticker").agg(*counts))

    is_tracked = F.col("companies") > 0
    coverage_exprs = [
        F.try_divide(100 * F.count_if(F.col(name) > 0), F.count("*")).alias(name)
        for name in TICKER_TABLES
    ]
    coverage = per_ticker.where(is_tracked).agg(*coverage_exprs).first()
    report_rows = [
        {
            "table_name": name,
            "row_count": F.col(name),
            "coverage_pct": F.lit(coverage[name]).cast("double"),
        }
        for name in TICKER_TABLES
    ]
    has_rows = F.col("row_count") > 0
    status = (
        F.when(is_tracked & has_rows, "covered")
        .when(is_tracked, "missing")
        .otherwise("unexpected")
    )
    per_table = per_ticker.select(
        "ticker", "companies", explode_rows(*report_rows)
    ).where(is_tracked | has_rows)
    return per_table.select(
        "table_name", "ticker", status.alias("status"), "row_count", "coverage_pct"
    )


def source_freshness(
    spark: SparkSession,
    input_dir: str,
    checked_at: datetime = defaults.FRESHNESS_CHECK_TIME,
) -> DataFrame:
    """Return the latest arrival time per ticker, feed and state as of ``checked_at`` (UTC), flagging stale ones."""
    landing = Landing(spark, input_dir)
    now = F.lit(checked_at.isoformat()).cast("timestamp_ntz")

    def get_latest_arrivals(
        table_name: str, arrival_col: str, group_col: str | None
    ) -> DataFrame:
        df = landing.table(table_name).where(F.col(arrival_col) <= now)
        grouped = df.groupBy(
            (F.col(group_col) if group_col else F.lit("all")).alias("unit")
        )
        return (
            grouped.agg(F.max(arrival_col).alias("last_arrival"))
            .dropna()
            .select(F.lit(table_name).alias("table_name"), "*")
        )

    arrivals = union_all(
        get_latest_arrivals(name, *columns) for name, columns in ARRIVAL_COLUMNS.items()
    )
    age_seconds = (
        (now - F.col("last_arrival")).cast("interval second").cast("decimal(20, 6)")
    )
    age_hours = age_seconds.cast("double") / 3600
    is_hourly = F.col("table_name") == "feed_entries"
    is_stale = F.when(is_hourly, age_hours > HOURLY_STALE_AFTER_HOURS).otherwise(
        age_hours >= DAILY_STALE_FROM_HOURS
    )
    return arrivals.withColumns({"age_hours": age_hours, "stale": is_stale})
