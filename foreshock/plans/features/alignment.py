"""Per-source as-of joins to the trading days, for inspecting and auditing the low-frequency sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreshock.operators.temporal import AsOfSource, asof_join, asof_join_shared
from foreshock.plans.features.staging import stage_events, stage_macro
from foreshock.plans.ingest.fundamentals import fundamentals_table
from foreshock.plans.ingest.macro import build_macro_table
from foreshock.schemas import HORIZON_DAYS, RATIO_FEATURES
from foreshock.sources.landing import Landing
from foreshock.sources.prices import TICKER_DAY_KEY, get_trading_days
from foreshock.sources.statements import BALANCE_SHEET, RATIOS, flatten_reports
from foreshock.workspace import materialize

# Companies have about this long after the end of a quarter to publish their statements.
PUBLICATION_LAG_DAYS = 45


def next_event_source(events: DataFrame) -> AsOfSource:
    """Return a forward as-of join source that matches each day to the ``event_date`` of its ticker's next layoff."""
    return AsOfSource(stage_events(events), "event_date", "forward")


def forward_label(horizon_days: int = HORIZON_DAYS) -> Column:
    """Return 1 if the next event falls on the trading day or at most ``horizon_days`` after it, otherwise 0."""
    return (
        F.when(F.datediff("event_date", "trade_date") <= horizon_days, 1)
        .otherwise(0)
        .alias("label")
    )


def forward_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each trading day to its ticker's next confirmed layoff and label whether it is within the horizon."""
    landing = Landing(spark, input_dir)
    trading_days = get_trading_days(landing.table("price_bars"))
    joined = asof_join(
        trading_days,
        ["ticker"],
        "trade_date",
        next_event_source(landing.table("confirmed_layoffs")),
    )
    return joined.select(
        *TICKER_DAY_KEY, F.col("event_date").alias("next_event_date"), forward_label()
    )


def macro_asof(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each trading day to the latest complete month of labour statistics."""
    landing = Landing(spark, input_dir)
    trading_days = get_trading_days(landing.table("price_bars"))
    return asof_join_shared(
        trading_days, "trade_date", stage_macro(build_macro_table(landing)), "month_end"
    )


def fundamentals_asof(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each trading day to its latest quarterly report, both with and without the publication lag."""
    landing = Landing(spark, input_dir)
    exploded_lags = F.explode(F.lit([0, PUBLICATION_LAG_DAYS]))
    reports = (
        fundamentals_table(landing)
        .drop("provider")
        .withColumn("lag_days", exploded_lags)
    )
    lagged_reports = reports.withColumn(
        "effective", F.date_add("fiscal_date", "lag_days")
    )
    trading_days = get_trading_days(landing.table("price_bars")).withColumn(
        "lag_days", exploded_lags
    )
    joined = asof_join(
        trading_days,
        ["ticker", "lag_days"],
        "trade_date",
        AsOfSource(lagged_reports, "effective"),
    )
    return joined.select(*TICKER_DAY_KEY, "lag_days", "fiscal_date", *RATIO_FEATURES)


def fundamentals_lookahead_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each trading day, compare the report its features use with the latest report fetched by that day.

    ``days_early`` is the number of days from the trading day until the used report was first fetched. It measures
    look-ahead bias: data that is available in a backtest but not in live scoring.
    """
    landing = Landing(spark, input_dir)
    responses = landing.spread("statement_responses").where(
        F.col("report_kind").isin(BALANCE_SHEET, RATIOS)
    )
    by_report = (
        flatten_reports(responses)
        .dropna(subset=["ticker", "fiscal_date"])
        .groupBy("ticker", "fiscal_date")
    )
    reports = materialize(
        by_report.agg(F.min("fetched_at").cast("date").alias("known_from"))
    )

    by_usable_date = reports.groupBy(
        "ticker", F.greatest("fiscal_date", "known_from").alias("usable_from")
    )
    latest_per_date = by_usable_date.agg(F.max("fiscal_date").alias("newest"))
    running_max_date = F.max("newest").over(
        Window.partitionBy("ticker").orderBy("usable_from")
    )
    known_reports = latest_per_date.select(
        "ticker", "usable_from", running_max_date.alias("known_fiscal_date")
    )

    asof_sources = AsOfSource(reports, "fiscal_date"), AsOfSource(
        known_reports, "usable_from"
    )
    joined = asof_join(
        get_trading_days(landing.table("price_bars")),
        ["ticker"],
        "trade_date",
        *asof_sources,
    )
    days_until_fetched = F.datediff("known_from", "trade_date")
    return joined.select(
        *TICKER_DAY_KEY,
        F.col("fiscal_date").alias("used_fiscal_date"),
        "known_fiscal_date",
        F.when(days_until_fetched < 0, 0)
        .otherwise(days_until_fetched)
        .alias("days_early"),
    )
