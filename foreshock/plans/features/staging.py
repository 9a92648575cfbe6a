"""The five source tables of the feature matrix, and the staging steps that clean them before the join."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock import schemas
from foreshock.plans.employers.labels import notice_labels
from foreshock.plans.ingest.fundamentals import fundamentals_table
from foreshock.plans.ingest.macro import build_macro_table
from foreshock.plans.ingest.market import market_table
from foreshock.plans.ingest.notices import notices_table
from foreshock.plans.sentiment.daily import sentiment_table
from foreshock.plans.sentiment.tone import TextModels
from foreshock.sources.guard import conform_to_schema
from foreshock.sources.landing import Landing
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import run_concurrently, create_empty_df, materialize


class Sources(NamedTuple):
    """The five input tables of the feature matrix."""

    market: DataFrame
    fundamentals: DataFrame
    sentiment: DataFrame
    macro: DataFrame
    labels: DataFrame

    @classmethod
    def from_landing(
        cls, landing: Landing, labelled: bool = True, text_models: TextModels = ()
    ) -> "Sources":
        """Build the tables concurrently from the raw feeds. Notices are only read if ``labelled`` is true."""

        def build_labels() -> DataFrame:
            if labelled:
                return notice_labels(notices_table(landing), landing.table("companies"))
            return create_empty_df(landing.spark, schemas.LABELS_SCHEMA)

        builders = [
            lambda: market_table(landing.table("price_bars")),
            lambda: materialize(fundamentals_table(landing)),
            lambda: sentiment_table(landing, text_models),
            lambda: materialize(build_macro_table(landing)),
            build_labels,
        ]
        return cls(*run_concurrently(landing.spark, builders))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Sources":
        """Read the stored tables. Except for market, a missing or unreadable table is treated as empty."""
        optional_tables = [
            warehouse.fundamentals,
            warehouse.sentiment,
            warehouse.macro,
            warehouse.labels,
        ]
        dfs = [
            (
                table.read()
                if table.is_readable()
                else create_empty_df(warehouse.spark, table.schema)
            )
            for table in optional_tables
        ]
        return cls(warehouse.market.read(), *dfs)


def stage_market(market: DataFrame) -> DataFrame:
    """Conform market data to its schema and drop rows with null keys. The result defines the matrix's rows."""
    return conform_to_schema(market, schemas.MARKET_SCHEMA).dropna(
        subset=["ticker", "trade_date"]
    )


def stage_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Drop reports with null keys. Missing ratios stay null, because 0 is a meaningful value."""
    return (
        conform_to_schema(fundamentals, schemas.FUNDAMENTALS_SCHEMA)
        .dropna(subset=["ticker", "fiscal_date"])
        .drop("provider")
    )


def stage_sentiment(sentiment: DataFrame) -> DataFrame:
    """Drop rows with null keys and fill missing sentiment features with 0, as on a day without news."""
    valid_rows = conform_to_schema(sentiment, schemas.SENTIMENT_SCHEMA).dropna(
        subset=["ticker", "run_date"]
    )
    return valid_rows.fillna(0.0, list(schemas.SENTIMENT_FEATURES))


def stage_macro(macro: DataFrame) -> DataFrame:
    """Keep the months that have both economy-wide rates. A missing tech layoff rate falls back to the total rate."""
    required_cols = ["month_end", "unemployment_rate_total", "layoff_rate_total"]
    complete_months = conform_to_schema(macro, schemas.MACRO_SCHEMA).dropna(
        subset=required_cols
    )
    filled = complete_months.withColumn(
        "layoff_rate_tech", F.coalesce("layoff_rate_tech", "layoff_rate_total")
    )
    return filled.select("month_end", *schemas.MACRO_FEATURES)


def stage_events(events: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``(ticker, event_date)`` pairs of the layoff events."""
    return events.select("ticker", F.col("event_date").cast("date")).dropna().distinct()
