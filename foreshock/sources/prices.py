"""Read and clean price bars and multi-ticker price downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from foreshock.functions.numeric import finite
from foreshock.schemas import DATE, DOUBLE, LONG, STRING, schema_of

TICKER_DAY_KEY = ("ticker", "trade_date")
WIDE_DOWNLOADS_SCHEMA = schema_of(
    download_no=LONG, trade_date=DATE, close=MapType(STRING, DOUBLE)
)


def clean_bars(bars_df: DataFrame) -> DataFrame:
    """Drop bars with a null ticker or timestamp, derive the trade date and set non-finite close prices to null."""
    return bars_df.dropna(subset=["ticker", "bar_time"]).select(
        "ticker",
        F.col("bar_time").cast("date").alias("trade_date"),
        finite(F.col("close_price")).alias("close_price"),
        "bar_id",
        "fetched_at",
    )


def get_latest_closes(cleaned_bars_df: DataFrame) -> DataFrame:
    """Return the last ingested close price and the bar count (``bars``) for each ticker and date."""
    return cleaned_bars_df.groupBy(*TICKER_DAY_KEY).agg(
        F.max_by("close_price", "bar_id").alias("close_price"),
        F.count("*").alias("bars"),
    )


def get_trading_days(bars_df: DataFrame) -> DataFrame:
    """Return the distinct (ticker, trade_date) pairs that have a bar."""
    return clean_bars(bars_df).select(*TICKER_DAY_KEY).distinct()


def read_wide_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read downloads stored as JSON Lines, with one record per day and a ``close`` object keyed by ticker.

    The ticker columns vary between downloads. Reading them as a map lets one scan cover any number of downloads.
    """
    return spark.read.schema(WIDE_DOWNLOADS_SCHEMA).json(path)


def unpivot_downloads(downloads_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Unpivot the requested (download_no, ticker) pairs to long format, skipping tickers missing from a download."""
    exploded_df = downloads_df.select(
        "download_no", "trade_date", F.explode("close").alias("ticker", "close_price")
    )
    matched_df = exploded_df.join(requested_df, ["download_no", "ticker"], "left_semi")
    return matched_df.select(
        "download_no",
        *TICKER_DAY_KEY,
        finite(F.col("close_price")).alias("close_price")
    )
