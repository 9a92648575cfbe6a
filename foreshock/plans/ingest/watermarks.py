"""Compute the fetch schedule: the watermark and vendor fetch start date for each daily run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.plans.ingest.market import FIRST_LOAD_DAYS, OVERLAP_DAYS
from foreshock.plans.sentiment.daily import FIRST_RUN_GAP_DAYS, MAX_LOOKBACK_DAYS
from foreshock.sources.landing import Landing


def _daily_watermarks(
    df: DataFrame,
    source: str,
    timestamp_col: str,
    fallback_days: int,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """For each run date, return the latest date in ``timestamp_col`` among the rows fetched before that run date."""
    first_run_date = F.greatest(
        F.date_add(F.col("fetched_at").cast("date"), 1), F.lit(start_date)
    )
    daily_max = df.groupBy(first_run_date.alias("run_date")).agg(
        F.max(timestamp_col).cast("date").alias("newest")
    )
    calendar = df.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    ).select(
        F.lit(source).alias("source"),
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("run_date"),
    )
    running_max = F.max("newest").over(Window.partitionBy("source").orderBy("run_date"))
    return calendar.join(daily_max, "run_date", "left").select(
        "source",
        "run_date",
        F.coalesce(running_max, F.date_sub("run_date", fallback_days)).alias(
            "watermark"
        ),
        running_max.isNull().alias("used_fallback"),
    )


def load_watermarks(
    spark: SparkSession,
    input_dir: str,
    start_date: date = defaults.SCHEDULE_START,
    end_date: date = defaults.SCHEDULE_END,
) -> DataFrame:
    """Return the market and sentiment watermarks and fetch start dates for each daily run in the inclusive date range."""
    landing = Landing(spark, input_dir)
    market = _daily_watermarks(
        landing.table("price_bars"),
        "market",
        "bar_time",
        FIRST_LOAD_DAYS,
        start_date,
        end_date,
    )
    sentiment = _daily_watermarks(
        landing.table("feed_entries"),
        "sentiment",
        "fetched_at",
        FIRST_RUN_GAP_DAYS,
        start_date,
        end_date,
    )
    lookback_days = F.least(
        F.datediff("run_date", "watermark") + 1, F.lit(MAX_LOOKBACK_DAYS)
    )
    schedule = market.withColumn(
        "fetch_from", F.date_sub("watermark", OVERLAP_DAYS)
    ).unionByName(
        sentiment.withColumn("fetch_from", F.date_sub("run_date", lookback_days))
    )
    return schedule.select(
        "source", "run_date", "watermark", "fetch_from", "used_fallback"
    )
