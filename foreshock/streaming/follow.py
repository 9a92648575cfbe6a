"""Run a streaming job against a live inbox directory instead of backfilling it from a landed table."""

from typing import Literal

from pyspark.sql import SparkSession

from foreshock.plans.sentiment.tone import TextModels
from foreshock.sources.landing import Landing
from foreshock.stores.files import Location
from foreshock.stores.warehouse import Warehouse
from foreshock.streaming.alerts import alerts_writer
from foreshock.streaming.headlines import headlines_writer
from foreshock.streaming.inbox import (
    run_available_now,
    run_continuously,
    read_inbox_stream,
    state_on_disk,
)
from foreshock.streaming.mentions import daily_mentions_writers, sentiment_writer
from foreshock.streaming.prices import closes_writers
from foreshock.streaming.statements import ledger_writer

StreamName = Literal[
    "sentiment", "mentions", "headlines", "prices", "statements", "alerts"
]


def follow_inbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stream: StreamName,
    inbox_dir: str,
    every_minutes: int = 0,
    text_models: TextModels = (),
) -> None:
    """Run a streaming job on the Parquet files that arrive in ``inbox_dir``.

    By default it processes new files and stops, which suits a scheduler; with ``every_minutes`` it runs continuously.
    """
    landing = Landing(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    inbox = Location(spark, inbox_dir)
    writer_factories = {
        "sentiment": lambda: sentiment_writer(
            read_inbox_stream(inbox, "feed_entries"), landing, warehouse, text_models
        ),
        "mentions": lambda: daily_mentions_writers(
            read_inbox_stream(inbox, "feed_entries"), landing, warehouse
        ),
        "headlines": lambda: headlines_writer(
            read_inbox_stream(inbox, "feed_entries"), warehouse
        ),
        "prices": lambda: closes_writers(
            read_inbox_stream(inbox, "price_bars"), warehouse
        ),
        "statements": lambda: ledger_writer(
            read_inbox_stream(inbox, "statement_responses"), warehouse
        ),
        "alerts": lambda: alerts_writer(
            read_inbox_stream(inbox, "prediction_log"), warehouse
        ),
    }
    with state_on_disk(spark):
        if every_minutes:
            run_continuously(writer_factories[stream](), f"{every_minutes} minutes")
        else:
            run_available_now(writer_factories[stream]())
