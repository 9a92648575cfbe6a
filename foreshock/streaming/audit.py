"""Row count reconciliation for the streams that can reject input rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foreshock.schemas import LONG, STRING, schema_of
from foreshock.stores.warehouse import Warehouse
from foreshock.streaming.inbox import DEFAULT_DELIVERIES, state_on_disk
from foreshock.streaming.mentions import published_mentions, stream_daily_mentions
from foreshock.streaming.prices import bar_ledger, stream_price_corrections
from foreshock.workspace import run_concurrently, create_literal_df

OUTCOMES_SCHEMA = schema_of(feed=STRING, outcome=STRING, n_rows=LONG)


def delivery_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return input row counts per feed and outcome: accepted, duplicate or the rejection reason."""
    warehouse = Warehouse(spark, output_dir)
    stores_by_feed = {
        "feed_entries": published_mentions(warehouse),
        "price_bars": bar_ledger(warehouse),
    }
    counts = [
        (feed, *outcome_count)
        for feed, store in stores_by_feed.items()
        for outcome_count in store.notes()["outcomes"].items()
    ]
    return create_literal_df(spark, counts, OUTCOMES_SCHEMA).where("n_rows > 0")


def stream_delivery_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Run the mention and price streams and return their outcome counts, which sum to each feed's row count."""
    warehouse_path = Warehouse(spark, output_dir).folder.path
    streams = (stream_daily_mentions, stream_price_corrections)
    with state_on_disk(spark):
        run_concurrently(
            spark,
            [
                partial(stream, spark, input_dir, warehouse_path, deliveries)
                for stream in streams
            ],
        )
    return delivery_outcomes(spark, warehouse_path)
