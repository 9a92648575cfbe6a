"""Maintain current closing prices from the stream of price downloads.

Every distinct bar is written to a ledger with an on-time flag, so none is silently dropped, however late its file
arrives. Spark's state store holds the ids seen so far and the current bar for each ticker and day.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.plans.ingest.market import OVERLAP_DAYS
from foreshock.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, schema_of
from foreshock.sources.landing import Landing
from foreshock.sources.prices import TICKER_DAY_KEY, clean_bars
from foreshock.stores.upserts import UpsertTable
from foreshock.stores.warehouse import Warehouse
from foreshock.streaming.inbox import DEFAULT_DELIVERIES, StreamBackfill, Writers
from foreshock.streaming.state import (
    DerivedBatch,
    FactStore,
    facts_writer,
    aggregates_writer,
)
from foreshock.workspace import create_literal_df

CURRENT_CLOSES_SCHEMA = schema_of(
    ticker=STRING, trade_date=DATE, bar_id=LONG, close_price=DOUBLE, versions=LONG
)
BAR_LEDGER_SCHEMA = schema_of(
    ticker=STRING, trade_date=DATE, bar_id=LONG, close_price=DOUBLE, in_time=BOOLEAN
)


def current_closes(warehouse: Warehouse) -> UpsertTable:
    """Return the table of the latest accepted bar per ticker and trading day."""
    return UpsertTable(
        warehouse.folder / "current_closes",
        CURRENT_CLOSES_SCHEMA,
        TICKER_DAY_KEY,
        "trade_date",
    )


def bar_ledger(warehouse: Warehouse) -> FactStore:
    """Return the store of all streamed bars, including late arrivals."""
    return FactStore(warehouse.folder / "bar_ledger", BAR_LEDGER_SCHEMA)


def compute_lateness_cutoffs(
    latest_by_fetch_day: Mapping[str, str],
) -> list[tuple[date, date | None]]:
    """Return the oldest trade date each fetch day may correct: three days before the high-water mark of earlier days."""
    cutoffs = []
    high_water_mark = None
    for fetch_day, latest_trade_date in sorted(latest_by_fetch_day.items()):
        cutoffs.append(
            (
                date.fromisoformat(fetch_day),
                high_water_mark
                and date.fromisoformat(high_water_mark) - timedelta(days=OVERLAP_DAYS),
            )
        )
        high_water_mark = max(high_water_mark or latest_trade_date, latest_trade_date)
    return cutoffs


def judge_bars(new_bars: DataFrame, notes: dict) -> DerivedBatch:
    """Add the ``in_time`` flag to each bar. The high-water mark per fetch day is carried in the batch metadata."""
    bars = clean_bars(new_bars).withColumn(
        "fetch_day", F.col("fetched_at").cast("date")
    )
    latest_by_fetch_day = dict(notes.get("newest", {}))
    for fetch_day, max_trade_date in (
        bars.groupBy("fetch_day").agg(F.max("trade_date")).collect()
    ):
        latest_by_fetch_day[str(fetch_day)] = max(
            str(max_trade_date), latest_by_fetch_day.get(str(fetch_day), "")
        )
    cutoffs = create_literal_df(
        bars.sparkSession,
        compute_lateness_cutoffs(latest_by_fetch_day),
        schema_of(fetch_day=DATE, oldest=DATE),
    )
    is_on_time = F.isnull("oldest") | (F.col("trade_date") >= F.col("oldest"))
    flagged_bars = bars.join(F.broadcast(cutoffs), "fetch_day").withColumn(
        "in_time", is_on_time
    )
    return DerivedBatch(
        flagged_bars,
        {"too_late": flagged_bars.where("NOT in_time").count()},
        {"newest": latest_by_fetch_day},
    )


def closes_writers(bars: DataFrame, warehouse: Warehouse) -> Writers:
    """Build the writers that maintain ``current_closes``. Its ``too_late`` metadata counts the bars rejected as late."""
    rejection_reason = F.when(F.isnull("ticker") | F.isnull("bar_time"), "incomplete")
    aggregations = [
        F.max("bar_id").alias("bar_id"),
        F.max_by("close_price", "bar_id").alias("close_price"),
        F.count("*").alias("versions"),
    ]
    ledger = bar_ledger(warehouse)
    closes = bars.select("bar_id", "ticker", "bar_time", "close_price", "fetched_at")
    return [
        facts_writer(closes, "bar_id", rejection_reason, judge_bars, ledger),
        aggregates_writer(
            ledger, aggregations, current_closes(warehouse), counts="in_time"
        ),
    ]


def stream_price_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed price bars into the table of current closes, rejecting corrections that arrive too late."""
    warehouse = Warehouse(spark, output_dir)
    table = current_closes(warehouse)
    backfill = StreamBackfill(
        Landing(spark, input_dir),
        "price_bars",
        "fetched_at",
        table.folder / "replay",
        deliveries,
    )
    backfill.run(lambda bars: closes_writers(bars, warehouse))
    return table.read()
