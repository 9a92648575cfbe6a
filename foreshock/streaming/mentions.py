"""Maintain the daily mentions and sentiment tables from the stream of feed polls.

Entries can be redelivered and can belong to any past day; neither table depends on arrival order. The daily counts are
running aggregates in Spark's state store. The sentiment table is shared with the daily load and holds averages over
rows, so its mentions are appended to a ledger, from which the days affected by a micro-batch are rescored.

The company universe and the lexicon are fixed when a stream starts.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foreshock.functions.columns import date_array
from foreshock.functions.text import contains_any
from foreshock.operators.temporal import collect_distinct_days
from foreshock.plans.quality.coverage import HOURLY_STALE_AFTER_HOURS
from foreshock.plans.sentiment.daily import (
    blended_score,
    compute_daily_scores,
    aggregate_feed_scores,
    merge_sentiment,
    open_day,
    open_news,
)
from foreshock.plans.sentiment.mentions import (
    KEYWORDS,
    MentionFinder,
    filter_distress_entries,
    is_recent,
    with_lower_text,
    with_run_date,
)
from foreshock.plans.sentiment.tone import TextModels, choose_scorer
from foreshock.schemas import DATE, DOUBLE, INT, LONG, STRING, schema_of
from foreshock.sources.landing import Landing
from foreshock.stores.table import Table, month_of
from foreshock.stores.upserts import UpsertTable
from foreshock.stores.warehouse import Warehouse
from foreshock.streaming.inbox import (
    DEFAULT_DELIVERIES,
    StreamBackfill,
    Writers,
    into_table,
)
from foreshock.streaming.state import (
    DerivedBatch,
    FactStore,
    facts_writer,
    aggregates_writer,
)
from foreshock.workspace import materialize

log = logging.getLogger(__name__)

HOURLY_LOOKBACK_DAYS = 1
MAX_LATENESS_DAYS = 3

PUBLISHED_MENTIONS_SCHEMA = schema_of(
    entry_id=LONG, ticker=STRING, event_day=DATE, tone=INT
)
DAILY_MENTIONS_SCHEMA = schema_of(
    ticker=STRING,
    event_day=DATE,
    mentions=LONG,
    negative_mentions=LONG,
    mean_tone=DOUBLE,
)


class MentionLedger:
    """Append-only table of streamed mentions, partitioned by the month of the date column named by ``day``."""

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        day: str,
        text_models: TextModels = (),
    ):
        schema = schema_of(entry_id=LONG, ticker=STRING, **{day: DATE}, tone=INT)
        self._day = day
        self._table = warehouse.table(f"mentions_by_{day}", schema, dated_by=day)
        self._finder = MentionFinder(landing.table("companies"))
        self._scorer = choose_scorer(landing, text_models)

    def add(self, distress_entries: DataFrame) -> None:
        self._table.append(
            self._finder.toned_mentions(distress_entries, self._day, self._scorer)
        )

    def on(self, days: Sequence[date]) -> DataFrame:
        """Return the deduplicated mentions for the given days."""
        mentions = self._table.read(map(month_of, days))
        return mentions.where(
            F.array_contains(date_array(days), F.col(self._day))
        ).distinct()


def published_mentions(warehouse: Warehouse) -> FactStore:
    """Return the store of deduplicated, on-time mentions with their publication dates."""
    return FactStore(warehouse.folder / "published_mentions", PUBLISHED_MENTIONS_SCHEMA)


def daily_mentions(warehouse: Warehouse) -> UpsertTable:
    """Return the table of distress mention counts and tone per ticker and publication date."""
    return UpsertTable(
        warehouse.folder / "daily_mentions",
        DAILY_MENTIONS_SCHEMA,
        ["ticker", "event_day"],
        "event_day",
    )


def warn_if_stale(table: Table, now: datetime | None = None) -> bool:
    """Log a warning and return True if an hourly table was last written more than two hours ago."""
    written_at = table.written_at()
    age_hours = (
        ((now or datetime.now(UTC)) - written_at) / timedelta(hours=1)
        if written_at
        else 0
    )
    is_stale = age_hours > HOURLY_STALE_AFTER_HOURS
    if is_stale:
        log.warning("%s was last written %.1f hours ago", table.folder.name, age_hours)
    return is_stale


def sentiment_writer(
    entries: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    text_models: TextModels = (),
) -> DataStreamWriter:
    """Build the stream writer that updates the sentiment table, including its averages, by poll date.

    Days finalized by the daily load are not modified, and the news it stored still contributes to that day's score.
    """
    ledger = MentionLedger(landing, warehouse, "run_date", text_models)
    companies = landing.table("companies")
    score = F.when(F.col("article_count") > 0, blended_score()).otherwise(
        F.col("feed_score")
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        warn_if_stale(warehouse.sentiment)
        poll_days = collect_distinct_days(batch, "fetched_at")
        if not poll_days:
            return
        ledger.add(filter_distress_entries(with_run_date(batch), HOURLY_LOOKBACK_DAYS))
        first_open_day = open_day(warehouse.sentiment) or date.min
        if days := [day for day in poll_days if day >= first_open_day]:
            score_components = [
                aggregate_feed_scores(ledger.on(days)),
                open_news(warehouse).read(),
            ]
            merge_sentiment(
                warehouse.sentiment,
                compute_daily_scores(companies, days, score_components, score),
                days[0],
            )

    return into_table(entries, warehouse.sentiment, process_batch)


def daily_mentions_writers(
    entries: DataFrame, landing: Landing, warehouse: Warehouse
) -> Writers:
    """Build the writers that aggregate distress mentions and tone by company and publication date.

    Entries are accepted up to three days late.
    """
    finder = MentionFinder(landing.table("companies"))
    scorer = choose_scorer(landing, ())

    def find_mentions(distress_entries: DataFrame, _: dict) -> DerivedBatch:
        mentions = materialize(
            finder.toned_mentions(distress_entries, "event_day", scorer)
        )
        return DerivedBatch(
            mentions,
            {
                "no_company": distress_entries.count()
                - mentions.select("entry_id").distinct().count()
            },
        )

    dated_entries = with_lower_text(entries).withColumn(
        "event_day", F.coalesce("published_at", "fetched_at").cast("date")
    )
    rejection_reason = F.when(~is_recent(MAX_LATENESS_DAYS), "too_late").when(
        ~contains_any(F.col("text"), KEYWORDS), "no_keyword"
    )
    aggregations = [
        F.count("*").alias("mentions"),
        F.count_if(F.col("tone") == -1).alias("negative_mentions"),
        F.avg("tone").alias("mean_tone"),
    ]
    mention_store = published_mentions(warehouse)
    return [
        facts_writer(
            dated_entries, "entry_id", rejection_reason, find_mentions, mention_store
        ),
        aggregates_writer(mention_store, aggregations, daily_mentions(warehouse)),
    ]


def sentiment_hourly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    text_models: TextModels = (),
) -> DataFrame:
    """Stream the landed feed entries into the sentiment table, and return the table."""
    landing = Landing(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    backfill = StreamBackfill(
        landing,
        "feed_entries",
        "fetched_at",
        warehouse.sentiment.folder / "replay",
        deliveries,
    )
    backfill.run(
        lambda entries: sentiment_writer(entries, landing, warehouse, text_models)
    )
    warn_if_stale(warehouse.sentiment)
    return warehouse.sentiment.read()


def stream_daily_mentions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed feed entries into the table of mentions per company and publication date, and return it."""
    landing = Landing(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    table = daily_mentions(warehouse)
    backfill = StreamBackfill(
        landing, "feed_entries", "fetched_at", table.folder / "replay", deliveries
    )
    backfill.run(lambda entries: daily_mentions_writers(entries, landing, warehouse))
    return table.read()
