"""The sentiment table: one row per company and run date, including dates with no news or mentions.

Both the daily load and the hourly stream write to this table. The load tracks its own checkpoint and is authoritative
for the days it has completed. It stores the news scores of its latest, still open day in a separate table, and the
stream blends those with its more recent feed scores.

Stored scores also depend on the tracked companies and on the scorer. Fingerprints of both are committed with the rows,
so the load detects automatically when history must be rescored.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.operators.dedup import upsert_rows
from foreshock.operators.fingerprint import fingerprint
from foreshock.operators.joins import SkewSafeLookup
from foreshock.operators.rolling import rolling_mean
from foreshock.operators.temporal import (
    partition_by_entity,
    collect_distinct_days,
    densify_daily,
)
from foreshock.operators.tone import ModelScorer, Scorer
from foreshock.plans.sentiment.mentions import (
    MentionFinder,
    filter_distress_entries,
    with_run_date,
)
from foreshock.plans.sentiment.tone import (
    TEXT_COUNT_COLUMNS,
    TextModels,
    choose_scorer,
    compute_news_scores,
    text_count_aggregates,
)
from foreshock.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    SENTIMENT_SCHEMA,
    STRING,
    schema_of,
)
from foreshock.sources.arrivals import FeedDelta
from foreshock.sources.landing import Landing
from foreshock.stores.history import (
    find_changed_inputs,
    get_max_date,
    read_lookback_days,
    read_open_months,
    overwrite_open_months,
)
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import (
    run_concurrently,
    create_empty_df,
    materialize,
    create_literal_df,
    union_all,
)

log = logging.getLogger(__name__)

TEXT_SOURCES = ("feed_entries", "news_responses")
ROLLING_MEAN_ROWS = 7
FIRST_RUN_GAP_DAYS = 7
MAX_LOOKBACK_DAYS = 30

NEWS_SCORES_SCHEMA = schema_of(
    ticker=STRING, run_date=DATE, article_count=LONG, news_score=DOUBLE
)
DAILY_TEXT_COUNTS_SCHEMA = schema_of(
    ticker=STRING, run_date=DATE, **dict.fromkeys(TEXT_COUNT_COLUMNS, LONG)
)

# Added to the blended score's denominator, so that a day with no articles or mentions scores 0.
_VOLUME_EPSILON = 1e-9


def compute_lookbacks(
    days: Sequence[date], previous_run: date | None = None
) -> list[tuple[date, int]]:
    """Pair each run date with a lookback in days that covers the gap since the previous run, up to the maximum."""
    if not days:
        return []
    run_dates = [previous_run or days[0] - timedelta(days=FIRST_RUN_GAP_DAYS), *days]
    return [
        (day, min((day - previous_day).days + 1, MAX_LOOKBACK_DAYS))
        for previous_day, day in pairwise(run_dates)
    ]


def aggregate_feed_scores(
    mentions_df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute the mention count, mean tone and any ``extra_aggregates`` per ticker and run date with mentions."""
    return mentions_df.groupBy("ticker", "run_date").agg(
        F.count("*").alias("mention_velocity"),
        F.avg("tone").alias("feed_score"),
        *extra_aggregates
    )


def with_rolling_mean(scores_df: DataFrame) -> DataFrame:
    """Add the trailing mean to the daily scores and select the sentiment table's columns."""
    mean = rolling_mean("sentiment_score", ["ticker"], "run_date", ROLLING_MEAN_ROWS)
    return scores_df.withColumn("sentiment_score_ma7d", mean).select(
        *SENTIMENT_SCHEMA.names
    )


def blended_score() -> Column:
    """Return the volume-weighted average of the news and feed scores."""
    article_count = F.col("article_count")
    mention_count = F.col("mention_velocity")
    return (
        F.col("news_score") * article_count + F.col("feed_score") * mention_count
    ) / (article_count + mention_count + _VOLUME_EPSILON)


def compute_daily_scores(
    tickers_df: DataFrame,
    days: Sequence[date],
    score_dfs: Sequence[DataFrame],
    score: Column,
) -> DataFrame:
    """Compute ``score`` for every ticker on each given day from the feed and news scores in ``score_dfs``."""
    return densify_daily(
        tickers_df.select("ticker"), days, "run_date", union_all(score_dfs)
    ).select(
        "ticker",
        "run_date",
        score.alias("sentiment_score"),
        F.col("mention_velocity").cast("double"),
    )


class _TextSources:
    """Feed entries and news pages restricted by the per-source ``filters``; ``days`` holds their fetch dates."""

    def __init__(self, landing: Landing, filters: Mapping[str, Column]):
        self._landing = landing
        self._wanted = dict.fromkeys(TEXT_SOURCES, F.lit(True)) | dict(filters)
        fetch_time_dfs = (
            landing.table(name).where(predicate).select("fetched_at")
            for name, predicate in self._wanted.items()
        )
        self.days = collect_distinct_days(union_all(fetch_time_dfs), "fetched_at")

    def scores(
        self, companies: DataFrame, scorer: Scorer, previous_run: date | None = None
    ) -> list[DataFrame]:
        """Return the feed scores and news scores for the given companies. Other companies may also be included."""
        landing = self._landing
        finder = MentionFinder(companies)
        entries_df, pages_df = (
            finder.narrowed(landing.spread(name).where(predicate))
            for name, predicate in self._wanted.items()
        )

        def compute_feed_scores() -> DataFrame:
            lookbacks = compute_lookbacks(self.days, previous_run)
            lookbacks_df = create_literal_df(
                landing.spark, lookbacks, schema_of(run_date=DATE, lookback=INT)
            )
            distress_df = filter_distress_entries(
                with_run_date(entries_df).join(F.broadcast(lookbacks_df), "run_date"),
                F.col("lookback"),
            )
            return materialize(
                aggregate_feed_scores(
                    finder.toned_mentions(distress_df, "run_date", scorer),
                    *text_count_aggregates()
                )
            )

        return run_concurrently(
            landing.spark,
            [
                compute_feed_scores,
                lambda: materialize(compute_news_scores(pages_df, scorer)),
            ],
        )


def sentiment_table(landing: Landing, text_models: TextModels = ()) -> DataFrame:
    """Compute sentiment for every day in the landing zone without writing it."""
    sources = _TextSources(landing, {})
    companies = landing.table("companies")
    score_dfs = sources.scores(companies, choose_scorer(landing, text_models))
    return with_rolling_mean(
        compute_daily_scores(companies, sources.days, score_dfs, blended_score())
    )


def merge_sentiment(
    table: Table, scores_df: DataFrame, since: date, metadata: dict | None = None
) -> None:
    """Upsert the scores from ``since`` onward and recompute the affected rolling means."""
    if table.months():
        existing_df = read_lookback_days(
            table, since, ROLLING_MEAN_ROWS - 1
        ).unionByName(read_open_months(table, since))
        scores_df = upsert_rows(
            partition_by_entity(existing_df, ["ticker"]),
            partition_by_entity(scores_df, ["ticker"]),
            ["ticker", "run_date"],
        )
    overwrite_open_months(table, with_rolling_mean(scores_df), since, metadata)


def open_day(table: Table) -> date | None:
    """Return the latest day scored by the daily load. Its data may have been incomplete at the time."""
    day = table.notes().get("open_day")
    return day and date.fromisoformat(day)


def open_news(warehouse: Warehouse) -> Table:
    """Return the table that holds the news scores for the ``open_day``."""
    return warehouse.table("open_news", NEWS_SCORES_SCHEMA)


class SentimentLoad:
    """Keeps a warehouse's sentiment table in sync with the landed texts, the tracked companies and the ``scorer``."""

    def __init__(self, warehouse: Warehouse, landing: Landing, scorer: Scorer):
        self._warehouse = warehouse
        self._landing = landing
        self._scorer = scorer
        self._table = warehouse.sentiment
        self._companies = landing.table("companies").select("ticker", "company_name")
        self._scored_companies = warehouse.table(
            "sentiment_universe", self._companies.schema
        )
        self.inputs = {
            "universe": fingerprint(self._companies),
            "scorer": scorer.version,
        }

    def run(self, whole: bool = False) -> DataFrame:
        """Rescore stale history, then load new days (all days if ``whole``); return the loaded days' text counts."""
        self._table.clear_if_unreadable()
        since = None if whole else open_day(self._table)
        changed_inputs = find_changed_inputs(self._table, self.inputs)
        if since and changed_inputs:
            log.info(
                "The %s changed; scoring the sentiment history again",
                " and the ".join(changed_inputs),
            )
            self._rescore(
                (
                    self._companies
                    if "scorer" in changed_inputs
                    else self._added_or_renamed()
                ),
                since,
            )
        text_counts_df = self._load_days(since)
        if changed_inputs or not since:
            self._scored_companies.replace(self._companies, self.inputs)
        return text_counts_df

    def _added_or_renamed(self) -> DataFrame:
        """Return the companies to rescore. Each is scored independently, so the others' history stays valid."""
        snapshot_table = self._scored_companies
        if not snapshot_table.is_readable() or find_changed_inputs(
            self._table, snapshot_table.notes()
        ):
            return self._companies
        return materialize(self._companies.subtract(snapshot_table.read()))

    def _rescore(self, companies: DataFrame, end_date: date) -> None:
        sources = _TextSources(
            self._landing,
            dict.fromkeys(TEXT_SOURCES, F.col("fetched_at").cast("date") <= end_date),
        )
        self._restate(
            compute_daily_scores(
                companies,
                sources.days,
                self._score(sources, companies),
                blended_score(),
            ),
            self.inputs,
        )

    def _load_days(self, since: date | None) -> DataFrame:
        """Score the days from ``since`` onward, starting earlier if there is late-arriving data."""
        spark, landing, metadata = (
            self._landing.spark,
            self._landing,
            self._table.notes(),
        )
        deltas = run_concurrently(
            spark,
            [
                partial(FeedDelta, landing, name, metadata.get(name))
                for name in TEXT_SOURCES
            ],
        )
        filters = {}
        if since and not any(delta.has_stragglers for delta in deltas):
            start_date = min(since, *(delta.first_new_day or since for delta in deltas))
            in_load_window = F.col("fetched_at").cast("date") >= start_date
            for name, delta in zip(TEXT_SOURCES, deltas, strict=True):
                filters[name] = (
                    in_load_window & delta.is_unsettled
                    if start_date == since
                    else in_load_window
                )
        sources = _TextSources(landing, filters)
        if not sources.days:
            log.warning(
                "Neither news nor feeds have anything to load; the sentiment table stays as it is"
            )
            return create_empty_df(spark, DAILY_TEXT_COUNTS_SCHEMA)
        score_dfs = self._score(sources, self._companies)
        last_day = sources.days[-1]
        write_open_news = partial(
            open_news(self._warehouse).replace,
            score_dfs[1].where(F.col("run_date") == last_day),
        )
        *watermarks, _ = run_concurrently(
            spark,
            [*(partial(delta.mark, last_day) for delta in deltas), write_open_news],
        )
        daily_scores_df = compute_daily_scores(
            self._companies, sources.days, score_dfs, blended_score()
        )
        metadata = {
            "open_day": str(last_day),
            **dict(zip(TEXT_SOURCES, watermarks, strict=True)),
            **self.inputs,
        }
        if since:
            merge_sentiment(self._table, daily_scores_df, sources.days[0], metadata)
        else:
            self._restate(daily_scores_df, metadata)
        return (
            union_all(score_dfs)
            .groupBy("ticker", "run_date")
            .agg(*[F.sum(name).alias(name) for name in TEXT_COUNT_COLUMNS])
        )

    def _score(self, sources: _TextSources, companies: DataFrame) -> list[DataFrame]:
        previous_run = (
            get_max_date(self._table, before=sources.days[0])
            if sources.days and open_day(self._table)
            else None
        )
        score_dfs = sources.scores(companies, self._scorer, previous_run)
        log.info("Scored %d days; scorer: %s", len(sources.days), self._scorer.version)
        if isinstance(self._scorer, ModelScorer):
            scored_count, rejected_count = (
                count or 0
                for count in union_all(score_dfs)
                .agg(*map(F.sum, TEXT_COUNT_COLUMNS))
                .first()
            )
            level = logging.WARNING if rejected_count else logging.INFO
            log.log(
                level,
                "The model rejected %d of %d articles and mentions",
                rejected_count,
                scored_count + rejected_count,
            )
        return score_dfs

    def _restate(self, scores_df: DataFrame, metadata: dict) -> None:
        """Upsert scores for any date by rewriting the table, dropping companies that are no longer tracked."""
        if self._table.months():
            existing_df = SkewSafeLookup(
                self._companies.select("ticker"), ["ticker"]
            ).join(self._table.read(), "left_semi")
            scores_df = upsert_rows(
                partition_by_entity(existing_df, ["ticker"]),
                partition_by_entity(scores_df, ["ticker"]),
                ["ticker", "run_date"],
            )
        self._table.replace(
            with_rolling_mean(scores_df), self._table.notes() | metadata
        )


def sentiment_daily_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    text_models: TextModels = (),
) -> DataFrame:
    """Incrementally load the sentiment table from news pages and feed entries; either source may be missing."""
    warehouse = Warehouse(spark, output_dir)
    landing = Landing(spark, input_dir, optional=TEXT_SOURCES)
    SentimentLoad(warehouse, landing, choose_scorer(landing, text_models)).run()
    return warehouse.sentiment.read()


def sentiment_model_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    text_models: TextModels = (),
) -> DataFrame:
    """Score all news and mentions into the sentiment table with a custom model, without truncating the texts.

    If the model raises on a text, that text is rejected: it has no tone, but still counts toward the volumes that
    weight the news and feed scores. Each row reports its scored and rejected text counts. If no model loads, scoring
    falls back to the lexicon; without a lexicon, all scores are 0.
    """
    warehouse = Warehouse(spark, output_dir)
    landing = Landing(spark, input_dir, optional=TEXT_SOURCES)
    text_counts_df = SentimentLoad(
        warehouse, landing, choose_scorer(landing, text_models, window=None)
    ).run(whole=True)
    return (
        warehouse.sentiment.read()
        .join(text_counts_df, ["ticker", "run_date"], "left")
        .fillna(0, list(TEXT_COUNT_COLUMNS))
    )


def feed_daily_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's distress mention count and mean tone for every day that the feeds were polled."""
    landing = Landing(spark, input_dir)
    entries_df = with_run_date(landing.spread("feed_entries"))
    companies = landing.table("companies")
    days = collect_distinct_days(landing.table("feed_entries"), "fetched_at")
    mentions_df = MentionFinder(companies).toned_mentions(
        filter_distress_entries(entries_df), "run_date", choose_scorer(landing)
    )
    return densify_daily(
        companies.select("ticker"), days, "run_date", aggregate_feed_scores(mentions_df)
    )
