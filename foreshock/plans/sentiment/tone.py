"""Tone scoring for individual feed entries and news articles."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.numeric import safe_divide
from foreshock.functions.text import strip
from foreshock.models.text import model_name, validate_loader
from foreshock.operators.tone import (
    MODEL_WINDOW,
    LexiconScorer,
    ModelLoader,
    ModelScorer,
    NullScorer,
    Scorer,
)
from foreshock.plans.sentiment.mentions import entry_text
from foreshock.sources.landing import Landing
from foreshock.sources.news import flatten_articles

log = logging.getLogger(__name__)

TextModels = Sequence[ModelLoader | str]

TEXT_COUNT_COLUMNS = ("scored_texts", "rejected_texts")


def choose_scorer(
    landing: Landing, text_models: TextModels = (), window: int | None = MODEL_WINDOW
) -> Scorer:
    """Return a scorer for the first model that loads, falling back to the landed lexicon and then to ``NullScorer``.

    The scorer is chosen up front so that all tasks use the same one.
    """
    for model in text_models:
        if loader := validate_loader(landing.spark, model):
            return ModelScorer(loader, model_name(model), window)
    lexicon_df = landing.if_usable("tone_lexicon")
    if lexicon_df is None:
        log.warning(
            "There is neither a sentiment model nor a word list; texts are counted, and all scores are 0"
        )
        return NullScorer()
    return LexiconScorer(lexicon_df)


def text_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``TEXT_COUNT_COLUMNS`` from a scorer's output."""
    return [
        F.count("tone").alias("scored_texts"),
        F.count_if("rejected").alias("rejected_texts"),
    ]


def _read_entry_texts(landing: Landing) -> DataFrame:
    return landing.spread("feed_entries").select("entry_id", entry_text().alias("text"))


def compute_news_scores(responses_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the article count, ``TEXT_COUNT_COLUMNS`` and mean tone per ticker and search date.

    Retried pages are deduplicated by keeping the latest usable response. Pages are scored before deduplication, so
    that response bodies are never shuffled.
    """
    page_key = ["ticker", "run_date", "page_no"]
    articles_df = flatten_articles(responses_df.dropna(subset=["ticker"]))
    usable_id = F.when(F.col("usable"), F.col("response_id")).alias("usable_id")
    tones_df = scorer(articles_df.select(*page_key, usable_id, "article_no", "text"))
    response_totals_df = tones_df.groupBy(*page_key, "usable_id").agg(
        F.count("article_no").alias("article_count"),
        *text_count_aggregates(),
        F.sum("tone").alias("tone_sum"),
    )
    count_columns = ["article_count", *TEXT_COUNT_COLUMNS]
    latest_pages_df = response_totals_df.groupBy(*page_key).agg(
        *[
            F.max_by(name, "usable_id").alias(name)
            for name in (*count_columns, "tone_sum")
        ]
    )
    return latest_pages_df.groupBy("ticker", "run_date").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns],
        safe_divide(F.sum("tone_sum"), F.sum("scored_texts")).alias("news_score"),
    )


def entry_tone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every feed entry with the lexicon."""
    landing = Landing(spark, input_dir)
    return LexiconScorer(landing.table("tone_lexicon"))(
        _read_entry_texts(landing)
    ).drop("rejected")


def text_model_tone(
    spark: SparkSession, input_dir: str, text_models: TextModels = ()
) -> DataFrame:
    """Score every feed entry with the first pretrained model that loads, falling back to the lexicon.

    The ``scorer`` column records which was used. Entries that the model fails on have a null tone.
    """
    landing = Landing(spark, input_dir)
    scorer = choose_scorer(landing, text_models)
    return scorer(_read_entry_texts(landing)).select(
        "entry_id", "tone", F.lit(scorer.name).alias("scorer")
    )


def news_articles_flatten(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the landed search pages into one row per article, with the text to be scored."""
    articles_df = flatten_articles(
        Landing(spark, input_dir).spread("news_responses")
    ).dropna(subset=["article_no"])
    article_text = strip(F.col("text")).alias("article_text")
    return articles_df.select(
        "response_id", "article_no", "ticker", "run_date", article_text, "published_at"
    )


def news_daily_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the news article count and mean tone for each company and day."""
    landing = Landing(spark, input_dir)
    return compute_news_scores(
        landing.spread("news_responses"), choose_scorer(landing)
    ).drop(*TEXT_COUNT_COLUMNS)
