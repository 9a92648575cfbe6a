"""Detect layoff-related feed entries and match them to the companies they mention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.text import (
    find_matching_phrases,
    contains_any,
    contains_any_word,
    join_text,
    split_at_space,
)
from foreshock.operators.joins import SkewSafeLookup
from foreshock.operators.substrings import SubstringMatcher
from foreshock.operators.tone import Scorer
from foreshock.sources.landing import Landing
from foreshock.workspace import materialize

LOOKBACK_DAYS = 7

# Phrases that flag a headline as distress news. Substring matching also covers their plurals.
KEYWORDS = (
    "layoff",
    "retrenchment",
    "restructuring",
    "downsizing",
    "workforce reduction",
    "job cut",
    "headcount reduction",
    "redundanc",
    "severance",
    "mass termination",
    "reduction in force",
    "rif",
)
KEYWORD_PLURALS = ("layoffs", "job cuts")
KEYWORD_STEMS = ("redundanc",)


def entry_text() -> Column:
    return join_text(F.col("title"), F.col("summary"))


def with_run_date(entries_df: DataFrame) -> DataFrame:
    """Add ``run_date``, the date on which each entry was fetched."""
    return entries_df.withColumn("run_date", F.col("fetched_at").cast("date"))


def is_recent(lookback_days: Column | int) -> Column:
    """Check whether an entry was at most ``lookback_days`` old when fetched. Undated entries count as recent."""
    cutoff = F.col("fetched_at") - F.make_dt_interval(F.lit(lookback_days))
    return F.isnull("published_at") | (F.col("published_at") >= cutoff)


def with_lower_text(entries_df: DataFrame) -> DataFrame:
    # The explode stops the optimizer from inlining the text expression into filters and recomputing it per keyword.
    return entries_df.withColumn("text", F.explode(F.array(F.lower(entry_text()))))


def filter_distress_entries(
    entries_df: DataFrame,
    lookback_days: Column | int = LOOKBACK_DAYS,
    whole_words: bool = False,
) -> DataFrame:
    """Return the recent entries that contain a keyword, with a lowercase ``text`` column added."""
    distress_df = with_lower_text(entries_df.where(is_recent(lookback_days))).where(
        contains_any(F.col("text"), KEYWORDS)
    )
    if whole_words:
        return distress_df.where(
            contains_any_word(F.col("text"), KEYWORDS + KEYWORD_PLURALS, KEYWORD_STEMS)
        )
    return distress_df


def _materialize_hits(distress_df: DataFrame, date_column: str) -> DataFrame:
    """Materialize distinct matches with their original text, so the feed (the largest table) is scanned only once."""
    return materialize(
        distress_df.select(
            "entry_id", "ticker", date_column, entry_text().alias("text")
        ).distinct()
    )


class MentionFinder:
    """Finds the companies mentioned in the entries returned by ``filter_distress_entries``.

    An entry from a company's own feed maps to that company. A newswire entry maps to every company with a word of its
    name in the entry's text.
    """

    def __init__(self, companies: DataFrame, whole_words: bool = False):
        name_tokens = F.array_distinct(
            split_at_space(F.lower(F.coalesce("company_name", "ticker")))
        )
        self._names = SubstringMatcher(
            companies.select("ticker", F.explode(name_tokens).alias("word")),
            whole_words,
        )
        self._tracked = SkewSafeLookup(companies.select("ticker"), ["ticker"])

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Drop rows with an untracked, non-null ``ticker``, but only if a broadcast join avoids shuffling the text."""
        if not self._tracked.is_small:
            return df
        flagged_df = df.join(
            F.broadcast(self._tracked.rows.withColumn("_tracked", F.lit(True))),
            "ticker",
            "left",
        )
        return flagged_df.where(F.isnull("ticker") | F.col("_tracked")).drop("_tracked")

    def mentions(self, distress_df: DataFrame, date_column: str) -> DataFrame:
        """Return one row per entry_id and ticker, with the entry's date and its feed type in ``via``."""
        return self._find(_materialize_hits(distress_df, date_column)).select(
            "entry_id", "ticker", date_column, "via"
        )

    def toned_mentions(
        self, distress_df: DataFrame, date_column: str, scorer: Scorer
    ) -> DataFrame:
        """Return one row per entry_id and ticker, with the entry's date, ``tone`` and ``rejected`` flag."""
        entries_df = _materialize_hits(distress_df, date_column)
        tones_df = scorer(entries_df.select("entry_id", "text"))
        return (
            self._find(entries_df)
            .join(tones_df, "entry_id")
            .select("entry_id", "ticker", date_column, "tone", "rejected")
        )

    def _find(self, entries_df: DataFrame) -> DataFrame:
        is_wire_entry = F.isnull("ticker")
        own_feed_df = self._tracked.join(
            entries_df.where(~is_wire_entry).drop("text"), "left_semi"
        )
        wire_df = self._names.find(
            entries_df.where(is_wire_entry)
            .drop("ticker")
            .withColumn("text", F.lower("text"))
        )
        return own_feed_df.withColumn("via", F.lit("own_feed")).unionByName(
            wire_df.withColumn("via", F.lit("wire"))
        )


def _find_landed_mentions(landing: Landing, whole_words: bool) -> DataFrame:
    distress_df = filter_distress_entries(
        with_run_date(landing.spread("feed_entries")), whole_words=whole_words
    )
    return MentionFinder(landing.table("companies"), whole_words).mentions(
        distress_df, "run_date"
    )


def distress_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the recent feed entries that contain a layoff keyword, along with the matched keywords."""
    distress_df = filter_distress_entries(
        with_run_date(Landing(spark, input_dir).spread("feed_entries"))
    )
    keywords = find_matching_phrases(F.col("text"), KEYWORDS)
    return distress_df.select(
        "entry_id", "feed_name", "ticker", "run_date", keywords.alias("keywords")
    ).distinct()


def feed_mentions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the companies that each distress entry mentions, matching keywords and names as substrings."""
    return _find_landed_mentions(Landing(spark, input_dir), whole_words=False)


def feed_mentions_whole_word(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return mentions using whole-word matching, so 'rif' does not match 'tariff' and 'Inc' does not match 'since'."""
    return _find_landed_mentions(Landing(spark, input_dir), whole_words=True)
