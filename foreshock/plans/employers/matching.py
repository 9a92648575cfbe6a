"""Fuzzy matching of free-text employer names from state registers to the tracked companies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.names import normal_name, sort_words
from foreshock.operators.joins import SkewSafeLookup
from foreshock.operators.similarity import similar_to_targets
from foreshock.sources.landing import Landing
from foreshock.workspace import materialize

MATCH_CUTOFF = 80


def normalise_for_matching(col_name: str) -> Column:
    """Build the match key for a name column by normalising it and sorting its words."""
    return sort_words(normal_name(F.col(col_name)))


def normalise_tracked_names(companies: DataFrame) -> DataFrame:
    """Return one row per non-empty company match key (``text``), with the lowest ``company_id`` and its ``ticker``."""
    grouped = companies.groupBy(normalise_for_matching("company_name").alias("text"))
    deduplicated_df = grouped.agg(
        F.min("company_id").alias("company_id"),
        F.min_by("ticker", "company_id").alias("ticker"),
    )
    return materialize(deduplicated_df).where(F.col("text") != "")


def resolve_employers(
    rows: DataFrame,
    companies: DataFrame,
    cutoff: int = MATCH_CUTOFF,
    exhaustive: bool = True,
) -> DataFrame:
    """Add the ``ticker`` and ``similarity`` of the best match for each row's ``company``.

    Both are null if no match meets the cutoff; ties go to the lowest company_id. Each distinct match key is looked up
    once, and exact matches skip the fuzzy search.
    """
    keyed_df = materialize(rows.withColumn("text", normalise_for_matching("company")))
    universe_df = normalise_tracked_names(companies)

    exact_matches_df = universe_df.select(
        "text", "ticker", F.lit(100.0).alias("similarity")
    )
    unmatched_df = (
        keyed_df.select("text")
        .where(F.col("text") != "")
        .distinct()
        .join(universe_df, "text", "left_anti")
    )
    candidates_df = similar_to_targets(unmatched_df, universe_df, cutoff, exhaustive)
    fuzzy_matches_df = candidates_df.groupBy("text").agg(
        F.min_by("ticker", F.struct(-F.col("similarity"), "company_id")).alias(
            "ticker"
        ),
        F.max("similarity").alias("similarity"),
    )
    matches_df = materialize(exact_matches_df.unionByName(fuzzy_matches_df))
    return (
        SkewSafeLookup(matches_df, ["text"])
        .join(keyed_df, "left")
        .select(*rows.columns, "ticker", "similarity")
    )


def count_employer_names(landing: Landing) -> DataFrame:
    """Count the ``notices`` for each distinct raw ``company`` name."""
    notices_df = landing.table("layoff_notices").dropna(subset=["company"])
    return notices_df.groupBy("company").agg(F.count("*").alias("notices"))


def employer_names_normalise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw employer name with its normalised form and notice count."""
    names_df = count_employer_names(Landing(spark, input_dir))
    return names_df.select(
        "company", normal_name(F.col("company")).alias("normal_name"), "notices"
    )


def employer_names_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each raw employer name to the most similar tracked company. No match that meets the cutoff is missed."""
    landing = Landing(spark, input_dir)
    return resolve_employers(
        count_employer_names(landing).select("company"), landing.table("companies")
    )


def employer_names_match_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match employer names with far fewer comparisons, for very large universes. A few weak matches may be missed."""
    landing = Landing(spark, input_dir)
    return resolve_employers(
        count_employer_names(landing).select("company"),
        landing.table("companies"),
        exhaustive=False,
    )
