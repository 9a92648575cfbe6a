"""The feature registry: the description, source, cadence and point-in-time safety of each model input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.columns import explode_rows
from foreshock.functions.numeric import finite, safe_divide
from foreshock.sources.landing import Landing
from foreshock.stores.feature_store import FeatureStore


class FeatureMetadata(NamedTuple):
    """A registry entry. ``point_in_time_safe`` is false for values dated by their period but published after it."""

    source: str
    cadence: str
    point_in_time_safe: bool
    description: str


FEATURE_METADATA = {
    "close_price": FeatureMetadata("market", "daily", True, "Closing price"),
    "vol_7d": FeatureMetadata(
        "market", "daily", True, "Annualised volatility over 7 trading days"
    ),
    "vol_14d": FeatureMetadata(
        "market", "daily", True, "Annualised volatility over 14 trading days"
    ),
    "vol_21d": FeatureMetadata(
        "market", "daily", True, "Annualised volatility over 21 trading days"
    ),
    "debt_to_equity": FeatureMetadata(
        "fundamentals", "quarterly", False, "Long-term debt over shareholder equity"
    ),
    "current_ratio": FeatureMetadata(
        "fundamentals", "quarterly", False, "Current assets over current liabilities"
    ),
    "profit_margin": FeatureMetadata(
        "fundamentals", "quarterly", False, "Net income over revenue"
    ),
    "sentiment_score": FeatureMetadata(
        "sentiment", "daily", True, "Mean tone of the day's news and distress headlines"
    ),
    "sentiment_score_ma7d": FeatureMetadata(
        "sentiment", "daily", True, "Mean sentiment score of the last 7 run days"
    ),
    "mention_velocity": FeatureMetadata(
        "sentiment", "daily", True, "Distress headlines that day"
    ),
    "unemployment_rate_total": FeatureMetadata(
        "macro", "monthly", False, "Unemployment rate in percent"
    ),
    "layoff_rate_total": FeatureMetadata(
        "macro", "monthly", False, "Layoff rate of all industries in percent"
    ),
    "layoff_rate_tech": FeatureMetadata(
        "macro", "monthly", False, "Layoff rate of the tech sector in percent"
    ),
}


def read_registry(store: FeatureStore) -> dict[str, dict]:
    """Return the stored metadata keyed by feature name, or an empty dict if there is no registry."""
    return store.feature_notes.read().get("features", {})


def register_features(store: FeatureStore) -> None:
    """Add metadata for features missing from the registry, preserving existing entries and any edits to them."""
    existing = read_registry(store)
    if not FEATURE_METADATA.keys() <= existing.keys():
        store.feature_notes.write(
            {
                "features": {
                    name: meta._asdict() for name, meta in FEATURE_METADATA.items()
                }
                | existing
            }
        )


def feature_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each feature's metadata, summary statistics and the percentage of training rows imputed with 0."""
    matrix = Landing(spark, input_dir).table("feature_archive")

    def summarise_feature(name: str):
        value = finite(F.col(name))
        return F.struct(
            F.count(value).alias("known_values"),
            (100 * safe_divide(F.count("*") - F.count(value), F.count("*"))).alias(
                "missing_pct"
            ),
            F.min(value).alias("min_value"),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
        ).alias(name)

    rows = [
        {"feature": name, **meta._asdict(), "summary": F.col(name)}
        for name, meta in FEATURE_METADATA.items()
    ]
    profile = matrix.agg(
        *[summarise_feature(name) for name in FEATURE_METADATA]
    ).select(explode_rows(*rows))
    return profile.select("feature", *FeatureMetadata._fields, "summary.*")
