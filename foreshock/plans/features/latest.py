"""The latest feature values per ticker, used as input for scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.columns import explode_rows
from foreshock.functions.numeric import finite
from foreshock.schemas import FEATURES
from foreshock.sources.landing import Landing


def _last_finite_value(feature: str) -> Column:
    return F.max_by(
        feature, F.when(finite(F.col(feature)).isNotNull(), F.col("trade_date"))
    )


def _last_row_value(feature: str) -> Column:
    return F.max_by(finite(F.col(feature)), "trade_date")


def last_known_features(matrix: DataFrame) -> DataFrame:
    """Return each ticker's last trading day and last finite feature values, which may come from different days."""
    agg_exprs = [_last_finite_value(feature).alias(feature) for feature in FEATURES]
    return matrix.groupBy("ticker").agg(
        F.max("trade_date").alias("trade_date"), *agg_exprs
    )


def latest_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return two rows per ticker: its last finite values ('last_value') and its latest row's values ('last_row')."""
    strategies = {"last_value": _last_finite_value, "last_row": _last_row_value}
    agg_exprs = [
        agg_fn(feature).alias(f"{name}_{feature}")
        for name, agg_fn in strategies.items()
        for feature in FEATURES
    ]
    matrix = Landing(spark, input_dir).table("feature_archive")
    latest = matrix.groupBy("ticker").agg(
        F.max("trade_date").alias("trade_date"), *agg_exprs
    )
    rows = [
        {"pick": name} | {feature: F.col(f"{name}_{feature}") for feature in FEATURES}
        for name in strategies
    ]
    return latest.select("ticker", "trade_date", explode_rows(*rows)).select(
        "pick", "ticker", "trade_date", *FEATURES
    )
