"""Validate and deduplicate the prediction log, which predates its unique key and validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.functions.numeric import is_probability
from foreshock.functions.text import has_text
from foreshock.operators.dedup import deduplicate_latest

PREDICTION_KEY = ("ticker", "prediction_date")
ALERT_THRESHOLD = 0.85


def has_ticker() -> Column:
    return F.col("ticker").isNotNull() & has_text(F.col("ticker"))


def is_alert() -> Column:
    return F.col("score") >= ALERT_THRESHOLD


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the rows with a non-blank ticker and a score that is a valid probability."""
    return predictions_df.where(has_ticker() & is_probability(F.col("score")))


def deduplicate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the latest valid prediction for each ticker and date."""
    return deduplicate_latest(
        filter_valid_predictions(predictions_df), PREDICTION_KEY, "prediction_id"
    )


def latest_prediction_date(predictions_df: DataFrame) -> Column:
    """Return the date of the latest valid prediction as a scalar subquery."""
    return (
        filter_valid_predictions(predictions_df).agg(F.max("prediction_date")).scalar()
    )
