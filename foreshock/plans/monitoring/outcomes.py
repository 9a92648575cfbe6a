"""Label predictions with their actual outcomes once the prediction horizon has elapsed."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.operators.dedup import repeat_rows
from foreshock.operators.temporal import asof_join
from foreshock.plans.features.alignment import next_event_source
from foreshock.schemas import HORIZON_DAYS
from foreshock.sources.landing import Landing
from foreshock.sources.predictions import (
    deduplicate_predictions,
    latest_prediction_date,
)

_TARGET_KEY = ["ticker", "target_date"]
_PREDICTION_COLUMNS = ("ticker", "prediction_date", "target_date", "score")


def get_due_predictions(
    predictions: DataFrame, age_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the deduplicated predictions made at least ``age_days`` before the latest prediction date."""
    is_due = F.col("prediction_date") <= F.date_sub(
        latest_prediction_date(predictions), age_days
    )
    return deduplicate_predictions(predictions.where(is_due))


def _events_by_target_date(events: DataFrame) -> DataFrame:
    return events.select("ticker", F.col("event_date").alias("target_date")).dropna()


def exact_outcomes(due: DataFrame, events: DataFrame) -> DataFrame:
    """Label each prediction by whether an event fell on its target date. ``weight`` is the event count, or 1 if none."""
    event_counts = (
        _events_by_target_date(events)
        .groupBy(*_TARGET_KEY)
        .agg(F.count("*").alias("weight"))
    )
    joined = due.join(event_counts, _TARGET_KEY, "left")
    return joined.withColumn("label", F.col("weight").isNotNull().cast("int")).fillna(
        {"weight": 1}
    )


def window_outcomes(due: DataFrame, events: DataFrame) -> DataFrame:
    """Label each prediction by whether an event fell within its horizon, and add the first event's date and lead time."""
    with_next_event = asof_join(
        due, ["ticker"], "prediction_date", next_event_source(events)
    )
    first_event_date = F.when(
        F.col("event_date") <= F.col("target_date"), F.col("event_date")
    )
    return with_next_event.select(
        *due.columns,
        first_event_date.alias("first_event_date"),
        F.datediff(first_event_date, "prediction_date").alias("lead_days"),
        first_event_date.isNotNull().cast("int").alias("label"),
    )


MatchMode = Literal["exact", "window"]
MATCH_MODES = {"exact": exact_outcomes, "window": window_outcomes}


def load_landed_outcomes(
    landing: Landing, match_mode: MatchMode = "window"
) -> DataFrame:
    """Read due predictions from the landing zone and label them against the confirmed layoffs."""
    due = get_due_predictions(landing.table("prediction_log"))
    return MATCH_MODES[match_mode](due, landing.table("confirmed_layoffs"))


def prediction_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each due prediction once per confirmed layoff on its target date, or once with label 0 if none."""
    outcomes = load_landed_outcomes(Landing(spark, input_dir), "exact")
    return repeat_rows(
        outcomes.select(*_PREDICTION_COLUMNS, "label", "weight"), "weight"
    )


def prediction_outcomes_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each due prediction with the first confirmed layoff within its horizon and the lead time in days."""
    return load_landed_outcomes(Landing(spark, input_dir)).select(
        *_PREDICTION_COLUMNS, "first_event_date", "lead_days", "label"
    )
