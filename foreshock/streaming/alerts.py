"""Maintain each company's current score and open distress alert from a possibly out-of-order prediction stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foreshock.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, schema_of
from foreshock.sources.landing import Landing
from foreshock.sources.predictions import (
    deduplicate_predictions,
    is_alert,
    filter_valid_predictions,
)
from foreshock.stores.table import UNDATED_PARTITION, Table, month_partition_column
from foreshock.stores.warehouse import Warehouse
from foreshock.streaming.inbox import DEFAULT_DELIVERIES, StreamBackfill, into_table
from foreshock.workspace import materialize

_ALERT_STATE_SCHEMA = schema_of(
    ticker=STRING,
    prediction_date=DATE,
    score=DOUBLE,
    alert=BOOLEAN,
    alert_since=DATE,
    last_calm=DATE,
)
_HISTORY_SCHEMA = schema_of(
    prediction_id=LONG, ticker=STRING, prediction_date=DATE, score=DOUBLE
)
_SCORE_COLUMNS = ("ticker", "prediction_date", "score")


def open_alerts(warehouse: Warehouse) -> Table:
    """Return the table of each ticker's latest score, alert start date and last date below the alert threshold."""
    return warehouse.table("open_alerts", _ALERT_STATE_SCHEMA)


def compute_alert_states(scores: DataFrame) -> DataFrame:
    """Compute each ticker's latest score and the start of its current alert streak, given one score per ticker and day."""
    prediction_date = F.col("prediction_date")
    with_last_calm = scores.withColumn(
        "last_calm",
        F.max(F.when(~is_alert(), prediction_date)).over(Window.partitionBy("ticker")),
    )
    states = with_last_calm.groupBy("ticker").agg(
        F.max(prediction_date).alias("prediction_date"),
        F.max_by("score", prediction_date).alias("score"),
        F.min(
            F.when(
                F.coalesce(prediction_date > F.col("last_calm"), F.lit(True)),
                prediction_date,
            )
        ).alias("alert_since"),
        F.max("last_calm").alias("last_calm"),
    )
    return states.withColumn("alert", is_alert())


def update_alert_states(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the alert state of the tickers affected by a micro-batch.

    Newer dates update a ticker's state incrementally, and a backfill before ``last_calm`` (its last non-alert date)
    cannot change it. Only tickers with a backfill on or after that date, which includes a retried batch, are recomputed
    from the score history. The history is read back to ``last_calm``, and further only if the backfill turns that date
    into an alert.
    """
    table = open_alerts(warehouse)
    history = warehouse.table("score_history", _HISTORY_SCHEMA, "prediction_date")
    stored_states = table.read()
    state_dates = stored_states.select(
        "ticker", F.col("prediction_date").alias("newest"), "last_calm"
    )
    incoming = materialize(
        deduplicate_predictions(batch).join(state_dates, "ticker", "left")
    )
    if not history.append(incoming):
        return
    prediction_date = F.col("prediction_date")
    last_calm = F.col("last_calm")
    backfills = incoming.where(
        prediction_date.between(F.coalesce(last_calm, prediction_date), F.col("newest"))
    )
    newer_predictions = incoming.where(
        F.col("newest").isNull() | (prediction_date > F.col("newest"))
    )
    scores = _states_to_scores(stored_states).unionByName(
        newer_predictions.select(*_SCORE_COLUMNS)
    )
    start_partition = F.when(
        (prediction_date == last_calm) & is_alert(), UNDATED_PARTITION
    ).otherwise(month_partition_column(last_calm))
    (first_month,) = backfills.agg(F.min(start_partition)).first()
    if first_month is not None:
        backfilled_tickers = backfills.select("ticker")
        recent_history = history.read(
            month for month in history.months() if month >= first_month
        )
        reloaded_scores = deduplicate_predictions(
            recent_history.join(backfilled_tickers, "ticker", "left_semi")
        ).select(*_SCORE_COLUMNS)
        scores = scores.join(backfilled_tickers, "ticker", "left_anti").unionByName(
            reloaded_scores
        )
    table.replace(compute_alert_states(scores))


def _states_to_scores(states: DataFrame) -> DataFrame:
    """Build minimal scores that reproduce ``states``: the last non-alert date and an open alert's first and last dates."""
    boundary_dates = F.explode(
        F.array_distinct(
            F.array_compact(F.array("last_calm", "alert_since", "prediction_date"))
        )
    )
    score = F.when(
        F.col("alert") & (F.col("day") == F.col("last_calm")), 0.0
    ).otherwise(F.col("score"))
    return states.withColumn("day", boundary_dates).select(
        "ticker", F.col("day").alias("prediction_date"), score.alias("score")
    )


def alerts_writer(predictions: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build the stream writer that maintains the table of current scores and open alerts."""
    valid_predictions = filter_valid_predictions(predictions).select(
        *_HISTORY_SCHEMA.names
    )
    return into_table(
        valid_predictions,
        open_alerts(warehouse),
        lambda batch, _: update_alert_states(warehouse, batch),
    )


def stream_risk_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed prediction log into the table of current scores and open alerts, and return it."""
    warehouse = Warehouse(spark, output_dir)
    table = open_alerts(warehouse)
    backfill = StreamBackfill(
        Landing(spark, input_dir),
        "prediction_log",
        "prediction_id",
        table.folder / "replay",
        deliveries,
    )
    backfill.run(lambda predictions: alerts_writer(predictions, warehouse))
    return table.read().drop("last_calm")
