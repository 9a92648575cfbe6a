"""The warehouse prediction log, with one row per ticker and prediction date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foreshock.operators.dedup import upsert
from foreshock.operators.ordering import build_batch_predicates, add_row_numbers
from foreshock.plans.quality.gates import offending_predictions, validate_predictions
from foreshock.schemas import PREDICTIONS_SCHEMA, STRING
from foreshock.sources.landing import Landing
from foreshock.sources.predictions import PREDICTION_KEY, filter_valid_predictions
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import run_concurrently

REJECTED_SCHEMA = StructType([*PREDICTIONS_SCHEMA, StructField("reason", STRING)])


def rejected_predictions(warehouse: Warehouse) -> Table:
    """Return the quarantine table of invalid predictions and their rejection reasons."""
    return warehouse.table("rejected_predictions", REJECTED_SCHEMA)


def _upsert_scores(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return upsert(
        stored,
        updates,
        PREDICTION_KEY,
        "prediction_id",
        refresh=["target_date", "score", "model_version"],
    )


def _max_prediction_id(rows: DataFrame) -> int:
    return rows.agg(F.max("prediction_id")).first()[0] or 0


def _last_id(table: Table) -> int:
    """Return the highest ID used so far, from table metadata. Only a copied log with no merges since is scanned."""
    recorded_id = table.notes().get("last_id")
    return (
        _max_prediction_id(table.read())
        if recorded_id is None and table.months()
        else recorded_id or 0
    )


def _merge_predictions(table: Table, rows: DataFrame) -> None:
    table.merge(
        rows,
        _upsert_scores,
        {"last_id": max(_last_id(table), _max_prediction_id(rows))},
    )


def upsert_predictions(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert a batch into the log. A retry overwrites the score; invalid rows are quarantined with a reason."""
    rejected_table = rejected_predictions(warehouse)
    reason = F.concat_ws(
        ",", *[F.when(F.col(flag), flag) for flag in ("blank_ticker", "bad_score")]
    )
    invalid_df = offending_predictions(batch_df).withColumn("reason", reason)
    quarantine_invalid = partial(
        rejected_table.append,
        invalid_df.join(rejected_table.read(), "prediction_id", "left_anti"),
    )
    merge_valid = partial(
        _merge_predictions, warehouse.predictions, filter_valid_predictions(batch_df)
    )
    run_concurrently(warehouse.spark, [quarantine_invalid, merge_valid])


def log_scores(table: Table, scores_df: DataFrame) -> None:
    """Validate scores, assign sequential IDs and merge them into the log. Raises if any row is invalid."""
    validate_predictions(scores_df)
    predictions_df = add_row_numbers(scores_df, *PREDICTION_KEY).withColumns(
        {
            "prediction_id": F.col("position") + _last_id(table),
            "created_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
        }
    )
    _merge_predictions(table, predictions_df.select(*PREDICTIONS_SCHEMA.names))


def predictions_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the landed prediction log into the warehouse in sequential batches."""
    warehouse = Warehouse(spark, output_dir)
    log_df = Landing(spark, input_dir).table("prediction_log")
    for batch_predicate in build_batch_predicates(log_df, "prediction_id", batches):
        upsert_predictions(warehouse, log_df.where(batch_predicate))
    return warehouse.predictions.read()
