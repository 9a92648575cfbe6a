"""Batch scoring of each ticker's latest features with the serving model."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock import defaults
from foreshock.models.ensembles import RANDOM_FOREST, Ensemble, TrainingSet, with_score
from foreshock.operators.dedup import deduplicate_latest
from foreshock.plans.features.latest import last_known_features
from foreshock.plans.quality.gates import validate_matrix
from foreshock.plans.serving.prediction_log import log_scores
from foreshock.plans.training.lineage import provenance, register_run
from foreshock.schemas import HORIZON_DAYS, MATRIX_SCHEMA, SCORES_SCHEMA
from foreshock.sources.guard import conform_to_schema
from foreshock.sources.landing import Landing
from foreshock.sources.predictions import PREDICTION_KEY, has_ticker
from foreshock.stores.model_store import ServingModel
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import run_concurrently, create_empty_df, materialize

log = logging.getLogger(__name__)

SCORE_DECIMALS = 6
UNLABELLED_SCHEMA = StructType(
    [field for field in MATRIX_SCHEMA if field.name != "label"]
)


def train_initial_model(
    warehouse: Warehouse, landing: Landing, ensemble: Ensemble | None
) -> None:
    """Train and register a warehouse's first model, if it has none and an ensemble and landed matrix are available."""
    if ensemble is None or warehouse.models.newest_version() is not None:
        return
    archive_df = landing.if_usable("feature_archive")
    if archive_df is not None and (training_set := TrainingSet(archive_df)).size:
        jobs = [
            partial(training_set.fit, ensemble),
            partial(provenance, landing.location("feature_archive"), training_set),
        ]
        model, lineage = run_concurrently(landing.spark, jobs)
        register_run(
            warehouse, ensemble, model, training_set.parameters(ensemble) | lineage
        )


def score_latest_features(
    matrix_df: DataFrame, serving_model: ServingModel, run_date: date
) -> DataFrame:
    """Score the last known features of each non-blank ticker. Raises if the features fail validation."""
    features_df = materialize(
        last_known_features(
            conform_to_schema(matrix_df, UNLABELLED_SCHEMA).where(has_ticker())
        )
    )
    validate_matrix(features_df, require_positive=False)
    return with_score(features_df, serving_model.model).select(
        "ticker",
        F.lit(run_date).alias("prediction_date"),
        F.lit(run_date + timedelta(days=HORIZON_DAYS)).alias("target_date"),
        F.bround("score", SCORE_DECIMALS).alias("score"),
        F.lit(serving_model.label).alias("model_version"),
    )


def score_and_log(
    log_table: Table,
    matrix_df: DataFrame,
    serving_model: ServingModel | None,
    run_date: date,
) -> DataFrame | None:
    """Score the matrix and merge the predictions into the log. Warn and return None if no model is loaded."""
    if serving_model is None:
        log.warning(
            "Skipping scoring: there is no saved model. Run the training job first."
        )
        return None
    scores_df = materialize(score_latest_features(matrix_df, serving_model, run_date))
    log_scores(log_table, scores_df)
    return scores_df


def batch_scoring_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.SCORING_DATE,
    matrix_dir: str | None = None,
    first_model: Ensemble | None = RANDOM_FOREST,
) -> DataFrame:
    """Score every ticker in a feature matrix (default: the landed one) and flag predictions that replace a landed one.

    A new warehouse is first bootstrapped with a copy of the landed log and ``first_model`` fitted on the landed matrix.
    """
    landing = Landing(spark, input_dir, optional=["prediction_log"])
    warehouse = Warehouse(spark, output_dir)
    matrix_df = conform_to_schema(
        spark.read.parquet(matrix_dir or landing.location("feature_archive").path),
        UNLABELLED_SCHEMA,
    )
    log_df = landing.table("prediction_log")

    def bootstrap_log() -> None:
        if not warehouse.predictions.exists():
            warehouse.predictions.replace(
                deduplicate_latest(log_df, PREDICTION_KEY, "prediction_id")
            )

    run_concurrently(
        spark,
        [bootstrap_log, lambda: train_initial_model(warehouse, landing, first_model)],
    )
    scores_df = score_and_log(
        warehouse.predictions, matrix_df, warehouse.models.load_serving(), run_date
    )
    scores_df = (
        create_empty_df(spark, SCORES_SCHEMA) if scores_df is None else scores_df
    )
    existing_df = log_df.where(F.col("prediction_date") == run_date).select(
        "ticker", F.lit(True).alias("replaced")
    )
    return scores_df.join(existing_df.distinct(), "ticker", "left").fillna(
        {"replaced": False}
    )
