"""Health checks that the saved model loads and produces valid scores with enough spread to distinguish companies."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.columns import explode_rows
from foreshock.models.ensembles import BOOSTED_TREES, Ensemble, TrainingSet, with_score
from foreshock.plans.health.verdicts import (
    CHECK_SCHEMA,
    FAIL,
    SKIP,
    WARN,
    evaluate_rules,
)
from foreshock.plans.monitoring.spread import score_spread
from foreshock.plans.quality.gates import add_missing_columns
from foreshock.plans.training.lineage import provenance, register_run
from foreshock.schemas import DOUBLE, LONG, MATRIX_SCHEMA, STRING, schema_of
from foreshock.sources.landing import Landing
from foreshock.stores.model_store import ModelStore
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import create_empty_df, create_literal_df

log = logging.getLogger(__name__)

_SCORE_STATS_FIELDS = dict.fromkeys(
    ("min_score", "mean_score", "max_score", "std_score"), DOUBLE
)
SMOKE_TEST_SCHEMA = schema_of(
    rows_scored=LONG, out_of_range=LONG, **_SCORE_STATS_FIELDS, spread_status=STRING
)


def run_scoring_smoke_test(model_store: ModelStore, matrix: DataFrame) -> DataFrame:
    """Load the serving model from storage, score the full matrix and return one row of score statistics.

    If no model can be loaded, the row has status 'FAIL' and a null ``out_of_range``.
    """
    serving = model_store.load_serving()
    if serving is None:
        log.warning("No saved model loads from %s", model_store.folder.path)
        return create_literal_df(
            matrix.sparkSession,
            [(0, None, None, None, None, None, FAIL.status)],
            SMOKE_TEST_SCHEMA,
        )
    score_stats = score_spread(
        with_score(add_missing_columns(matrix, MATRIX_SCHEMA), serving.model)
    )
    return score_stats.withColumnRenamed("predictions", "rows_scored").select(
        *SMOKE_TEST_SCHEMA.names
    )


def run_model_checks(model_store: ModelStore, matrix: DataFrame | None) -> DataFrame:
    """Run the scoring smoke test and report it as three checks, all of which are skipped if ``matrix`` is None."""
    no_rows_scored = F.col("rows_scored") == 0
    spread_status = F.col("spread_status")
    rules = {
        "scoring": [(F.isnull("out_of_range"), FAIL)],
        "score_range": [(no_rows_scored, SKIP), (F.col("out_of_range") > 0, FAIL)],
        "score_spread": [
            (no_rows_scored, SKIP),
            *[
                (spread_status == verdict.status, verdict)
                for verdict in (SKIP, FAIL, WARN)
            ],
        ],
    }
    if matrix is None:
        return create_literal_df(
            model_store.folder.spark,
            [(name, None, *SKIP) for name in rules],
            CHECK_SCHEMA,
        )
    amounts = {
        "scoring": F.when(F.col("out_of_range").isNotNull(), F.col("rows_scored"))
    }
    rows = [
        {
            "check_name": name,
            "amount": amounts.get(name),
            **evaluate_rules(*rules[name]),
        }
        for name in rules
    ]
    return run_scoring_smoke_test(model_store, matrix).select(explode_rows(*rows))


def health_model_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_model: Ensemble | None = BOOSTED_TREES,
) -> DataFrame:
    """Score the training matrix with the saved model and check the range and spread of the scores.

    If the warehouse has no registered model, ``first_model`` is trained and registered first. In that case the
    result is empty unless the training set contains both classes.
    """
    landing = Landing(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    if first_model and warehouse.models.newest_version() is None:
        training_set = TrainingSet(landing.table("feature_archive"))
        if not training_set.has_both_classes:
            return create_empty_df(spark, SMOKE_TEST_SCHEMA)
        parameters = training_set.parameters(first_model) | provenance(
            landing.location("feature_archive"), training_set
        )
        register_run(warehouse, first_model, training_set.fit(first_model), parameters)
    return run_scoring_smoke_test(warehouse.models, landing.spread("feature_archive"))
