"""Model selection job that chooses model complexity by cross-validating on held-out companies."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.models.ensembles import RANDOM_FOREST, Ensemble
from foreshock.models.selection import race_candidates, get_two_class_folds
from foreshock.models.validation import FOLDS
from foreshock.operators.folds import deal_groups
from foreshock.plans.training.run import SUMMARY_MEASURES, over_folds
from foreshock.schemas import DOUBLE, LONG, MATRIX_SCHEMA, STRING, schema_of
from foreshock.sources.guard import conform_to_schema
from foreshock.sources.landing import Landing
from foreshock.stores.feature_store import read_matrix
from foreshock.stores.files import Location
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import create_empty_df, materialize, create_literal_df

FOREST_DEPTH_CANDIDATES = tuple(
    replace(RANDOM_FOREST.with_parameters(maxDepth=depth), name=f"forest_depth_{depth}")
    for depth in (4, 6, 8)
)
LEADERBOARD_SCHEMA = schema_of(
    model_name=STRING,
    verdict=STRING,
    roc_auc_gap=DOUBLE,
    gap_error=DOUBLE,
    folds_run=LONG,
    **SUMMARY_MEASURES,
)


def model_selection_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    matrix_dir: str | None = None,
    folds: int = FOLDS,
    candidates: Sequence[Ensemble] = FOREST_DEPTH_CANDIDATES,
) -> DataFrame:
    """Cross-validate candidates on folds grouped by ticker and select the simplest that is comparable to the best.

    Shuffled folds would reward the deepest model for memorising companies. The result has one row per candidate with
    its verdict, its ROC AUC gap to the best model and its mean metrics over the folds it ran. It is saved as
    ``model_selection/standings``, and the per-fold metrics as ``model_selection/folds``. Single-class folds are used
    for training but not evaluation; if every fold is single-class, the result is empty. No model is registered: pass
    the selected candidate to ``model_training_run``.
    """
    source = (
        Location(spark, matrix_dir)
        if matrix_dir
        else Landing(spark, input_dir).location("feature_archive")
    )
    folds_df = materialize(
        deal_groups(
            conform_to_schema(read_matrix(source), MATRIX_SCHEMA), "ticker", folds
        )
    )
    if not (eval_folds := get_two_class_folds(folds_df)):
        return create_empty_df(spark, LEADERBOARD_SCHEMA)
    fold_metrics_df, gaps, verdicts = race_candidates(folds_df, candidates, eval_folds)
    warehouse = Warehouse(spark, output_dir)
    summary_df = (
        warehouse.save("model_selection/folds", fold_metrics_df)
        .groupBy("model_name")
        .agg(F.count("*"), *over_folds())
    )
    rows = [
        (name, verdicts[name], *gaps[name], *summary)
        for name, *summary in summary_df.collect()
    ]
    return warehouse.save(
        "model_selection/standings", create_literal_df(spark, rows, LEADERBOARD_SCHEMA)
    )
