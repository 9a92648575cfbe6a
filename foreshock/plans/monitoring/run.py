"""Daily monitoring job: check for drift, evaluate live predictions, then decide whether to promote the latest model."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.plans.monitoring.drift import (
    build_baseline_samples,
    build_snapshot_samples,
    check_drift,
)
from foreshock.plans.monitoring.evaluation import (
    DEPLOY_PRECISION,
    LIVE_MEASURES,
    evaluate,
)
from foreshock.plans.monitoring.outcomes import MatchMode
from foreshock.plans.quality.gates import add_missing_columns
from foreshock.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    MATRIX_SCHEMA,
    STRING,
    schema_of,
)
from foreshock.sources.guard import try_read_parquet
from foreshock.sources.landing import Landing
from foreshock.stores.feature_store import BASELINE, CURRENT
from foreshock.stores.model_store import CHAMPION, ModelStore
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import create_literal_df

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = schema_of(
    features_tested=INT,
    drifted_features=STRING,
    cases=LONG,
    positives=LONG,
    **dict.fromkeys(LIVE_MEASURES, DOUBLE),
    candidate_version=INT,
    promoted=BOOLEAN,
    champion_version=INT,
)


def promote_candidate(
    model_store: ModelStore,
    candidate: int | None,
    precision: float | None,
    least_precision: float,
) -> bool:
    """Promote the candidate to champion if live precision meets the threshold. Unknown precision is treated as zero.

    A candidate that fails to load from this store never replaces a champion that loads successfully.
    """
    if candidate is None:
        log.warning("Skipping the promotion gate: no model version is registered")
        return False
    if (precision or 0.0) < least_precision:
        log.warning(
            "Not promoting version %d: precision %s is under %.2f",
            candidate,
            precision,
            least_precision,
        )
        return False
    champion = model_store.alias(CHAMPION)
    if (
        model_store.load(candidate) is None
        and champion is not None
        and model_store.load(champion)
    ):
        log.warning(
            "Not promoting version %d: it does not load, and champion %d does",
            candidate,
            champion,
        )
        return False
    model_store.set_alias(CHAMPION, candidate)
    return True


def run_monitoring(
    warehouse: Warehouse,
    samples: DataFrame | None,
    logged: DataFrame | None,
    events: DataFrame | None,
    candidate: int | None,
    least_precision: float,
    match_mode: MatchMode,
) -> DataFrame:
    """Run the drift, evaluation and promotion stages and return a one-row summary.

    A stage is skipped if its input is None. Drift never blocks promotion.
    """
    drift_results = []
    metrics = None
    if samples is None:
        log.warning(
            "Skipping the drift tests: the baseline or the current matrix is missing"
        )
    else:
        drift_results = check_drift(samples, warehouse.run_log).collect()
    if logged is None or events is None:
        log.warning(
            "Skipping the evaluation: the predictions or the confirmed layoffs are missing"
        )
    else:
        metrics = evaluate(logged, events, warehouse.run_log, match_mode).first()
    promoted = promote_candidate(
        warehouse.models, candidate, metrics and metrics.precision, least_precision
    )
    drifted_features = ",".join(
        sorted(result.feature for result in drift_results if result.drifted)
    )
    summary = (
        len(drift_results),
        drifted_features,
        *(metrics or [None] * 5),
        candidate,
        promoted,
        warehouse.models.alias(CHAMPION),
    )
    return create_literal_df(warehouse.spark, [summary], SUMMARY_SCHEMA)


def monitoring_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    baseline_end: date = defaults.BASELINE_END,
    least_precision: float = DEPLOY_PRECISION,
    match_mode: MatchMode = "exact",
) -> DataFrame:
    """Monitor the landed matrix and prediction log, using the latest version in the run metrics as the candidate."""
    landing = Landing(spark, input_dir)
    matrix = landing.as_found("feature_archive")
    run_metrics = landing.if_usable("run_metrics")
    summary = run_monitoring(
        Warehouse(spark, output_dir),
        samples=(
            None
            if matrix is None
            else build_snapshot_samples(
                add_missing_columns(matrix, MATRIX_SCHEMA), baseline_end
            )
        ),
        logged=landing.if_usable("prediction_log"),
        events=landing.if_usable("confirmed_layoffs"),
        candidate=(
            None
            if run_metrics is None
            else run_metrics.agg(F.max("registered_version")).first()[0]
        ),
        least_precision=least_precision,
        match_mode=match_mode,
    )
    return summary.drop("cases", "positives", "champion_version")


def warehouse_monitoring_run(
    spark: SparkSession,
    output_dir: str,
    threshold_pct: int = round(100 * DEPLOY_PRECISION),
    match_mode: MatchMode = "exact",
) -> DataFrame:
    """Monitor the daily run's output, comparing its feature matrix to the baseline and its predictions to its labels.

    The latest stored model is promoted if live precision is at least ``threshold_pct`` percent.
    """
    warehouse = Warehouse(spark, output_dir)
    snapshots = (warehouse.features.pointer(name) for name in (BASELINE, CURRENT))
    baseline, current = (
        snapshot and try_read_parquet(spark, [snapshot.path]) for snapshot in snapshots
    )
    summary = run_monitoring(
        warehouse,
        samples=(
            None
            if baseline is None or current is None
            else build_baseline_samples(baseline, current)
        ),
        logged=warehouse.predictions.if_readable(),
        events=warehouse.labels.if_readable(),
        candidate=warehouse.models.newest_version(),
        least_precision=threshold_pct / 100,
        match_mode=match_mode,
    )
    return summary.select(F.lit(threshold_pct).alias("threshold_pct"), "*")
