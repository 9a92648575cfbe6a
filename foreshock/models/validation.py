"""Cross-validation and out-of-fold scoring."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.models.ensembles import SEED, Ensemble, TrainingSet, with_score
from foreshock.operators.fingerprint import fingerprint
from foreshock.operators.folds import deal_stratified
from foreshock.schemas import HORIZON_DAYS
from foreshock.sources.prices import TICKER_DAY_KEY
from foreshock.stores.files import Location
from foreshock.stores.fits import FinishedFits
from foreshock.workspace import run_concurrently, materialize, union_all

FOLDS = 5

# While one fit plans its next pass on the driver, a second keeps the executors busy.
_MIN_CONCURRENT_FITS = 2
_BLOCK_SIZE = "spark.broadcast.blockSize"
_DEFAULT_BLOCK = "4m"
_SMALL_BLOCK = "256k"


def assign_stratified_folds(
    matrix_df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column, stratified so that every fold has the same positive rate."""
    return deal_stratified(matrix_df, TICKER_DAY_KEY, "label", num_folds, seed)


def filter_labels_known_before(matrix_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep the rows whose forward-looking label window ends before ``cutoff_date``."""
    return matrix_df.where(
        F.col("trade_date") < cutoff_date - timedelta(days=HORIZON_DAYS)
    )


def score_fold(
    dealt: DataFrame,
    prepared: TrainingSet,
    fold: int,
    ensemble: Ensemble,
    one_class_score: float | None,
) -> DataFrame:
    """Score one fold with a model fitted on the others. The scores are materialized so the model can be released.

    If the training folds contain a single class, the score is ``one_class_score``, defaulting to that class's label.
    """
    training_set = prepared.without_fold(fold)
    holdout_df = dealt.where(F.col("fold") == fold)
    if training_set.has_both_classes:
        scored_df = with_score(
            holdout_df, training_set.fit(ensemble), training_set.features
        )
    else:
        constant_score = (
            float(training_set.positives > 0)
            if one_class_score is None
            else one_class_score
        )
        scored_df = holdout_df.withColumn("score", F.lit(constant_score))
    return materialize(scored_df.select(*TICKER_DAY_KEY, "label", "fold", "score"))


def build_fold_jobs(
    dealt: DataFrame,
    prepared: TrainingSet,
    ensemble: Ensemble,
    num_folds: int = FOLDS,
    one_class_score: float | None = None,
) -> list[Callable[[], DataFrame]]:
    """Build one job per fold, to run concurrently. Together the jobs produce an out-of-fold score for every row.

    ``prepared`` is the training set built from all of ``dealt``.
    """
    return [
        partial(score_fold, dealt, prepared, fold, ensemble, one_class_score)
        for fold in range(num_folds)
    ]


def allocate_fit_parallelism(
    ensembles: Sequence[Ensemble], num_rows: int, num_fits: int, num_cores: int
) -> list[int]:
    """Return how many of each ensemble's fits to run at a time when the ensembles are validated concurrently.

    Sequential fits spend most of their time between passes and determine the total runtime, so they all start at
    once. The other fits have long tasks and large buffers, and use only the remaining cores.
    """
    free_cores = num_cores - sum(
        num_fits * ensemble.tasks(num_rows)
        for ensemble in ensembles
        if ensemble.sequential
    )
    cores_per_ensemble = free_cores // max(
        sum(not ensemble.sequential for ensemble in ensembles), 1
    )
    return [
        (
            num_fits
            if ensemble.sequential
            else min(
                max(
                    cores_per_ensemble // ensemble.tasks(num_rows), _MIN_CONCURRENT_FITS
                ),
                num_fits,
            )
        )
        for ensemble in ensembles
    ]


def cross_validate(
    dealt: DataFrame,
    prepared: TrainingSet,
    ensemble: Ensemble,
    num_folds: int,
    parallelism: int,
    checkpoint_dir: Location | None,
) -> tuple[Model | None, DataFrame]:
    """Return the model fitted on all rows (None unless both classes are present) and every row's out-of-fold score.

    Fits run in a scheduler pool named after the ensemble. If ``checkpoint_dir`` is given, each fit is saved as it
    completes, and fits that an earlier call completed for the same rows, folds and settings are reused.
    """
    refit, fold_jobs = partial(prepared.fit, ensemble), build_fold_jobs(
        dealt, prepared, ensemble, num_folds
    )
    if checkpoint_dir:
        checkpoints = FinishedFits.under(
            checkpoint_dir, _cross_validation_config(dealt, prepared, ensemble)
        )
        refit = partial(checkpoints.model, refit)
        fold_jobs = [
            partial(checkpoints.scores, fold, job) for fold, job in enumerate(fold_jobs)
        ]
    jobs = [refit if prepared.has_both_classes else lambda: None, *fold_jobs]
    with (
        _small_broadcast_blocks(dealt.sparkSession)
        if ensemble.sequential
        else nullcontext()
    ):
        model, *scored_dfs = run_concurrently(
            dealt.sparkSession, jobs, parallelism, pool=ensemble.name
        )
    return model, union_all(scored_dfs)


def _cross_validation_config(
    dealt: DataFrame, prepared: TrainingSet, ensemble: Ensemble
) -> dict[str, object]:
    """Return everything that determines the fits, including the task count because sampling is seeded per task."""
    return {
        "rows": [fingerprint(dealt), prepared.size, prepared.positives],
        "features": list(prepared.features),
        "estimator": [ensemble.estimator.__name__, dealt.sparkSession.version],
        "parameters": prepared.parameters(ensemble),
        "balanced": ensemble.balanced,
        "tasks": prepared.tasks(ensemble),
    }


@contextmanager
def _small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, unless the user has set a non-default one.

    Spark allocates a full block to broadcast each stage's few kilobytes of code, which adds up over 20,000 stages.
    """
    conf = spark.sparkContext._conf
    original_size = conf.get(_BLOCK_SIZE, _DEFAULT_BLOCK)
    conf.set(
        _BLOCK_SIZE, _SMALL_BLOCK if original_size == _DEFAULT_BLOCK else original_size
    )
    try:
        yield
    finally:
        conf.set(_BLOCK_SIZE, original_size)
