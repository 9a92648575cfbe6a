"""Model selection by racing candidates on the same cross-validation folds.

Metrics vary far more between folds than between candidates, so each candidate is evaluated by its per-fold gap to the
best one. Candidates that are clearly worse after the first round are not fitted again.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from statistics import fmean, stdev
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.models.ensembles import Ensemble, TrainingSet
from foreshock.models.validation import allocate_fit_parallelism, score_fold
from foreshock.operators.metrics import binary_metrics
from foreshock.workspace import run_concurrently, materialize, union_all

FIRST_ROUND_FOLDS = 3
# AUC gap thresholds, in standard errors, for dropping a candidate and for treating it as comparable to the best.
DROPPED_BEYOND, GOOD_WITHIN = 3, 1


class AucGap(NamedTuple):
    """The mean amount by which a candidate's ROC AUC trails the best candidate's, and its standard error."""

    mean: float
    error: float

    def is_within(self, num_std_errors: float) -> bool:
        return self.mean <= num_std_errors * self.error


class RaceResult(NamedTuple):
    """Metrics per ``model_name`` and ``fold``, plus each candidate's verdict and AUC gap as of its last round."""

    by_fold: DataFrame
    gaps: dict[str, AucGap]
    verdicts: dict[str, str]


def compute_auc_gaps(aucs_by_model: Mapping[str, Sequence[float]]) -> dict[str, AucGap]:
    """Return each model's AUC gap to the best model. All AUCs must cover the same folds in the same order.

    Ties for best go to the first model. With a single fold, the standard error is zero.
    """
    best_aucs = max(aucs_by_model.values(), key=fmean)
    fold_gaps = {
        name: [best - auc for best, auc in zip(best_aucs, aucs, strict=True)]
        for name, aucs in aucs_by_model.items()
    }
    return {
        name: AucGap(
            fmean(gaps), stdev(gaps) / math.sqrt(len(gaps)) if gaps[1:] else 0.0
        )
        for name, gaps in fold_gaps.items()
    }


def assign_verdicts(gaps: Mapping[str, AucGap]) -> dict[str, str]:
    """Mark the first candidate comparable to the best as 'chosen', and the others as 'as_good' or 'worse'."""
    comparable = [name for name, gap in gaps.items() if gap.is_within(GOOD_WITHIN)]
    return (
        dict.fromkeys(gaps, "worse")
        | dict.fromkeys(comparable, "as_good")
        | {comparable[0]: "chosen"}
    )


def get_two_class_folds(folds_df: DataFrame) -> list[int]:
    """Return the folds that contain both classes and therefore have a defined ROC AUC."""
    classes_df = folds_df.groupBy("fold").agg(
        F.count_distinct(F.col("label").eqNullSafe(1)).alias("classes")
    )
    return sorted(row.fold for row in classes_df.where(F.col("classes") == 2).collect())


def race_candidates(
    folds_df: DataFrame, candidates: Sequence[Ensemble], folds: Sequence[int]
) -> RaceResult:
    """Validate ``candidates``, ordered simplest first, on one or more ``folds`` of a matrix with assigned folds.

    The training set is prepared once for all fits. A round's fits run concurrently, with one scheduler pool per
    candidate, and are evaluated together. On a large matrix, forests that differ only in depth are truncated from the
    deepest one still running. Eliminated candidates get the verdict 'dropped'.
    """
    if not candidates or len({candidate.name for candidate in candidates}) < len(
        candidates
    ):
        raise ValueError("A race needs candidates, each with a name of its own.")
    training_set, round_metrics, gaps, running = (
        TrainingSet(folds_df),
        [],
        {},
        candidates,
    )
    for round_folds in filter(
        None, (folds[:FIRST_ROUND_FOLDS], folds[FIRST_ROUND_FOLDS:])
    ):
        running = [
            candidate
            for candidate in running
            if not gaps or gaps[candidate.name].is_within(DROPPED_BEYOND)
        ]
        round_metrics.append(
            _run_round(
                folds_df, training_set.sharing_trees(running), running, round_folds
            )
        )
        auc_rows = sorted(
            union_all(round_metrics).select("fold", "model_name", "roc_auc").collect()
        )
        aucs_by_model = {
            candidate.name: [auc for _, name, auc in auc_rows if name == candidate.name]
            for candidate in running
        }
        gaps |= compute_auc_gaps(aucs_by_model)
    verdicts = dict.fromkeys(gaps, "dropped") | assign_verdicts(
        {candidate.name: gaps[candidate.name] for candidate in running}
    )
    return RaceResult(union_all(round_metrics), gaps, verdicts)


def _run_round(
    folds_df: DataFrame,
    training_set: TrainingSet,
    running: Sequence[Ensemble],
    folds: Sequence[int],
) -> DataFrame:
    spark = folds_df.sparkSession

    def score_candidate(candidate: Ensemble, parallelism: int) -> DataFrame:
        jobs = [
            partial(score_fold, folds_df, training_set, fold, candidate, None)
            for fold in folds
        ]
        scored_df = union_all(
            run_concurrently(spark, jobs, parallelism, pool=candidate.name)
        )
        return scored_df.withColumn("model_name", F.lit(candidate.name))

    allocations = allocate_fit_parallelism(
        running, training_set.size, len(folds), spark.sparkContext.defaultParallelism
    )
    scored_dfs = run_concurrently(
        spark,
        [
            partial(score_candidate, *args)
            for args in zip(running, allocations, strict=True)
        ],
    )
    return materialize(binary_metrics(union_all(scored_dfs), ["model_name", "fold"]))
