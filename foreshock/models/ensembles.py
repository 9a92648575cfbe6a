"""Random forest and boosted tree definitions, with training and scoring on a feature matrix."""

import math
import threading
from collections.abc import Callable, Hashable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.functions.numeric import finite
from foreshock.models.binned import FittedTrees, can_fit_binned, fit_binned
from foreshock.models.scoring import flatten_trees
from foreshock.models.tree_files import read_saved_nodes
from foreshock.schemas import FEATURES
from foreshock.sources.prices import TICKER_DAY_KEY
from foreshock.workspace import Result, materialize

SEED = 42
# Minimum row count for binned training. Spark ML's passes have less startup overhead, but cost far more per row.
BINNED_FROM_ROWS = 150_000

# Each tree level scans all partitions, so they must be small enough to cache.
_MOST_ROWS_PER_TASK = 200_000
_SMALL_DATASET_TASKS = 8
_BINNED_ROWS_PER_ROW = 10

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Ensemble:
    """A model specification. ``parameters`` define the model; ``tuning`` only affects training speed.

    A ``sequential`` ensemble trains its trees one at a time, so a fit consists of thousands of small passes.
    """

    name: str
    estimator: type[Estimator]
    parameters: Mapping[str, object]
    balanced: bool = False
    tuning: Mapping[str, object] = field(default_factory=dict)
    sequential: bool = False
    rows_worth_a_task: int = 10_000

    def tasks(self, rows: int) -> int:
        """Return the number of tasks per pass for the given row count."""
        return max(
            min(math.ceil(rows / self.rows_worth_a_task), _SMALL_DATASET_TASKS),
            rows // _MOST_ROWS_PER_TASK,
            1,
        )

    def with_parameters(self, **changes: object) -> "Ensemble":
        return replace(self, parameters={**self.parameters, **changes})


BOOSTED_TREES = Ensemble(
    "boosted_trees",
    GBTClassifier,
    {
        "maxIter": 300,
        "maxDepth": 6,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
        "lossType": "logistic",
        "seed": SEED,
    },
    sequential=True,
    rows_worth_a_task=50_000,
)
RANDOM_FOREST = Ensemble(
    "random_forest",
    RandomForestClassifier,
    {"numTrees": 200, "maxDepth": 8, "seed": SEED},
    balanced=True,
    tuning={"cacheNodeIds": True},
)
ENSEMBLES = (BOOSTED_TREES, RANDOM_FOREST)


def _feature_columns(features: Sequence[str]) -> list[Column]:
    return [F.coalesce(finite(F.col(name)), F.lit(0.0)) for name in features]


class _ThreadSafeCache:
    """A cache shared between threads. The first caller for a key computes its value while the others block."""

    def __init__(self):
        self._locks, self._results = {}, {}

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


class TrainingSet:
    """A feature matrix prepared for training. Missing features are imputed with 0, and label 1 is the positive class.

    Spark seeds its sampling per partition, so an ensemble's rows are partitioned and sorted using only their keys and
    the row count. A seed then gives the same model regardless of the input file layout or the number of cores. A matrix
    with a ``fold`` column is partitioned once for all the fits of a cross-validation.
    """

    def __init__(self, matrix: DataFrame, features: Sequence[str] = FEATURES):
        self.features = features
        is_positive = F.col("label").eqNullSafe(1)
        fold = (
            F.col("fold") if "fold" in matrix.columns else F.lit(None).cast("int")
        ).alias("fold")
        inputs = _feature_columns(features)
        self._folds = (
            matrix.groupBy(fold)
            .agg(
                F.count("*").alias("size"),
                F.count_if(is_positive).alias("positives"),
                F.array(*map(F.min, inputs)).alias("lows"),
                F.array(*map(F.max, inputs)).alias("highs"),
            )
            .collect()
        )
        label = is_positive.cast("double").alias(
            "label", metadata=_BINARY_LABEL_METADATA
        )
        self._examples = matrix.select(
            *TICKER_DAY_KEY, F.array(*inputs).alias("inputs"), label, fold
        )
        self._all_rows = self.size
        self._is_used = F.lit(True)
        self._layouts = _ThreadSafeCache()
        self._shared_trees = _ThreadSafeCache()
        self._sharing: list[Ensemble] = []

    def sharing_trees(self, ensembles: Sequence[Ensemble]) -> "TrainingSet":
        """Return a copy in which binned forests in ``ensembles`` that differ only in depth share a single fit."""
        shared = copy(self)
        shared._sharing = [
            spec
            for spec in ensembles
            if spec.estimator is RandomForestClassifier and self._can_bin(spec)
        ]
        shared._shared_trees = _ThreadSafeCache()
        return shared

    def without_fold(self, fold: int) -> "TrainingSet":
        subset = copy(self)
        subset._folds = [stats for stats in self._folds if stats.fold != fold]
        subset._is_used = self._is_used & (F.col("fold") != fold)
        return subset

    @property
    def size(self) -> int:
        return sum(fold.size for fold in self._folds)

    @property
    def positives(self) -> int:
        return sum(fold.positives for fold in self._folds)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.size

    @property
    def _features_per_split(self) -> int:
        """The usual square root of the feature count, scaled up to compensate for constant features.

        Spark samples constant features too, and stops a branch when none of its sampled features can be split. An
        entirely missing data source would otherwise make the trees too shallow.
        """
        bounds = zip(
            *(values for fold in self._folds for values in (fold.lows, fold.highs)),
            strict=True,
        )
        return math.ceil(
            len(self.features)
            / math.sqrt(sum(min(values) < max(values) for values in bounds) or 1)
        )

    def parameters(self, ensemble: Ensemble) -> dict[str, object]:
        """Return the full set of hyperparameters for fitting ``ensemble`` to this training set."""
        return {
            "featureSubsetStrategy": str(self._features_per_split),
            **ensemble.parameters,
        }

    def tasks(self, ensemble: Ensemble) -> int:
        return ensemble.tasks(self._all_rows)

    def _lay_out(self, tasks: int) -> DataFrame:
        sorted_df = self._examples.repartition(
            tasks, *TICKER_DAY_KEY
        ).sortWithinPartitions(*TICKER_DAY_KEY)
        return materialize(sorted_df.select("inputs", "label", "fold"))

    def _can_bin(self, ensemble: Ensemble) -> bool:
        is_weighted_boosting = ensemble.balanced and ensemble.estimator is GBTClassifier
        return (
            can_fit_binned(ensemble.estimator, self.parameters(ensemble))
            and not is_weighted_boosting
        )

    def _estimator(self, ensemble: Ensemble) -> Estimator:
        return ensemble.estimator(**self.parameters(ensemble))

    def _all_but_depth(self, ensemble: Ensemble) -> Hashable:
        params = frozenset((self.parameters(ensemble) | {"maxDepth": None}).items())
        return ensemble.estimator, params, ensemble.balanced, self.tasks(ensemble)

    def fit(self, ensemble: Ensemble) -> Model:
        """Fit to all rows, falling back to Spark ML for small datasets or parameters ``fit_binned`` doesn't support."""
        tasks = self.tasks(ensemble)
        rows = (
            self._layouts.get(tasks, partial(self._lay_out, tasks))
            .where(self._is_used)
            .drop("fold")
        )
        fit = (
            self._fit_binned
            if self._can_bin(ensemble) and self.size >= BINNED_FROM_ROWS
            else self._fit_vectors
        )
        return fit(ensemble, rows)

    def _fit_binned(self, ensemble: Ensemble, rows: DataFrame) -> Model:
        if ensemble in self._sharing:
            group_key = self._all_but_depth(ensemble)
            folds = tuple(stats.fold for stats in self._folds)
            depth_variants = [
                spec for spec in self._sharing if self._all_but_depth(spec) == group_key
            ]
            deepest = max(
                depth_variants, key=lambda spec: self._estimator(spec).getMaxDepth()
            )
            fitted = self._shared_trees.get(
                (group_key, folds), partial(self._grow, deepest, rows)
            )
        else:
            fitted = self._grow(ensemble, rows)
        return fitted.model(rows.sparkSession, self._estimator(ensemble))

    def _grow(self, ensemble: Ensemble, rows: DataFrame) -> FittedTrees:
        class_sizes = (self.size - self.positives, self.positives)
        weights = [
            self.size / 2 / max(size, 1) if ensemble.balanced else 1.0
            for size in class_sizes
        ]
        target_rows_per_task = _BINNED_ROWS_PER_ROW * ensemble.rows_worth_a_task
        return fit_binned(
            self._estimator(ensemble), rows, self.size, weights, target_rows_per_task
        )

    def _fit_vectors(self, ensemble: Ensemble, rows: DataFrame) -> Model:
        class_size = F.when(F.col("label") == 1, self.positives).otherwise(
            self.size - self.positives
        )
        weight = F.try_divide(F.lit(self.size / 2), class_size)
        weighted_df = rows.select(
            array_to_vector("inputs").alias("features"), "label", weight.alias("weight")
        )
        weight_params = {"weightCol": "weight"} if ensemble.balanced else {}
        model = ensemble.estimator(
            **self.parameters(ensemble), **ensemble.tuning, **weight_params
        ).fit(weighted_df)
        # Copying drops the training summary, which references the session and cannot always be serialized to executors.
        return model.copy()


def with_score(
    rows: DataFrame, model: Model, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1.

    Models with saved trees, including all binned fits, are scored in batches.
    """
    inputs = F.array(*_feature_columns(features))
    nodes = read_saved_nodes(model)
    if (
        nodes is not None
        and model.numClasses == 2
        and (trees := flatten_trees(model, nodes))
    ):
        return rows.select(*rows.columns, trees.score(inputs).alias("score"))
    predictions = model.transform(rows.withColumn("features", array_to_vector(inputs)))
    return predictions.select(
        *rows.columns, vector_to_array("probability")[1].alias("score")
    )


def ranked_importances(
    model: Model, features: Sequence[str] = FEATURES
) -> list[tuple[str, float, int]]:
    """Return (feature, share of total split gain, rank) tuples, sorted by descending importance and then by name."""
    importances = zip(
        features, model.featureImportances.toArray().tolist(), strict=True
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    return [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
