"""Handing grown trees to Spark ML, which ranks features and saves them. They go through its model files."""

import json
from collections.abc import Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from foreshock.stores.files import Location
from foreshock.workspace import new_scratch_path

Tree = Sequence[np.ndarray]

_INT, _DOUBLE = pa.int32(), pa.float64()
_SPLIT_TYPE = pa.struct(
    {
        "featureIndex": _INT,
        "leftCategoriesOrThreshold": pa.list_(_DOUBLE),
        "numCategories": _INT,
    }
)
_NODE_STATS_FIELDS = {
    "prediction": _DOUBLE,
    "impurity": _DOUBLE,
    "impurityStats": pa.list_(_DOUBLE),
    "rawCount": pa.int64(),
}
_NODE_TYPE = pa.struct(
    {
        "id": _INT,
        **_NODE_STATS_FIELDS,
        "gain": _DOUBLE,
        "leftChild": _INT,
        "rightChild": _INT,
        "split": _SPLIT_TYPE,
    }
)
_NO_SPLIT = (-1.0, -1, -1, (-1, [], -1))

_model_locations: WeakKeyDictionary[Model, Location] = WeakKeyDictionary()


def load_model(kind: type[Model], folder: Location) -> Model:
    """Load a saved ensemble and remember its folder, which must stay as it is while the model is in use."""
    model = kind.load(folder.path)
    _model_locations[model] = folder
    return model


def read_saved_nodes(model: Model) -> DataFrame | None:
    """The ``treeID`` and ``nodeData`` of every node, if the model came from ``load_model``."""
    folder = _model_locations.get(model)
    return None if folder is None else folder.spark.read.parquet((folder / "data").path)


def build_spark_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Tree],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> Model:
    """The model of ``estimator``'s kind and parameters that consists of ``trees``."""
    is_forest = isinstance(estimator, RandomForestClassifier)
    kind = RandomForestClassificationModel if is_forest else GBTClassificationModel
    member = (
        "classification.DecisionTreeClassificationModel"
        if is_forest
        else "regression.DecisionTreeRegressionModel"
    )
    folder = Location(spark, new_scratch_path(spark, "trees"))

    def metadata(name: str, parameters: dict[str, object]) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        sizes = {
            "numFeatures": len(thresholds),
            "numClasses": 2,
            "numTrees": len(trees),
        }
        chosen = {"impurity": estimator.getImpurity(), **parameters}
        return json.dumps(
            origin | sizes | {"timestamp": 0, "paramMap": chosen, "defaultParamMap": {}}
        )

    def write(name: str, lines: list[tuple], **types: pa.DataType) -> None:
        content = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_struct_array(pa.array(lines, pa.struct(types))), content
        )
        (folder / name / "part-0.parquet").write_bytes(content.getvalue().to_pybytes())

    given = {
        own.name: estimator.getOrDefault(own)
        for own in estimator.params
        if estimator.isSet(own)
    }
    (folder / "metadata" / "part-0").write_text(
        metadata(f"classification.{kind.__name__}", given)
    )
    members = [
        (number, metadata(member, {}), weight) for number, weight in enumerate(weights)
    ]
    write("treesMetadata", members, treeID=_INT, metadata=pa.string(), weights=_DOUBLE)
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _flatten_nodes(tree, thresholds, is_forest)
    ]
    write("data", nodes, treeID=_INT, nodeData=_NODE_TYPE)
    return load_model(kind, folder)


def _flatten_nodes(
    tree: Tree, thresholds: Sequence[np.ndarray], is_forest: bool
) -> list[tuple]:
    """A tree's nodes, each before its children. As in Spark ML, two leaves that predict the same become one."""
    levels = [level.tolist() for level in tree]
    nodes = []

    def outcome(weight: float, total: float) -> tuple:
        """Nothing reads the squares of residuals or the unweighted number of rows, so they are not kept."""
        mean = total / weight if weight else 0.0
        if is_forest:
            return (
                float(mean > 0.5),
                2 * mean * (1 - mean),
                [weight - total, total],
                round(weight),
            )
        return mean, np.nan, [weight, total, np.nan], round(weight)

    def visit(depth: int, place: int, totals: np.ndarray) -> int:
        own, known = len(nodes), outcome(*totals.tolist())
        nodes.append((own, *known, *_NO_SPLIT))
        if depth == len(levels):
            return own
        feature, cut, gain, *sides = levels[depth][place]
        if gain > 0:
            left = visit(depth + 1, place, sides[0])
            right = visit(depth + 1, place + 2**depth, sides[1])
            if len(nodes) == own + 3 and nodes[left][1] == nodes[right][1]:
                del nodes[left:]
            else:
                rule = (feature, [float(thresholds[feature][cut])], -1)
                nodes[own] = (
                    own,
                    *known,
                    2 * gain if is_forest else gain,
                    left,
                    right,
                    rule,
                )
        return own

    visit(0, 0, tree[0]["left"][0] + tree[0]["right"][0])
    return nodes
