"""Model registry with incrementing version numbers and aliases that select the serving model."""

import logging
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)

from foreshock.models.tree_files import load_model
from foreshock.stores.files import Journal, Location

log = logging.getLogger(__name__)

CHAMPION = "champion"
CHALLENGER = "challenger"

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (GBTClassificationModel, RandomForestClassificationModel)
}


class ServingModel(NamedTuple):
    model: Model
    label: str


@dataclass(frozen=True)
class ModelStore:
    """A model registry with one directory per model and an index of versions and aliases."""

    folder: Location

    @property
    def _index(self) -> Journal:
        return Journal(self.folder / "index")

    def _state(self) -> dict:
        return {"versions": {}, "aliases": {}} | self._index.read()

    def clear_if_unreadable(self) -> None:
        """Reset the index if it is corrupt. Use only for models that their job can retrain."""
        try:
            self._index.read()
        except ValueError as error:
            log.warning(
                "The index of %s is unreadable; starting it afresh: %s",
                self.folder.path,
                error,
            )
            self._index.write({})

    def newest_version(self) -> int | None:
        return max(map(int, self._state()["versions"]), default=None)

    def location(self, version: int) -> Location:
        return self.folder / self._state()["versions"][str(version)]["folder"]

    def listing(self) -> list[tuple[int, str, str | None]]:
        """Return (version, model name, training run key) tuples, sorted by version."""
        versions = self._state()["versions"].items()
        return sorted(
            (int(version), entry["name"], entry.get("run_key"))
            for version, entry in versions
        )

    def register(self, name: str, model: Model, run_key: str | None = None) -> int:
        """Save a model under the next version number. The index is updated only after the save completes."""
        target = self.folder / f"{name}-{uuid.uuid4().hex}"
        model.save(target.path)
        state = self._state()
        version = (self.newest_version() or 0) + 1
        entry = {
            "name": name,
            "class": type(model).__name__,
            "folder": target.name,
            "run_key": run_key,
        }
        state["versions"][str(version)] = entry
        self._index.write(state)
        log.info("Registered %s as version %d", name, version)
        return version

    def alias(self, name: str) -> int | None:
        return self._state()["aliases"].get(name)

    def set_alias(self, name: str, version: int) -> None:
        state = self._state()
        state["aliases"][name] = version
        self._index.write(state)

    def load(self, version: int) -> ServingModel | None:
        """Load a model with the label used to tag its predictions. Log a warning and return None on failure."""
        entry = self._state()["versions"].get(str(version))
        if entry is None:
            log.warning("Model version %d is not in %s", version, self.folder.path)
            return None
        try:
            model = load_model(_MODEL_CLASSES[entry["class"]], self.location(version))
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "Model version %d does not load: %s",
                version,
                str(error).splitlines()[0],
            )
            return None
        return ServingModel(model, f"{entry['name']}/v{version}")

    def load_serving(self) -> ServingModel | None:
        """Load the champion model, falling back to the challenger and then to the latest version."""
        for version in dict.fromkeys(
            [self.alias(CHAMPION), self.alias(CHALLENGER), self.newest_version()]
        ):
            if version is not None and (serving_model := self.load(version)):
                return serving_model
        return None
