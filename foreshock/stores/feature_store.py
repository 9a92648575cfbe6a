"""Versioned snapshots of the feature matrix, so that a model can be traced to its input data."""

import json
import logging
import re
import uuid
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.operators.fingerprint import fingerprint
from foreshock.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, schema_of
from foreshock.stores.files import Journal, Location
from foreshock.stores.table import Table
from foreshock.workspace import create_empty_df

log = logging.getLogger(__name__)

CURRENT = "current"
BASELINE = "baseline"

_VERSION_ID_PATTERN = re.compile(r"([0-9]{8})_([0-9a-f]{8})")
_COMMIT_MARKER_SCHEMA = schema_of(
    snapshot_date=DATE, version_id=STRING, fingerprint=STRING, row_count=LONG
)
CATALOG_SCHEMA = schema_of(
    snapshot_date=DATE,
    version_id=STRING,
    fingerprint=STRING,
    row_count=LONG,
    size_mb=DOUBLE,
    is_current=BOOLEAN,
)


class Version(NamedTuple):
    """The date and content fingerprint that make up a snapshot's version ID."""

    day: date
    fingerprint: str

    @property
    def id(self) -> str:
        return f"{self.day.isoformat().replace('-', '')}_{self.fingerprint}"

    @classmethod
    def parse(cls, name: str) -> "Version | None":
        match = _VERSION_ID_PATTERN.fullmatch(name)
        try:
            return cls(date.fromisoformat(match[1]), match[2]) if match else None
        except ValueError:
            return None


class PublishResult(NamedTuple):
    version_id: str
    written: bool


def read_matrix(location: Location) -> DataFrame:
    """Read a feature matrix with its stored schema from a warehouse table, snapshot or other Parquet directory."""
    return (
        Table.stored_at(location).read()
        if (location / "manifest").exists()
        else location.spark.read.parquet(location.path)
    )


def version_id(location: Location) -> str:
    """Return the directory name for a snapshot, or ``live_<fingerprint>`` for any other feature matrix."""
    if Version.parse(location.name):
        return location.name
    return live_version_id(read_matrix(location))


def live_version_id(matrix_df: DataFrame) -> str:
    return f"live_{fingerprint(matrix_df)}"


@dataclass(frozen=True)
class FeatureStore:
    """Immutable feature snapshots, stored as plain Parquet in ``versions/<yyyymmdd>_<fingerprint>``.

    A version is committed once its commit marker, which is written last, exists in ``receipts``. The current matrix
    and the drift baseline are pointers to versions, so neither requires a copy of the data.
    """

    folder: Location

    @property
    def _pointers(self) -> Journal:
        return Journal(self.folder / "pointers")

    @property
    def feature_notes(self) -> Journal:
        """The feature registry, which records each feature's definition, source and availability time."""
        return Journal(self.folder / "registry")

    def location(self, version: str) -> Location:
        return self.folder / "versions" / version

    def publish(
        self, matrix_df: DataFrame, snapshot_date: date, make_current: bool = True
    ) -> PublishResult:
        """Write a snapshot unless one with the same date and content exists, then update the pointers.

        Unset pointers are initialized to this version; ``make_current`` also moves an existing current pointer.
        ``matrix_df`` is evaluated twice, so it should be materialized rather than an expensive query.
        """
        content_hash = fingerprint(matrix_df)
        version = Version(snapshot_date, content_hash).id
        target = self.location(version)
        is_new = not self._receipt(version).exists()
        if is_new:
            staging_path = self.folder / "drafts" / uuid.uuid4().hex
            matrix_df.write.parquet(staging_path.path)
            if target.exists():
                # Object stores rename file by file, so an interrupted publish can leave a partial version behind.
                target.move_to(self.folder / "drafts" / uuid.uuid4().hex)
            staging_path.move_to(target)
            row_count = (
                matrix_df.sparkSession.read.schema(matrix_df.schema)
                .parquet(target.path)
                .count()
            )
            staging_path.write_text(
                json.dumps(
                    dict(
                        zip(
                            _COMMIT_MARKER_SCHEMA.names,
                            (str(snapshot_date), version, content_hash, row_count),
                            strict=True,
                        )
                    )
                )
            )
            staging_path.move_to(self._receipt(version))
        pointers = {BASELINE: version, CURRENT: version} | self._pointers.read()
        self._pointers.write(
            pointers | {CURRENT: version} if make_current else pointers
        )
        log.info(
            "Snapshot %s %s", version, "written" if is_new else "was already stored"
        )
        return PublishResult(version, is_new)

    def pointer(self, name: str) -> Location | None:
        """Resolve ``CURRENT`` or ``BASELINE`` to a snapshot location, or return None before the first publish."""
        version = self._pointers.read().get(name)
        return self.location(version) if version else None

    def read(self, name: str) -> DataFrame | None:
        target = self.pointer(name)
        return self.folder.spark.read.parquet(target.path) if target else None

    def read_version(self, version: str) -> DataFrame:
        if not (Version.parse(version) and self._receipt(version).exists()):
            raise FileNotFoundError(
                f"There is no snapshot {version} in {self.folder.path}"
            )
        return self.folder.spark.read.parquet(self.location(version).path)

    def versions(self) -> list[Version]:
        """List the committed snapshots, oldest first."""
        commit_markers = (self.folder / "receipts").children("*.json")
        return sorted(
            filter(
                None,
                (
                    Version.parse(marker.name.removesuffix(".json"))
                    for marker in commit_markers
                ),
            )
        )

    def catalog(self) -> DataFrame:
        """Return one row per snapshot with its size and whether its content matches the current matrix.

        Spark lists the files, on the executors if there are many directories, and opens only the commit markers.
        Uncommitted directories and snapshots removed by a retention policy are excluded.
        """
        spark = self.folder.spark
        current_df = self.read(CURRENT)
        if current_df is None:
            return create_empty_df(spark, CATALOG_SCHEMA)
        live_id = live_version_id(current_df)
        log.info("The current matrix is %s", live_id)
        files_df = spark.read.load(
            (self.folder / "versions").path, "binaryFile", recursiveFileLookup=True
        )
        files_by_version = files_df.groupBy(
            F.element_at(F.split("path", "/"), -2).alias("version_id")
        )
        sizes_df = files_by_version.agg(
            F.round(F.sum("length") / 1e6, 2).alias("size_mb")
        )
        snapshots_df = spark.read.json(
            (self.folder / "receipts").path, _COMMIT_MARKER_SCHEMA
        ).join(sizes_df, "version_id")
        return snapshots_df.select(
            *_COMMIT_MARKER_SCHEMA.names,
            "size_mb",
            F.endswith(F.lit(live_id), "fingerprint").alias("is_current"),
        )

    def _receipt(self, version: str) -> Location:
        return self.folder / "receipts" / f"{version}.json"
