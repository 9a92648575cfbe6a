"""File operations on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and live configuration, cached as the lookup is slower than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API, whether local, on HDFS or in an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def _open(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.isFile(path)

    def size_bytes(self) -> int:
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file."""
        fs, path = self._open()
        reader = self.spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            fs.getConf(), path
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def modified_at(self) -> datetime:
        fs, path = self._open()
        return datetime.fromtimestamp(
            fs.getFileStatus(path).getModificationTime() / 1000, UTC
        )

    def _matching(self, pattern: str):
        fs, path = (self / pattern)._open()
        return fs.globStatus(path) or []

    def children(self, pattern: str = "*") -> list["Location"]:
        """List the direct children that match a glob pattern, sorted by name."""
        return [self / status.getPath().getName() for status in self._matching(pattern)]

    def descendants(self, pattern: str) -> list["Location"]:
        """List the entries that match a multi-level glob pattern, sorted by path."""
        depth = pattern.count("/") + 1
        paths = sorted(
            status.getPath().toString() for status in self._matching(pattern)
        )
        return [self / "/".join(path.split("/")[-depth:]) for path in paths]

    def last_child(self, pattern: str) -> "Location | None":
        matches = self._matching(pattern)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy_to(self, target: "Location") -> None:
        """Copy the file or directory recursively. The target may be on another file system."""
        fs, path = self._open()
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        if not copy(fs, path, *target._open(), False, fs.getConf()):
            raise OSError(f"Could not copy {self.path} to {target.path}")

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory, failing if the target already exists."""
        fs, path = self._open()
        _, destination = target._open()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")


@dataclass(frozen=True)
class Journal:
    """A small JSON document with atomic updates. Each write creates a numbered file, and reads use the latest."""

    folder: Location

    def _newest(self) -> Location | None:
        return self.folder.last_child("[0-9]*.json")

    def read(self) -> dict:
        """Return the latest state, or an empty dict if there is none. Raise ``ValueError`` if the file is corrupt."""
        latest_file = self._newest()
        try:
            state = json.loads(latest_file.read_text()) if latest_file else {}
        except Py4JJavaError as error:
            if "ChecksumException" not in str(error):
                raise
            raise ValueError(f"{latest_file.path} fails its checksum") from error
        if not isinstance(state, dict):
            raise ValueError(f"{latest_file.path} does not hold a JSON object")
        return state

    def written_at(self) -> datetime | None:
        latest_file = self._newest()
        return latest_file.modified_at() if latest_file else None

    def write(self, state: dict) -> None:
        latest_file = self._newest()
        next_version = (
            int(latest_file.name.removesuffix(".json")) + 1 if latest_file else 1
        )
        temp_file = self.folder / f"draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(state, indent=1, sort_keys=True))
        temp_file.move_to(self.folder / f"{next_version:010d}.json")
