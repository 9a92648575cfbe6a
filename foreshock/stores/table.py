"""Parquet tables with atomic, manifest-based commits."""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.sources.guard import read_guarded
from foreshock.stores.files import Journal, Location
from foreshock.workspace import create_empty_df

log = logging.getLogger(__name__)

UNDATED_PARTITION = 0
FOLDERS_PER_MONTH = 24


def month_of(day: date) -> int:
    """Return the yyyymm partition value for a date."""
    return day.year * 100 + day.month


def month_partition_column(day: Column | str) -> Column:
    """Return the yyyymm partition column. Null dates map to ``UNDATED_PARTITION``, which sorts before all months."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(UNDATED_PARTITION))


@dataclass(frozen=True)
class Table:
    """A single-writer table, optionally partitioned by the month of the ``dated_by`` column.

    Each write goes to a new directory and becomes visible when it is committed to the manifest. As a result, a job can
    read the table it is overwriting, a failed write leaves the existing data readable, and an update rewrites only the
    affected partitions. Files are never deleted; ``superseded`` lists the directories a retention policy may expire.

    Every write accepts ``notes``: JSON metadata, such as a stream offset, that is committed atomically with the data.
    """

    folder: Location
    schema: StructType
    dated_by: str | None = None
    sorted_by: Sequence[str] = ()

    @classmethod
    def stored_at(cls, folder: Location) -> "Table":
        """Open an existing table for reading, using the schema from its latest manifest."""
        manifest = Journal(folder / "manifest").read()
        if not manifest:
            raise FileNotFoundError(f"There is no table at {folder.path}")
        return cls(folder, StructType.fromJson(manifest["schema"]))

    @property
    def _manifest(self) -> Journal:
        return Journal(self.folder / "manifest")

    def written_at(self) -> datetime | None:
        return self._manifest.written_at()

    def exists(self) -> bool:
        return self.written_at() is not None

    def notes(self) -> dict:
        return self._manifest.read().get("notes", {})

    def months(self) -> list[int]:
        """List the non-empty partitions in ascending order."""
        return sorted(self._folders())

    def paths(self, months: Iterable[int] | None) -> list[str]:
        partition_dirs = self._folders()
        selected_months = sorted(
            partition_dirs if months is None else set(months) & set(partition_dirs)
        )
        return [
            (self.folder / name).path
            for month in selected_months
            for name in partition_dirs[month]
        ]

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``months``. It is empty if the table was never written."""
        spark = self.folder.spark
        paths = self.paths(months)
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def is_readable(self) -> bool:
        """Check that the table exists and all its files open with the declared schema. Log a warning if they do not."""
        try:
            paths = self.paths(None)
        except ValueError as error:
            log.warning("The manifest of %s is unreadable: %s", self.folder.path, error)
            return False
        return (
            read_guarded(self.folder.spark, paths, self.schema).usable
            if paths
            else self.exists()
        )

    def if_readable(self) -> DataFrame | None:
        return self.read() if self.is_readable() else None

    def replace(self, rows: DataFrame, notes: dict | None = None) -> None:
        self._commit(self._write(rows), notes or {})

    def replace_unless_empty(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table unless ``rows`` is empty, so that an upstream outage cannot wipe the history."""
        new_dirs = self._write(rows)
        if new_dirs or not self.exists():
            self._commit(new_dirs, notes or {})
        else:
            log.warning("No rows for %s; keeping the stored table", self.folder.name)

    def replace_months(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._commit(self._folders() | self._write(rows), self.notes() | (notes or {}))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing partition rows, changes)``."""
        affected_months = [
            month for (month,) in changes.select(self._month()).distinct().collect()
        ]
        self.replace_months(merge_fn(self.read(affected_months), changes), notes)

    def append(self, rows: DataFrame, notes: dict | None = None) -> list[int]:
        """Append rows and return the affected partitions, compacting any with too many small directories."""
        partition_dirs = self._folders()
        new_dirs = self._write(rows)
        updated_dirs = {
            month: partition_dirs.get(month, []) + dirs
            for month, dirs in new_dirs.items()
        }
        self._commit(partition_dirs | updated_dirs, self.notes() | (notes or {}))
        if months_to_compact := [
            month
            for month, dirs in updated_dirs.items()
            if len(dirs) > FOLDERS_PER_MONTH
        ]:
            self.replace_months(self.read(months_to_compact))
        return sorted(new_dirs)

    def annotate(self, notes: dict) -> None:
        self._commit(self._folders(), self.notes() | notes)

    def clear(self) -> None:
        self._commit({}, {})

    def clear_if_unreadable(self) -> None:
        """Truncate the table and clear its notes if it is corrupt. Use only for tables that their job can rebuild."""
        if self.exists() and not self.is_readable():
            log.warning(
                "The stored %s table is unreadable; building it afresh",
                self.folder.name,
            )
            self.clear()

    def superseded(self) -> list[str]:
        """List the data directories that the current manifest no longer references."""
        referenced_dirs = {
            folder.split("/")[0] for dirs in self._folders().values() for folder in dirs
        }
        return [
            child.path
            for child in self.folder.children("data-*")
            if child.name not in referenced_dirs
        ]

    def _folders(self) -> dict[int, list[str]]:
        return {
            int(month): dirs
            for month, dirs in self._manifest.read().get("months", {}).items()
        }

    def _month(self) -> Column:
        return (
            F.lit(UNDATED_PARTITION)
            if self.dated_by is None
            else month_partition_column(self.dated_by)
        )

    def _write(self, rows: DataFrame) -> dict[int, list[str]]:
        target = self.folder / f"data-{uuid.uuid4().hex}"
        output_df = (
            rows.select(*self.schema.names)
            .to(self.schema)
            .withColumn("month", self._month())
        )
        if self.dated_by:
            # Rebalancing produces few files per month and, unlike repartitioning, splits oversized partitions.
            output_df = output_df.hint("rebalance", "month")
        output_df.sortWithinPartitions("month", *self.sorted_by).write.partitionBy(
            "month"
        ).parquet(target.path)
        partition_names = [child.name for child in target.children("month=*")]
        return {
            int(name.removeprefix("month=")): [f"{target.name}/{name}"]
            for name in partition_names
        }

    def _commit(self, partition_dirs: dict[int, list[str]], notes: dict) -> None:
        self._manifest.write(
            {
                "schema": self.schema.jsonValue(),
                "months": partition_dirs,
                "notes": notes,
            }
        )
