"""A merge-on-read keyed table whose upsert cost is proportional to the number of changed rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.operators.dedup import deduplicate_latest
from foreshock.schemas import LONG, schema_of
from foreshock.stores.files import Location
from foreshock.stores.table import Table

_KEY_NOTE, _VERSION = "upserted_by", "_version"


def read_current_rows(table: Table) -> DataFrame:
    """Read any table, deduplicating to the latest row per key if it is an upsert table."""
    key = table.notes().get(_KEY_NOTE)
    return (
        deduplicate_latest(table.read(), key, _VERSION).drop(_VERSION)
        if key
        else table.read()
    )


class _CompactingTable(Table):
    """A table that deduplicates on read, so compacting a partition also drops its outdated row versions."""

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        return deduplicate_latest(super().read(months), self.sorted_by, _VERSION)


class UpsertTable:
    """A merge-on-read table: upserts append without reading existing rows, and reads return the latest row per ``key``."""

    def __init__(
        self, folder: Location, schema: StructType, key: Sequence[str], dated_by: str
    ):
        self.folder, self.key = folder, list(key)
        self._versions = _CompactingTable(
            folder,
            StructType([*schema, *schema_of(**{_VERSION: LONG})]),
            dated_by,
            self.key,
        )

    def upsert(self, df: DataFrame, version: int, notes: dict | None = None) -> None:
        """Idempotently upsert ``df``, superseding rows with a lower version. Keys in ``df`` must be unique."""
        self._versions.append(
            df.withColumn(_VERSION, F.lit(version)),
            (notes or {}) | {_KEY_NOTE: self.key},
        )

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        return self._versions.read(months).drop(_VERSION)

    def notes(self) -> dict:
        return self._versions.notes()
