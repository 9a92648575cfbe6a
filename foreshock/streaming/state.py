"""Stateful streams that use Spark's keyed state store, so cost scales with batch size and history is never reread.

Each job consists of two queries. The first deduplicates by id and transforms a micro-batch's new rows into *facts* using
any batch operator. The second maintains running aggregates of the facts per key and upserts those that changed.

Neither uses a watermark, because a file can arrive at any time and Spark would silently drop its late rows. State is
therefore never evicted: it holds one id per eligible row and one aggregate per key.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from foreshock.stores.files import Location
from foreshock.stores.upserts import UpsertTable
from foreshock.streaming.inbox import into_table, read_parquet_stream
from foreshock.workspace import create_empty_df, materialize, union_all

log = logging.getLogger(__name__)

_METADATA_FILE = "_notes.json"


@dataclass(frozen=True)
class FactStore:
    """Facts derived by a stream: one directory per micro-batch, committed atomically with the cumulative metadata."""

    folder: Location
    schema: StructType

    @property
    def _batches(self) -> Location:
        return self.folder / "batches"

    def notes(self) -> dict:
        last_batch = self._batches.last_child("[0-9]*")
        return (
            json.loads((last_batch / _METADATA_FILE).read_text())
            if last_batch
            else {"batch": -1, "outcomes": {}}
        )

    def publish(self, rows: DataFrame, notes: dict) -> None:
        temp_dir = self.folder / f"draft-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).to(self.schema).write.parquet(temp_dir.path)
        (temp_dir / _METADATA_FILE).write_text(json.dumps(notes))
        temp_dir.move_to(self._batches / f"{notes['batch']:010d}")

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if not self._batches.exists():
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._batches.path)
        )

    def follow(self) -> DataFrame:
        """Read the facts as a stream. The source directory must exist up front, so a schema file is written to create it."""
        if not self._batches.exists():
            (self._batches / "_schema.json").write_text(self.schema.json())
        return read_parquet_stream(self._batches, self.schema)


@dataclass(frozen=True)
class DerivedBatch:
    """A micro-batch's ``facts``, rejected row counts by reason (``refused``) and metadata for the next batch (``notes``)."""

    facts: DataFrame
    refused: Mapping[str, int]
    notes: dict = field(default_factory=dict)


def facts_writer(
    rows: DataFrame,
    id_column: str,
    rejection_reason: Column,
    derive_facts: Callable[[DataFrame, dict], DerivedBatch],
    fact_store: FactStore,
) -> DataStreamWriter:
    """Build the writer that deduplicates ``rows`` by id and publishes the output of ``derive_facts``.

    ``derive_facts`` receives the new rows and the previous batch's metadata. ``rejection_reason`` is a stateless check
    that is null for eligible rows; rows it rejects never enter the state store. Every input row increments one of the
    ``outcomes`` counters in the metadata: a rejection reason, 'repeated' or 'counted'.
    """
    validated = rows.withColumn("outcome", rejection_reason)
    deduplicated = validated.where(F.isnull("outcome")).dropDuplicates([id_column])
    audit_rows = validated.select(
        F.coalesce("outcome", F.lit("repeated")).alias("outcome")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The state store only advances when the batch is executed, so materialize it even if it was already published.
        materialized_batch = materialize(batch)
        metadata = fact_store.notes()
        if batch_id <= metadata["batch"]:
            return
        outcomes = Counter(
            dict(materialized_batch.groupBy("outcome").count().collect())
        )
        new_count = outcomes.pop(None, 0)
        derived = derive_facts(
            materialized_batch.where(F.isnull("outcome")).drop("outcome"), metadata
        )
        outcomes.update(
            derived.refused,
            repeated=-new_count,
            counted=new_count - sum(derived.refused.values()),
        )
        log.info("Batch %d of %s: %s", batch_id, fact_store.folder.name, dict(outcomes))
        outcomes.update(metadata["outcomes"])
        fact_store.publish(
            derived.facts,
            metadata | derived.notes | {"batch": batch_id, "outcomes": outcomes},
        )

    return into_table(union_all([deduplicated, audit_rows]), fact_store, process_batch)


def aggregates_writer(
    fact_store: FactStore,
    aggregations: Sequence[Column],
    table: UpsertTable,
    counts: Column | str = "true",
) -> DataStreamWriter:
    """Build the writer that upserts running ``aggregations``, per key of ``table``, of facts matching the ``counts`` filter.

    The outcome counts of the input rows are copied to the table's metadata.
    """
    running_aggregates = (
        fact_store.follow().where(counts).groupBy(*table.key).agg(*aggregations)
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates, batch_id, fact_store.notes()["outcomes"])

    return into_table(running_aggregates, table, upsert_batch).outputMode("update")
