"""File-source streaming helpers, including backfilling a landed table through an inbox directory."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from foreshock.operators.ordering import build_batch_predicates
from foreshock.schemas import LANDING_SCHEMAS
from foreshock.sources.arrivals import FeedDelta
from foreshock.sources.landing import Landing
from foreshock.stores.files import Location

DEFAULT_DELIVERIES = 3

_OFFSET_FILE = "_mark.json"
# By default Spark ignores files that are more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A streaming job: a single query, or a chain of queries in which each reads the previous one's output.
Writers = DataStreamWriter | Sequence[DataStreamWriter]


class Sink(Protocol):
    folder: Location


def read_parquet_stream(
    folder: Location, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``folder`` recursively, regardless of file age."""
    reader = folder.spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder.path)


def read_inbox_stream(
    inbox: Location, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an inbox directory using the declared schema of landing table ``name``."""
    return read_parquet_stream(inbox, LANDING_SCHEMAS[name], files_per_batch)


def into_table(
    stream: DataFrame, table: Sink, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer for ``table``, checkpointed in the table's directory so the two stay in sync.

    Spark can replay the last micro-batch after a restart, so ``process_batch`` must be idempotent.
    """
    return stream.writeStream.option(
        "checkpointLocation", (table.folder / "stream").path
    ).foreachBatch(process_batch)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session already sets a provider."""
    is_provider_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if is_provider_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if is_provider_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def _as_writer_sequence(writers: Writers) -> Sequence[DataStreamWriter]:
    return writers if isinstance(writers, Sequence) else [writers]


def run_available_now(writers: Writers) -> None:
    """Resume a job from its checkpoints, process all available input, then stop."""
    for writer in _as_writer_sequence(writers):
        writer.trigger(availableNow=True).start().awaitTermination()


def run_continuously(writers: Writers, interval: str) -> None:
    """Trigger a micro-batch every ``interval`` until one of the job's queries fails or stops, then stop the others."""
    queries = []
    try:
        for writer in _as_writer_sequence(writers):
            queries.append(writer.trigger(processingTime=interval).start())
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


class StreamBackfill:
    """Backfills a streaming job by moving a landed table into an inbox in chunks (deliveries), in arrival order.

    The file source orders files only by modification time, so each delivery is fully processed before the next is moved
    in. This preserves the order regardless of how many files a delivery has. Each backfill stages the rows that have
    landed since the previous one, and first finishes any deliveries that one left pending.
    """

    def __init__(
        self,
        landing: Landing,
        name: str,
        arrival_column: str,
        folder: Location,
        deliveries: int = DEFAULT_DELIVERIES,
    ):
        self.name = name
        self.inbox = folder / "inbox"
        self._cuts = folder / "cuts"
        last_increment = self._cuts.last_child("[0-9]*")
        delta = FeedDelta(
            landing,
            name,
            last_increment and json.loads((last_increment / _OFFSET_FILE).read_text()),
        )
        if delta.in_order and not delta.added:
            return
        if delta.in_order or not last_increment:
            new_rows = delta.rows.where(delta.is_new)
        else:
            new_rows = delta.rows.join(self._already_cut(), delta.id, "left_anti")
        predicates = build_batch_predicates(new_rows, arrival_column, deliveries)
        delivery_id = F.coalesce(
            *[
                F.when(predicate, f"{index:06d}")
                for index, predicate in enumerate(predicates)
            ],
            F.lit(""),
        )
        # Commit the offset atomically with the rows, so that an interruption can neither lose them nor stage them twice.
        temp_dir = folder / f"draft-{uuid.uuid4().hex}"
        landing.spread(name, new_rows).withColumn(
            "delivery", delivery_id
        ).write.partitionBy("delivery").parquet(temp_dir.path)
        (temp_dir / _OFFSET_FILE).write_text(json.dumps(delta.mark()))
        temp_dir.move_to(
            self._cuts / f"{int(last_increment.name) + 1 if last_increment else 0:08d}"
        )

    def deliveries(self) -> list[Location]:
        """Return the staged deliveries that have not yet been moved to the inbox."""
        return self._cuts.descendants("[0-9]*/delivery=*")

    def deliver(self, delivery: Location) -> None:
        increment_id, partition_name = delivery.path.split("/")[-2:]
        delivery.move_to(
            self.inbox / f"{increment_id}-{partition_name.removeprefix('delivery=')}"
        )

    def _already_cut(self) -> DataFrame:
        paths = [folder.path for folder in (self.inbox, self._cuts) if folder.exists()]
        return (
            self.inbox.spark.read.schema(LANDING_SCHEMAS[self.name])
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def run(self, build_writers: Callable[[DataFrame], Writers]) -> None:
        """Process deliveries one at a time, stopping the job and resuming from its checkpoint between them."""
        get_writers = cache(
            lambda: build_writers(read_inbox_stream(self.inbox, self.name))
        )
        with state_on_disk(self.inbox.spark):
            if self.inbox.exists():
                run_available_now(get_writers())
            for delivery in self.deliveries():
                self.deliver(delivery)
                run_available_now(get_writers())
