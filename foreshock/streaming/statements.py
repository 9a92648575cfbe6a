"""Ingest vendor responses into a ledger exactly once across restarts."""

import logging
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foreshock.schemas import INT, LONG, STRING, TIME, schema_of
from foreshock.sources.landing import Landing
from foreshock.sources.statements import classify_responses
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.streaming.inbox import (
    DEFAULT_DELIVERIES,
    StreamBackfill,
    run_available_now,
    into_table,
    read_inbox_stream,
)

log = logging.getLogger(__name__)

LEDGER_SCHEMA = schema_of(
    response_id=LONG,
    ticker=STRING,
    report_kind=STRING,
    reports=INT,
    outcome=STRING,
    attempt=INT,
    fetched_at=TIME,
)


class BatchLimitReached(Exception):
    """Raised to stop a stream before a batch is committed, so that the next attempt resumes from that batch."""


def statement_ledger(warehouse: Warehouse) -> Table:
    """Return the table that records the outcome of every vendor response."""
    return warehouse.table("statement_ledger", LEDGER_SCHEMA, "fetched_at")


def ledger_writer(
    responses: DataFrame, warehouse: Warehouse, batch_limit: int | None = None
) -> DataStreamWriter:
    """Build the writer for one ingestion attempt, which appends at most ``batch_limit`` batches to the ledger.

    Each batch is committed with its id, so a batch that Spark replays is not appended twice.
    """
    ledger = statement_ledger(warehouse)
    batch_counter = count()
    attempt = ledger.notes().get("attempt", 0) + 1

    def append_batch(outcomes: DataFrame, batch_id: int) -> None:
        if batch_id <= ledger.notes().get("batch", -1):
            return
        if next(batch_counter) == batch_limit:
            raise BatchLimitReached
        ledger.append(outcomes, {"batch": batch_id, "attempt": attempt})

    return into_table(
        classify_responses(responses).withColumn("attempt", F.lit(attempt)),
        ledger,
        append_batch,
    )


def ingest_statements(
    responses: DataFrame, warehouse: Warehouse, batch_limit: int | None = None
) -> None:
    """Resume from the checkpoint and run until the input is exhausted or ``batch_limit`` is reached."""
    try:
        run_available_now(ledger_writer(responses, warehouse, batch_limit))
    except StreamingQueryException as exc:
        if BatchLimitReached.__name__ not in str(exc):
            raise
        log.info("Stopped after %d batches with input left", batch_limit)


def stream_statements_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed vendor responses into the ledger, stopping after one batch and resuming from the checkpoint."""
    landing = Landing(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    ledger = statement_ledger(warehouse)
    backfill = StreamBackfill(
        landing,
        "statement_responses",
        "response_id",
        ledger.folder / "replay",
        deliveries,
    )
    for delivery in backfill.deliveries():
        backfill.deliver(delivery)
    if file_count := len(backfill.inbox.children("*/*.parquet")):
        responses = read_inbox_stream(
            backfill.inbox,
            backfill.name,
            files_per_batch=max(file_count // max(deliveries, 2), 1),
        )
        ingest_statements(responses, warehouse, batch_limit=1)
        ingest_statements(responses, warehouse)
    return ledger.read().drop("fetched_at")
