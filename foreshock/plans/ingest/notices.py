"""Load the two layoff notice tables: the deduplicated notices and the register with one row per layoff."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.operators.dedup import upsert_rows, upsert
from foreshock.operators.ordering import build_batch_predicates
from foreshock.schemas import (
    LANDING_SCHEMAS,
    NOTICE_OBSERVATIONS_SCHEMA,
    NOTICES_SCHEMA,
)
from foreshock.sources.guard import find_missing_columns
from foreshock.sources.landing import Landing
from foreshock.sources.notices import (
    NOTICE_KEY,
    read_unfiltered_registers,
    notice_sightings,
    read_state_registers,
)
from foreshock.stores.history import IncrementalBatch
from foreshock.stores.progress import LOAD_BATCHES
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse

log = logging.getLogger(__name__)

_NOTICE_DEDUP_KEY = (*NOTICE_KEY, "employees_affected")


def deduplicate_notices(observations: DataFrame) -> DataFrame:
    """Deduplicate scraped rows to one per notice. A different headcount is treated as a separate notice."""
    aggregates = [
        F.min("notice_id").alias("first_notice_id"),
        F.count("*").alias("sightings"),
    ]
    return (
        observations.groupBy(*_NOTICE_DEDUP_KEY)
        .agg(*aggregates)
        .select(*NOTICES_SCHEMA.names)
    )


def notices_table(landing: Landing) -> DataFrame:
    """Return the deduplicated notices from all landed registers without writing them."""
    return deduplicate_notices(notice_sightings(read_state_registers(landing)))


def get_scraped_notices_table(warehouse: Warehouse) -> Table:
    """Return the table of scraped rows, keyed by ID so that a row delivered in two runs is counted once."""
    return warehouse.table("notice_sightings", NOTICE_OBSERVATIONS_SCHEMA)


def load_notices(
    warehouse: Warehouse,
    scraped: DataFrame,
    run_date: date,
    waves: int = LOAD_BATCHES,
    notes: dict | None = None,
) -> None:
    """Merge scraped rows into the stored notices.

    A same-day restart skips the states that have already completed, so it does not commit the feed offset in
    ``notes``.
    """
    scraped_table = get_scraped_notices_table(warehouse)
    progress = warehouse.progress("notices")
    warehouse.notices.clear_if_unreadable()
    scraped_table.clear_if_unreadable()
    is_restart = (
        bool(scraped_table.months()) and progress.finished(run_date) is not None
    )
    if not is_restart:
        progress.clear()
    existing = scraped_table.read()
    for batch in progress.in_waves(scraped, "state_code", run_date, waves):
        scraped_table.append(
            notice_sightings(batch).join(existing, "notice_id", "left_anti")
        )
    if notes and not is_restart:
        scraped_table.annotate(notes)
    merged = upsert_rows(
        warehouse.notices.read(),
        deduplicate_notices(scraped_table.read()),
        _NOTICE_DEDUP_KEY,
    )
    warehouse.notices.replace_unless_empty(merged)
    progress.clear()


def update_notices(warehouse: Warehouse, landing: Landing, run_date: date) -> None:
    """Incrementally load the notices scraped since the last update."""
    increment = IncrementalBatch(
        get_scraped_notices_table(warehouse),
        landing,
        "layoff_notices",
        read_unfiltered_registers(landing),
    )
    load_notices(
        warehouse,
        increment.rows,
        run_date,
        LOAD_BATCHES if increment.is_whole else 1,
        increment.notes,
    )


def notices_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    waves: int = LOAD_BATCHES,
) -> DataFrame:
    """Combine the scraped state registers into one deduplicated notice table."""
    warehouse = Warehouse(spark, output_dir)
    load_notices(
        warehouse, read_state_registers(Landing(spark, input_dir)), run_date, waves
    )
    return warehouse.notices.read()


def notice_register(warehouse: Warehouse) -> Table:
    """Return the register table, which has one row per company, state and layoff date."""
    return warehouse.table(
        "notice_register", NOTICE_OBSERVATIONS_SCHEMA, dated_by="event_date"
    )


def rejected_notices(warehouse: Warehouse) -> Table:
    """Return the quarantine table for scraped notices with a null company."""
    return warehouse.table("rejected_notices", LANDING_SCHEMAS["layoff_notices"])


def upsert_notices(warehouse: Warehouse, batch: DataFrame) -> bool:
    """Upsert a scraped batch into the register, updating only the headcount of existing layoffs.

    Notices without a company are quarantined. If a required column is missing, skip the batch and return False.
    """
    if missing_columns := find_missing_columns(
        batch, LANDING_SCHEMAS["layoff_notices"].names
    ):
        log.warning(
            "Skipping a batch of notices without %s", ", ".join(missing_columns)
        )
        return False
    has_company = F.col("company").isNotNull()
    rejected_table = rejected_notices(warehouse)
    rejected_table.append(
        batch.where(~has_company).join(rejected_table.read(), "notice_id", "left_anti")
    )
    notice_register(warehouse).merge(
        notice_sightings(batch.where(has_company)),
        lambda stored, updates: upsert(
            stored, updates, NOTICE_KEY, "notice_id", refresh=["employees_affected"]
        ),
    )
    return True


def notices_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all scraped notices, in successive batches, into the register keyed by company, state and date."""
    warehouse = Warehouse(spark, output_dir)
    scraped = Landing(spark, input_dir).as_written("layoff_notices")
    for predicate in (
        build_batch_predicates(scraped, "notice_id", batches)
        if "notice_id" in scraped.columns
        else [F.lit(True)]
    ):
        upsert_notices(warehouse, scraped.where(predicate))
    return notice_register(warehouse).read()
