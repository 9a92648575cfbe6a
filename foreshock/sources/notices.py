"""Readers for layoff notices scraped from state registers."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.functions.parsing import parse_iso_date, parse_us_date
from foreshock.schemas import LANDING_SCHEMAS, NOTICE_OBSERVATIONS_SCHEMA
from foreshock.sources.guard import read_guarded
from foreshock.sources.landing import Landing
from foreshock.workspace import run_concurrently, create_empty_df

log = logging.getLogger(__name__)

NOTICE_KEY = ("company", "state_code", "event_date")


def event_date() -> Column:
    """Parse the layoff date from ``date_text``, which may be in ISO or US format."""
    date_text = F.trim("date_text")
    return F.coalesce(parse_iso_date(date_text), parse_us_date(date_text))


def notice_sightings(scraped_df: DataFrame) -> DataFrame:
    """Convert scraped rows to notice observations with parsed event dates."""
    parsed_df = scraped_df.withColumns(
        {"event_date": event_date(), "ingested_at": F.col("scraped_at")}
    )
    return parsed_df.select(*NOTICE_OBSERVATIONS_SCHEMA.names)


def read_state_registers(landing: Landing) -> DataFrame:
    """Read all scraped notices.

    If the feed is partitioned into ``state_code=<code>`` directories, unreadable partitions are logged and
    skipped, and the rest are read in a single scan.
    """
    return landing.arrived("layoff_notices", read_unfiltered_registers(landing))


def read_unfiltered_registers(landing: Landing) -> DataFrame:
    """Like ``read_state_registers``, but without the arrival date cutoff."""
    spark = landing.spark
    schema = LANDING_SCHEMAS["layoff_notices"]
    root = landing.location("layoff_notices")
    partitions = root.children("state_code=*")
    if not partitions:
        return read_guarded(spark, [root.path], schema).rows
    file_schema = StructType([field for field in schema if field.name != "state_code"])
    results = run_concurrently(
        spark,
        [
            partial(read_guarded, spark, [partition.path], file_schema)
            for partition in partitions
        ],
    )
    readable_paths = []
    for partition, result in zip(partitions, results, strict=True):
        if result.usable:
            readable_paths.append(partition.path)
        else:
            log.warning(
                "Skipping the register of %s",
                partition.name.removeprefix("state_code="),
            )
    if not readable_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root.path)
        .parquet(*readable_paths)
        .select(*schema.names)
    )
