"""Deduplicate headlines that repeat across feed polls. Entries arrive ordered by ``fetched_at``, then id.

Every occurrence, emitted or not, suppresses its headline for another three days. Spark's built-in deduplication measures
only from the first occurrence, so last-seen times are kept in a state table, which retains at most three days of headlines.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from foreshock.schemas import LANDING_SCHEMAS, TIME, schema_of
from foreshock.sources.landing import Landing
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.streaming.inbox import DEFAULT_DELIVERIES, StreamBackfill, into_table
from foreshock.workspace import materialize, union_all

DEDUP_WINDOW_DAYS = 3
HEADLINE_KEY = ("feed_name", "ticker", "title", "summary", "published_at")

_ENTRIES_SCHEMA = LANDING_SCHEMAS["feed_entries"]
_LAST_SEEN_SCHEMA = StructType(
    [*(_ENTRIES_SCHEMA[name] for name in HEADLINE_KEY), *schema_of(last_seen=TIME)]
)


def unique_headlines(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated feed entries."""
    return warehouse.table("unique_headlines", _ENTRIES_SCHEMA, "fetched_at")


def _dedup_interval() -> Column:
    return F.make_dt_interval(F.lit(DEDUP_WINDOW_DAYS))


def get_daily_first_entries(
    entries: DataFrame, last_seen_state: DataFrame
) -> DataFrame:
    """Return the first entry per headline and day, flagged ``is_new`` (not a duplicate) and ``is_last`` (latest day).

    Only a day's first occurrence can be new, so duplicates are pre-aggregated to one row per headline and day before
    the window sort. Rows from ``last_seen_state`` sort first and are never new.
    """
    daily_entries = entries.groupBy(
        *HEADLINE_KEY, F.col("fetched_at").cast("date")
    ).agg(
        F.min(F.struct("fetched_at", "entry_id")).alias("first"),
        F.max("fetched_at").alias("last_seen"),
    )
    headline_window = Window.partitionBy(*HEADLINE_KEY).orderBy(
        F.asc_nulls_first("fetched_at")
    )
    is_duplicate = (
        F.lag("last_seen").over(headline_window)
        >= F.col("fetched_at") - _dedup_interval()
    )
    return union_all(
        [daily_entries.select(*HEADLINE_KEY, "first.*", "last_seen"), last_seen_state]
    ).withColumns(
        {
            "is_new": F.col("entry_id").isNotNull()
            & ~F.coalesce(is_duplicate, F.lit(False)),
            "is_last": F.lead("last_seen").over(headline_window).isNull(),
        }
    )


def apply_entries(warehouse: Warehouse, entries: DataFrame, batch_id: int) -> None:
    """Append the batch's new headlines, then update the last-seen state. A retried batch skips committed writes."""
    output_table = unique_headlines(warehouse)
    state_table = warehouse.table("recent_headlines", _LAST_SEEN_SCHEMA)
    if batch_id <= state_table.notes().get("batch", -1):
        return
    occurrences = materialize(get_daily_first_entries(entries, state_table.read()))
    if batch_id > output_table.notes().get("batch", -1):
        output_table.append(occurrences.where("is_new"), {"batch": batch_id})
    retention_cutoff = occurrences.agg(F.max("last_seen") - _dedup_interval()).scalar()
    state_table.replace(
        occurrences.where(F.col("is_last") & (F.col("last_seen") >= retention_cutoff)),
        {"batch": batch_id},
    )


def headlines_writer(entries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build the stream writer that appends each headline's first entry, with its summary, to ``unique_headlines``."""
    return into_table(
        entries, unique_headlines(warehouse), partial(apply_entries, warehouse)
    )


def stream_feed_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed feed entries through deduplication and return the retained entries."""
    warehouse = Warehouse(spark, output_dir)
    table = unique_headlines(warehouse)
    backfill = StreamBackfill(
        Landing(spark, input_dir),
        "feed_entries",
        "fetched_at",
        table.folder / "replay",
        deliveries,
    )
    backfill.run(lambda entries: headlines_writer(entries, warehouse))
    return table.read().drop("summary")
