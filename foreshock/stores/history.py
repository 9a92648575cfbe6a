"""Watermark, lookback and partition helpers for incremental loads into daily tables."""

import logging
from datetime import date, timedelta
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.operators.joins import SkewSafeLookup
from foreshock.operators.rolling import get_trailing_rows
from foreshock.operators.temporal import collect_distinct_days
from foreshock.sources.arrivals import FeedDelta
from foreshock.sources.landing import Landing
from foreshock.stores.table import UNDATED_PARTITION, Table, month_of
from foreshock.workspace import materialize

log = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class IncrementalBatch:
    """The ``rows`` of feed ``name`` that may be missing from ``table``, and the checkpoint ``notes`` to commit with them.

    ``is_whole`` indicates a full reload: the table is new or unreadable, or feed data before the table's checkpoint
    has changed. Some rows may already have been loaded, so the merge must be idempotent.
    """

    def __init__(
        self,
        table: Table,
        landing: Landing,
        name: str,
        readable_df: DataFrame | None = None,
    ):
        feed_delta = FeedDelta(
            landing,
            name,
            table.notes().get("mark") if table.is_readable() else None,
            readable_df,
        )
        self.is_whole = not feed_delta.in_order
        self.rows = landing.arrived(
            name, feed_delta.rows.where(feed_delta.is_unsettled)
        )
        self.notes = {
            "mark": feed_delta.mark(
                landing.through and landing.through + timedelta(days=1)
            )
        }


def find_changed_inputs(table: Table, fingerprints: dict[str, str]) -> list[str]:
    """Return the inputs whose fingerprint differs from the one committed with the table."""
    notes = table.notes()
    return [
        name
        for name, fingerprint in fingerprints.items()
        if notes.get(name) != fingerprint
    ]


@lru_cache(maxsize=1)
def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for aggregate pushdown, so its settings do not affect concurrent jobs in ``spark``."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _AGGREGATE_PUSHDOWN_CONF
    ).items() - session.conf.getAll.items():
        # Static Spark configs cannot be copied, but file system configs such as credentials must be.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def read_max_date_from_stats(table: Table) -> DataFrame:
    """Return one row with the max date from the latest partition's Parquet statistics, without reading data pages."""
    paths = table.paths(set(table.months()[-1:]) - {UNDATED_PARTITION})
    df = (
        _create_pushdown_session(table.folder.spark)
        .read.schema(table.schema)
        .parquet(*paths)
        if paths
        else table.read([])
    )
    return df.agg(F.max(table.dated_by))


def get_max_date(table: Table, before: date | None = None) -> date | None:
    """Return the table's max date, optionally limited to dates before ``before``. At most two partitions are read."""
    if before is None:
        return read_max_date_from_stats(table).first()[0]
    months = [month for month in table.months() if month <= month_of(before)]
    return (
        table.read(months[-2:])
        .where(F.col(table.dated_by) < before)
        .agg(F.max(table.dated_by))
        .first()[0]
    )


def read_watermark(
    table: Table, run_date: date, fallback_days: int, known_readable: bool = False
) -> date:
    """Return the table's max date, or ``fallback_days`` before ``run_date`` if it is missing, empty or unreadable."""
    if (known_readable or table.is_readable()) and (watermark := get_max_date(table)):
        return watermark
    log.info(
        "%s has no watermark; going back %d days", table.folder.name, fallback_days
    )
    return run_date - timedelta(days=fallback_days)


def read_open_months(table: Table, start_date: date) -> DataFrame:
    """Read the open partitions, which an incremental load rewrites: the month of ``start_date`` and all later ones."""
    return table.read(
        month for month in table.months() if month >= month_of(start_date)
    )


def overwrite_open_months(
    table: Table, df: DataFrame, start_date: date, notes: dict | None = None
) -> None:
    """Overwrite the open partitions, excluding the earlier lookback rows used only for window calculations."""
    table.replace_months(
        df.where(F.col(table.dated_by) >= start_date.replace(day=1)), notes
    )


def _list_closed_months(table: Table, start_date: date) -> list[int]:
    return [month for month in table.months() if month < month_of(start_date)]


def read_lookback_days(table: Table, start_date: date, num_days: int) -> DataFrame:
    """Read the last ``num_days`` stored dates before the open partitions. Assumes all tickers share the same dates."""
    months = _list_closed_months(table, start_date)[-num_days:]
    df = table.read(months)
    return (
        df.where(
            F.col(table.dated_by)
            >= collect_distinct_days(df, table.dated_by)[-num_days:][0]
        )
        if months
        else df
    )


def read_lookback_rows(
    table: Table, start_date: date, tickers_df: DataFrame, min_rows: int
) -> DataFrame:
    """Read at least the last ``min_rows`` rows of each given ticker before the open partitions, regardless of age.

    The last two closed partitions have enough rows for nearly every ticker. Older partitions are searched only for
    the remaining tickers, which avoids shuffling the full history.
    """
    months = _list_closed_months(table, start_date)
    recent_df = table.read(months[-2:])
    if len(months) <= 2:
        return recent_df
    covered_tickers_df = (
        recent_df.groupBy("ticker").count().where(F.col("count") >= min_rows)
    )
    uncovered_lookup = SkewSafeLookup(
        materialize(
            tickers_df.distinct().join(covered_tickers_df, "ticker", "left_anti")
        ),
        ["ticker"],
    )
    older_df = uncovered_lookup.join(table.read(months[:-2]), "left_semi")
    return recent_df.unionByName(
        get_trailing_rows(older_df, ["ticker"], table.dated_by, min_rows)
    )
