"""Load the daily market table: one close per ticker and trading day, with rolling volatility."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.operators.rolling import log_return, rolling_mean, rolling_volatility
from foreshock.operators.tally import RowCounter
from foreshock.operators.temporal import partition_by_entity
from foreshock.schemas import MARKET_SCHEMA
from foreshock.sources.arrivals import FeedDelta
from foreshock.sources.landing import Landing
from foreshock.sources.prices import TICKER_DAY_KEY, clean_bars, get_latest_closes
from foreshock.stores.history import (
    get_max_date,
    read_lookback_rows,
    read_open_months,
    read_watermark,
    overwrite_open_months,
)
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import materialize, union_all

log = logging.getLogger(__name__)

WINDOWS = (7, 14, 21)
OVERLAP_DAYS = 3
FIRST_LOAD_DAYS = 730


def _with_log_return(closes: DataFrame) -> DataFrame:
    return partition_by_entity(closes, ["ticker"]).withColumn(
        "log_return", log_return("close_price", ["ticker"], "trade_date")
    )


def with_volatility(closes: DataFrame) -> DataFrame:
    """Add ``vol_7d``, ``vol_14d`` and ``vol_21d``. Expects one close per ticker and trading day."""
    columns = {
        f"vol_{days}d": rolling_volatility("log_return", ["ticker"], "trade_date", days)
        for days in WINDOWS
    }
    return _with_log_return(closes).withColumns(columns).drop("log_return")


def market_table(bars: DataFrame) -> DataFrame:
    """Compute the market table from the given bars without writing it."""
    return with_volatility(get_latest_closes(clean_bars(bars))).select(
        *MARKET_SCHEMA.names
    )


def _build_initial_load(closes: DataFrame) -> DataFrame:
    return with_volatility(closes).withColumns(
        {"change": F.lit("kept"), "changed_on": F.lit(None).cast("date")}
    )


def backfill_market(table: Table, bars: DataFrame) -> None:
    """Rebuild the stored table from ``bars``, leaving it unchanged if there are none."""
    counter = RowCounter(
        _build_initial_load(get_latest_closes(clean_bars(bars))),
        dropped=F.sum(F.col("bars") - 1),
    )
    table.replace_unless_empty(counter.rows)
    log.info(
        "Market backfill dropped %(dropped)d bars with a repeated ticker and day",
        counter.counts(),
    )


def load_market(table: Table, landing: Landing, run_date: date) -> None:
    """Merge all bars landed since the last load, including late-arriving bars of any age.

    A missing or unreadable table is rebuilt from all landed bars. The feed offset is committed with the rows.
    """
    is_readable = table.is_readable()
    feed_delta = FeedDelta(
        landing, "price_bars", table.notes().get("mark") if is_readable else None
    )
    notes = {
        "mark": feed_delta.mark(
            landing.through and landing.through + timedelta(days=1)
        ),
        "run_date": str(run_date),
    }
    closes = get_latest_closes(
        clean_bars(landing.table("price_bars").where(feed_delta.is_unsettled))
    )
    if not is_readable:
        table.replace(_build_initial_load(closes), notes)
        return
    closes = materialize(closes)
    if start_date := closes.agg(F.min("trade_date")).first()[0]:
        _merge_closes(table, closes, start_date, run_date, notes)


def is_loaded_past(table: Table, day: date) -> bool:
    """Return whether the table's last run date is after ``day``, using its latest trade date if none is recorded."""
    if last_run_date := _notes(table).get("run_date"):
        return date.fromisoformat(last_run_date) > day
    return table.is_readable() and (get_max_date(table) or day) > day


def _notes(table: Table) -> dict:
    """Return the table's metadata, or an empty dict if its manifest is corrupt."""
    try:
        return table.notes()
    except ValueError:
        return {}


def apply_increment(
    table: Table,
    bars: DataFrame,
    run_date: date,
    historical_bars: DataFrame | None = None,
    notes: dict | None = None,
) -> None:
    """Merge the bars dated on or after the watermark minus a three-day overlap.

    A missing or unreadable table is first rebuilt from ``historical_bars``, so one corrupt file does not lose history.
    """
    if not table.is_readable():
        table.replace(
            _build_initial_load(
                get_latest_closes(
                    clean_bars(
                        bars.limit(0) if historical_bars is None else historical_bars
                    )
                )
            )
        )
    start_date = read_watermark(
        table, run_date, FIRST_LOAD_DAYS, known_readable=True
    ) - timedelta(days=OVERLAP_DAYS)
    _merge_closes(
        table,
        get_latest_closes(clean_bars(bars).where(F.col("trade_date") >= start_date)),
        start_date,
        run_date,
        notes,
    )


def _merge_closes(
    table: Table,
    updates: DataFrame,
    start_date: date,
    run_date: date,
    notes: dict | None = None,
) -> None:
    """Upsert closes from ``start_date`` onward and recompute the affected rolling volatilities."""
    stored = read_open_months(table, start_date)
    lookback_rows = read_lookback_rows(
        table,
        start_date,
        stored.select("ticker").union(updates.select("ticker")),
        max(WINDOWS),
    )
    joined = stored.join(
        updates.withColumnRenamed("close_price", "new_close"),
        list(TICKER_DAY_KEY),
        "full",
    )
    has_update = F.col("bars").isNotNull()
    change_type = (
        F.when(F.col("change").isNull(), "inserted")
        .when(has_update, "replaced")
        .otherwise(F.col("change"))
    )
    merged = joined.withColumns(
        {
            "close_price": F.when(has_update, F.col("new_close")).otherwise(
                F.col("close_price")
            ),
            "change": change_type,
            "changed_on": F.when(has_update, F.lit(run_date)).otherwise(
                F.col("changed_on")
            ),
        }
    )
    overwrite_open_months(
        table, with_volatility(union_all([lookback_rows, merged])), start_date, notes
    )


def market_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the market table from all landed price bars."""
    table = Warehouse(spark, output_dir).market
    backfill_market(table, Landing(spark, input_dir).table("price_bars"))
    return table.read().select(*MARKET_SCHEMA.names)


def market_incremental_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.INCREMENT_DATE,
) -> DataFrame:
    """Merge bars fetched on or after ``run_date`` into the market table and return each row with its change type.

    A missing or unreadable table is first backfilled from the bars fetched earlier.
    """
    table = Warehouse(spark, output_dir).market
    landing = Landing(spark, input_dir)
    bars = landing.table("price_bars")
    is_new = F.col("fetched_at") >= F.lit(run_date).cast("timestamp_ntz")
    # Reuse an earlier increment's offset: all bars with a lower ID were fetched before its run date, and so before this one.
    last_run_date, offset = _notes(table).get("increment", (None, None))
    feed_delta = FeedDelta(
        landing,
        "price_bars",
        offset if last_run_date and last_run_date <= str(run_date) else None,
    )
    notes = {"increment": [str(run_date), feed_delta.mark(run_date)]}
    apply_increment(
        table,
        bars.where(feed_delta.is_unsettled & is_new),
        run_date,
        bars.where(~is_new),
        notes,
    )
    change_type = F.when(F.col("changed_on") == run_date, F.col("change")).otherwise(
        "kept"
    )
    return table.read().select(*MARKET_SCHEMA.names, change_type.alias("change"))


def rolling_price_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each ticker's daily log return and the moving averages of its close over 7, 14 and 21 trading days."""
    closes = get_latest_closes(
        clean_bars(Landing(spark, input_dir).table("price_bars"))
    )
    means = [
        rolling_mean("close_price", ["ticker"], "trade_date", days).alias(
            f"close_ma{days}d"
        )
        for days in WINDOWS
    ]
    return _with_log_return(closes).select(*TICKER_DAY_KEY, "log_return", *means)
