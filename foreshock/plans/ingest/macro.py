"""Load the macro table: one row per month with the latest revision of five labour series."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.operators.tally import RowCounter
from foreshock.operators.temporal import forward_fill_daily
from foreshock.sources.labour import (
    parse_series_responses,
    extract_monthly_observations,
)
from foreshock.sources.landing import Landing
from foreshock.stores.history import IncrementalBatch
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps the publisher's series IDs to output column names.
SERIES_COLUMNS = {
    "UR_ALL": "unemployment_rate_total",
    "LR_ALL": "layoff_rate_total",
    "LR_TECH": "layoff_rate_tech",
    "LR_FIN": "layoff_rate_finance",
    "LR_RETAIL": "layoff_rate_retail",
}


def pivot_monthly_rates(parsed_responses: DataFrame) -> DataFrame:
    """Select the latest revision per series and month and pivot the series to columns, in a single aggregation."""
    observations = extract_monthly_observations(parsed_responses).where(
        F.col("series_id").isin(*SERIES_COLUMNS)
    )
    arrival_order = F.struct("response_id", "series_no", "point_no")
    rates = [
        F.max_by("value", F.when(F.col("series_id") == series_id, arrival_order)).alias(
            column
        )
        for series_id, column in SERIES_COLUMNS.items()
    ]
    return observations.groupBy("month_end").agg(*rates)


def build_macro_table(landing: Landing) -> DataFrame:
    """Compute monthly rates from all landed responses without writing them."""
    return pivot_monthly_rates(parse_series_responses(landing.table("macro_responses")))


def load_macro(
    table: Table,
    responses: DataFrame,
    full_refresh: bool = True,
    notes: dict | None = None,
) -> None:
    """Write the macro table and log the number of failed and unreadable responses.

    If ``full_refresh`` is False, the responses are assumed to be newer than the stored rates and overwrite only the
    values they contain.
    """
    error_counts = {
        outcome: F.count_if(F.col("outcome") == outcome)
        for outcome in ("failed", "unreadable")
    }
    counter = RowCounter(parse_series_responses(responses), **error_counts)
    rates = pivot_monthly_rates(counter.rows)
    if not full_refresh:
        stored = table.read()
        merged_columns = [
            F.coalesce(rates[name], stored[name]).alias(name)
            for name in SERIES_COLUMNS.values()
        ]
        rates = rates.join(stored, "month_end", "full").select(
            "month_end", *merged_columns
        )
    table.replace(rates, notes)
    for outcome, count in counter.counts().items():
        if count:
            log.warning("Skipped %d %s macro responses", count, outcome)


def update_macro(table: Table, landing: Landing) -> None:
    """Incrementally update the stored rates, parsing only the responses landed since the last update."""
    increment = IncrementalBatch(table, landing, "macro_responses")
    load_macro(table, increment.rows, increment.is_whole, increment.notes)


def macro_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the macro table from the landed labour statistics."""
    table = Warehouse(spark, output_dir).macro
    load_macro(table, Landing(spark, input_dir).table("macro_responses"))
    return table.read()


def macro_forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill the monthly rates to every calendar day between the first and last month end."""
    return forward_fill_daily(
        build_macro_table(Landing(spark, input_dir)), [], "month_end"
    )
