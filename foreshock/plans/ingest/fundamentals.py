"""Load the fundamentals table: three financial ratios per ticker and fiscal quarter."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.operators.tally import RowCounter
from foreshock.operators.temporal import forward_fill_daily
from foreshock.schemas import DATE, DOUBLE, INT, LONG, RATIO_FEATURES, STRING, schema_of
from foreshock.sources.landing import Landing
from foreshock.sources.statements import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    RATIOS,
    REPORT_KEY,
    STATEMENT_FIELDS,
    flatten_reports,
)
from foreshock.stores.history import IncrementalBatch
from foreshock.stores.progress import LOAD_BATCHES
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import materialize

log = logging.getLogger(__name__)

_AMOUNT_FIELDS = dict.fromkeys((*STATEMENT_FIELDS, *RATIO_FEATURES), DOUBLE)
REPORTS_SCHEMA = schema_of(
    response_id=LONG,
    report_no=INT,
    ticker=STRING,
    report_kind=STRING,
    fiscal_date=DATE,
    **_AMOUNT_FIELDS
)


def _arrival_order() -> Column:
    return F.struct("response_id", "report_no")


def compute_quarterly_ratios(reports: DataFrame) -> DataFrame:
    """Compute ratios from the latest version of each quarter's statements.

    The second vendor's precomputed ratios are used only for tickers without any balance sheet, so that a ticker's
    history never mixes two definitions.
    """

    def latest_report(kind: str, *values: Column | str) -> Column:
        return F.max_by(
            F.struct(*values), F.when(F.col("report_kind") == kind, _arrival_order())
        ).alias(kind)

    quarters = (
        reports.dropna(subset=["ticker", "fiscal_date"])
        .groupBy("ticker", "fiscal_date")
        .agg(
            latest_report(
                BALANCE_SHEET,
                F.try_divide("long_term_debt", "equity").alias("debt_to_equity"),
                F.try_divide("current_assets", "current_liabilities").alias(
                    "current_ratio"
                ),
            ),
            latest_report(
                INCOME_STATEMENT,
                F.try_divide("net_income", "revenue").alias("profit_margin"),
            ),
            latest_report(RATIOS, *RATIO_FEATURES),
        )
    )
    has_statements = F.bool_or(F.col(BALANCE_SHEET).isNotNull()).over(
        Window.partitionBy("ticker")
    )
    computed_ratios = F.col(BALANCE_SHEET).withField(
        "profit_margin", F.col(INCOME_STATEMENT)["profit_margin"]
    )
    selected_ratios = F.when(
        has_statements, computed_ratios.withField("provider", F.lit("statements"))
    ).otherwise(F.col(RATIOS).withField("provider", F.lit("ratios")))
    return (
        quarters.withColumn("chosen", selected_ratios)
        .dropna(subset=["chosen"])
        .select("ticker", "fiscal_date", "chosen.*")
    )


def fundamentals_table(landing: Landing) -> DataFrame:
    """Compute fundamentals from all landed responses without writing them."""
    return compute_quarterly_ratios(
        flatten_reports(landing.spread("statement_responses"))
    )


def get_parsed_reports_table(warehouse: Warehouse) -> Table:
    """Return the table of reports parsed from vendor responses. Duplicate reports do not affect the ratios."""
    return warehouse.table("statement_reports", REPORTS_SCHEMA)


def load_fundamentals(
    warehouse: Warehouse,
    responses: DataFrame,
    run_date: date,
    waves: int = LOAD_BATCHES,
    afresh: bool = True,
    notes: dict | None = None,
) -> None:
    """Parse the responses in batches, then overwrite the stored ratios.

    If ``afresh`` is False, previously parsed reports are included. A same-day restart skips completed tickers and
    keeps their reports. Responses that have since landed for those tickers stay unread, so a restart does not commit
    the feed offset in ``notes``.
    """
    reports_table = get_parsed_reports_table(warehouse)
    progress = warehouse.progress("fundamentals")
    is_restart = progress.finished(run_date) is not None and reports_table.is_readable()
    if not is_restart:
        progress.clear()
        if afresh:
            reports_table.clear()
    skipped_count = 0
    for batch in progress.in_waves(responses, "ticker", run_date, waves):
        is_unusable = F.col("report_no").isNull() | (
            F.col("ticker").isNull() & (F.col("report_no") == 1)
        )
        counter = RowCounter(flatten_reports(batch), unusable=F.count_if(is_unusable))
        reports_table.append(counter.rows.dropna(subset=list(REPORT_KEY)))
        skipped_count += counter.counts()["unusable"]
    if skipped_count:
        log.warning(
            "Skipped %d statement responses without a ticker or without reports",
            skipped_count,
        )
    if notes and not is_restart:
        reports_table.annotate(notes)
    warehouse.fundamentals.replace(compute_quarterly_ratios(reports_table.read()))
    progress.clear()


def update_fundamentals(warehouse: Warehouse, landing: Landing, run_date: date) -> None:
    """Incrementally update the stored ratios, parsing only the responses landed since the last update."""
    increment = IncrementalBatch(
        get_parsed_reports_table(warehouse), landing, "statement_responses"
    )
    responses = (
        landing.spread("statement_responses", increment.rows)
        if increment.is_whole
        else increment.rows
    )
    load_fundamentals(
        warehouse,
        responses,
        run_date,
        LOAD_BATCHES if increment.is_whole else 1,
        increment.is_whole,
        increment.notes,
    )


def fundamentals_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    waves: int = LOAD_BATCHES,
) -> DataFrame:
    """Build the fundamentals table from the landed vendor responses."""
    warehouse = Warehouse(spark, output_dir)
    load_fundamentals(
        warehouse,
        Landing(spark, input_dir).spread("statement_responses"),
        run_date,
        waves,
    )
    return warehouse.fundamentals.read()


def statement_reports_flatten(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all landed balance sheets and income statements, flagging the current version for each quarter."""
    responses = Landing(spark, input_dir).spread("statement_responses")
    statements = flatten_reports(
        responses.where(F.col("report_kind").isin(BALANCE_SHEET, INCOME_STATEMENT))
    )
    columns = ["response_id", "report_no", *REPORT_KEY, *STATEMENT_FIELDS]
    reports = materialize(statements.dropna(subset=["report_no"]).select(*columns))
    latest = (
        reports.dropna(subset=list(REPORT_KEY))
        .groupBy(*REPORT_KEY)
        .agg(F.max(_arrival_order()).alias("arrival"))
    )
    # Join on the report ID rather than the quarter to avoid a skewed join key.
    flagged = reports.join(
        latest.select("arrival.*", F.lit(True).alias("is_current")), columns[:2], "left"
    )
    return flagged.fillna({"is_current": False})


def fundamentals_forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill each ticker's ratios to every calendar day between its first and last report."""
    return forward_fill_daily(
        fundamentals_table(Landing(spark, input_dir)).drop("provider"),
        ["ticker"],
        "fiscal_date",
    )
