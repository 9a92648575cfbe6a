"""Parse quarterly financial statements from the two vendors' API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.functions.parsing import (
    parse_json_array,
    parse_json_records,
    parse_decimal,
    parse_iso_date,
    parse_json,
)

BALANCE_SHEET = "balance_sheet"
INCOME_STATEMENT = "income_statement"
RATIOS = "ratios"

# Map each output column to its vendor field name.
STATEMENT_FIELDS = {
    "current_assets": "totalCurrentAssets",
    "current_liabilities": "totalCurrentLiabilities",
    "long_term_debt": "longTermDebt",
    "equity": "totalShareholderEquity",
    "net_income": "netIncome",
    "revenue": "totalRevenue",
}
RATIO_FIELDS = {
    "debt_to_equity": "debtEquityRatio",
    "current_ratio": "currentRatio",
    "profit_margin": "netProfitMargin",
}

REPORT_KEY = ("ticker", "report_kind", "fiscal_date")


def _is_ratios_report() -> Column:
    return F.col("report_kind") == RATIOS


def _parse_reports() -> Column:
    body = F.col("body")
    fields = [
        "fiscalDateEnding",
        "date",
        *STATEMENT_FIELDS.values(),
        *RATIO_FIELDS.values(),
    ]
    return F.when(_is_ratios_report(), parse_json_records(body, fields)).otherwise(
        parse_json_records(body, fields, "quarterlyReports")
    )


def flatten_reports(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one typed row per report, numbered from 1 within each response.

    A response with no reports yields one row with a null ``report_no``, so it can be counted in the same pass.
    """
    metadata_cols = ["response_id", "ticker", "report_kind", "fetched_at"]
    report = F.col("report")
    date_text = F.when(_is_ratios_report(), report["date"]).otherwise(
        report["fiscalDateEnding"]
    )
    return responses_df.select(
        *metadata_cols, F.posexplode_outer(_parse_reports()).alias("index", "report")
    ).select(
        *metadata_cols,
        (F.col("index") + 1).alias("report_no"),
        parse_iso_date(date_text).alias("fiscal_date"),
        *[
            parse_decimal(report[field]).alias(name)
            for name, field in (STATEMENT_FIELDS | RATIO_FIELDS).items()
        ],
    )


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Count the ``reports`` in each response and classify it as 'loaded', 'empty' or 'unreadable'."""
    body = F.col("body")
    report_counts_df = responses_df.withColumn(
        "reports", F.coalesce(F.array_size(_parse_reports()), F.lit(0))
    )
    is_parseable = (
        parse_json(body, "struct<symbol: string>").isNotNull()
        | parse_json_array(body, "string").isNotNull()
    )
    outcome = (
        F.when(F.col("reports") > 0, "loaded")
        .when(is_parseable, "empty")
        .otherwise("unreadable")
    )
    return report_counts_df.select(
        "response_id",
        "ticker",
        "report_kind",
        "fetched_at",
        "reports",
        outcome.alias("outcome"),
    )


def get_completed_tickers(responses_df: DataFrame) -> DataFrame:
    """Return the tickers for which either vendor has responded to every request, regardless of response content."""
    kind_flags = [
        F.bool_or(F.col("report_kind") == kind).alias(kind)
        for kind in (BALANCE_SHEET, INCOME_STATEMENT, RATIOS)
    ]
    coverage_df = (
        responses_df.dropna(subset=["ticker"]).groupBy("ticker").agg(*kind_flags)
    )
    return coverage_df.where(
        F.col(RATIOS) | (F.col(BALANCE_SHEET) & F.col(INCOME_STATEMENT))
    ).select("ticker")
