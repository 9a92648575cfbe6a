"""Declarative column-level data quality tests."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.columns import explode_rows
from foreshock.plans.quality.gates import ValidationFailed
from foreshock.sources.landing import Landing
from foreshock.workspace import union_all

log = logging.getLogger(__name__)


class ColumnTest(NamedTuple):
    """A not-null test or, if ``accepted`` is given, an accepted-values test on the column's non-null values."""

    table: str
    column: str
    accepted: tuple | None = None

    @property
    def kind(self) -> str:
        return "not_null" if self.accepted is None else "accepted_values"

    def fails(self) -> Column:
        return (
            F.isnull(self.column)
            if self.accepted is None
            else ~F.col(self.column).isin(*self.accepted)
        )


def build_matrix_tests(table_name: str) -> tuple[ColumnTest, ...]:
    """Build the column tests for the feature matrix with the given table name."""
    not_null_tests = [
        ColumnTest(table_name, column)
        for column in ("ticker", "trade_date", "close_price", "label")
    ]
    return (*not_null_tests, ColumnTest(table_name, "label", accepted=(0, 1)))


LANDED_TESTS = (
    ColumnTest("price_bars", "ticker"),
    ColumnTest("price_bars", "bar_time"),
    ColumnTest("price_bars", "close_price"),
    ColumnTest("statement_responses", "ticker"),
    ColumnTest("confirmed_layoffs", "ticker"),
    ColumnTest("confirmed_layoffs", "event_date"),
    *build_matrix_tests("feature_archive"),
)


def run_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> DataFrame:
    """Return one row per test with its ``failures`` count. Each table is scanned once for all of its tests."""

    def run_table_tests(name: str) -> DataFrame:
        table_tests = [test for test in tests if test.table == name]
        failure_counts = F.array(
            *[F.count_if(test.fails()) for test in table_tests]
        ).alias("counts")
        result_rows = [
            {
                "table_name": name,
                "column_name": test.column,
                "test": test.kind,
                "rows_tested": F.col("rows"),
                "failures": F.col("counts")[index],
            }
            for index, test in enumerate(table_tests)
        ]
        return (
            tables[name]
            .agg(F.count("*").alias("rows"), failure_counts)
            .select(explode_rows(*result_rows))
        )

    results_df = union_all(
        run_table_tests(name) for name in dict.fromkeys(test.table for test in tests)
    )
    return results_df.withColumn("passed", F.col("failures") == 0)


def report_failures(results_df: DataFrame, strict: bool) -> list[str]:
    """Log a warning for each failed test and return the messages. With ``strict``, raise if any test failed."""
    failures = [
        f"{row.test} fails on {row.failures} rows of {row.table_name}.{row.column_name}"
        for row in results_df.where(~F.col("passed")).collect()
    ]
    for failure in failures:
        log.warning("Column test %s", failure)
    if failures and strict:
        raise ValidationFailed("; ".join(failures))
    return failures


def check_matrix_columns(matrix_df: DataFrame, strict: bool = False) -> list[str]:
    """Run the column tests on a feature matrix, then report and return the failures."""
    return report_failures(
        run_tests({"matrix": matrix_df}, build_matrix_tests("matrix")), strict
    )


def column_tests(
    spark: SparkSession,
    input_dir: str,
    tests: Sequence[ColumnTest] = LANDED_TESTS,
    strict: bool = False,
) -> DataFrame:
    """Run not-null and accepted-values tests on the landing tables. With ``strict``, raise if any test fails."""
    landing = Landing(spark, input_dir)
    results_df = run_tests(
        {name: landing.table(name) for name in {test.table for test in tests}}, tests
    )
    if strict:
        report_failures(results_df, strict)
    return results_df
