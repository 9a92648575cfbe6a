"""Diffs between feature matrix versions, showing revisions from corrections, restatements and late-arriving notices."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.operators.diff import diff_values
from foreshock.plans.features.matrix import feature_matrix
from foreshock.plans.features.staging import Sources
from foreshock.plans.quality.gates import add_missing_columns
from foreshock.plans.sentiment.daily import TEXT_SOURCES
from foreshock.schemas import FEATURES, MATRIX_SCHEMA
from foreshock.sources.landing import Landing
from foreshock.sources.prices import TICKER_DAY_KEY
from foreshock.specs import build_spec_query
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import run_concurrently, materialize

# Well above the floating-point error caused by a different summation order.
TOLERANCE = 1e-6

_DEFAULT_MATRICES = {
    "old_matrix": build_spec_query("feature_matrix", defaults.PREVIOUS_RUN_DATE),
    "new_matrix": build_spec_query("feature_matrix", defaults.RUN_DATE),
}
MATRIX_CHANGES_SQL = build_spec_query("matrix_changes", **_DEFAULT_MATRICES)
REVISION_SUMMARY_SQL = build_spec_query("revision_summary", **_DEFAULT_MATRICES)


def compare_snapshots(
    spark: SparkSession,
    output_dir: str,
    old_version: str,
    new_version: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the rows and values that differ between two feature store versions, reading only those versions.

    A feature missing from a version is treated as null in that version.
    """
    store = Warehouse(spark, output_dir).features
    old_df, new_df = (
        add_missing_columns(store.read_version(version), MATRIX_SCHEMA)
        for version in (old_version, new_version)
    )
    return diff_values(old_df, new_df, TICKER_DAY_KEY, (*FEATURES, "label"), tolerance)


def snapshot_diff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    old_day: date = defaults.PREVIOUS_RUN_DATE,
    new_day: date = defaults.RUN_DATE,
) -> DataFrame:
    """Publish a matrix for each of two dates, using only the data that had arrived by then, and diff their values.

    An existing store's current matrix and baseline are left unchanged.
    """
    warehouse = Warehouse(spark, output_dir)

    def build_matrix_as_of(day: date) -> DataFrame:
        return materialize(
            feature_matrix(
                Sources.from_landing(
                    Landing(spark, input_dir, TEXT_SOURCES, through=day)
                )
            )
        )

    days = sorted({old_day, new_day})
    matrices = run_concurrently(
        spark, [partial(build_matrix_as_of, day) for day in days]
    )
    version_ids = {
        day: warehouse.features.publish(matrix, day, make_current=False).version_id
        for day, matrix in zip(days, matrices, strict=True)
    }
    return compare_snapshots(
        spark, warehouse.folder.path, version_ids[old_day], version_ids[new_day]
    )


def summarise_revisions(changes: DataFrame) -> DataFrame:
    """Aggregate changes by column and change type into value and ticker counts, date range and largest revision."""
    return changes.groupBy("column_name", "change").agg(
        F.count("*").alias("changed_values"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.max(F.abs(F.col("new_value") - F.col("old_value"))).alias("largest_revision"),
    )


def revision_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    old_day: date = defaults.PREVIOUS_RUN_DATE,
    new_day: date = defaults.RUN_DATE,
) -> DataFrame:
    """Summarise which features late-arriving data revised between two dates, and how far back.

    Revised values are unreliable in a backtest.
    """
    return summarise_revisions(
        snapshot_diff(spark, input_dir, output_dir, old_day, new_day)
    )
