"""Duplicate business key reporting and deduplication."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.operators.dedup import find_duplicate_keys
from foreshock.operators.joins import SkewSafeLookup
from foreshock.plans.quality.gates import ValidationFailed
from foreshock.sources.landing import Landing
from foreshock.sources.notices import event_date
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import run_concurrently, materialize, union_all

# Maps each table to its date column and the value column that may differ between duplicates.
_DATE_AND_VALUE_COLUMNS = {
    "price_bars": ("bar_time", "close_price"),
    "prediction_log": ("prediction_date", "score"),
    "confirmed_layoffs": ("event_date", "employees_affected"),
}


def duplicate_keys_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate (ticker, date) keys in prices, predictions and labels, with their distinct value counts."""
    landing = Landing(spark, input_dir)

    def find_duplicates(name: str, date_column: str, value_column: str) -> DataFrame:
        keyed_df = landing.table(name).dropna(subset=["ticker", date_column])
        value_counts_df = keyed_df.groupBy(
            "ticker", F.col(date_column).cast("date").alias("key_date"), value_column
        ).count()
        key_counts_df = value_counts_df.groupBy("ticker", "key_date").agg(
            F.sum("count").alias("copies"), F.count("*").alias("distinct_values")
        )
        return key_counts_df.where(F.col("copies") > 1).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        find_duplicates(name, *columns)
        for name, columns in _DATE_AND_VALUE_COLUMNS.items()
    )


def enforce_unique_key(
    warehouse: Warehouse, name: str, rows: DataFrame, key: Sequence[Column], row_id: str
) -> DataFrame:
    """Deduplicate into ``cleaned_<name>``, keeping the highest id per fully non-null key; return the dropped ids."""
    key_columns = {f"_key{index}": column for index, column in enumerate(key)}
    key_names = list(key_columns)
    keyed_df = rows.withColumns(key_columns)
    key_counts_df = (
        keyed_df.dropna(subset=key_names)
        .groupBy(*key_names)
        .agg(F.max(row_id).alias("kept_id"), F.count("*").alias("copies"))
    )
    duplicate_keys_df = materialize(
        key_counts_df.where(F.col("copies") > 1).drop("copies")
    )
    joined_df = SkewSafeLookup(duplicate_keys_df, key_names).join(keyed_df, "left")
    is_superseded = F.coalesce(F.col(row_id) < F.col("kept_id"), F.lit(False))

    deduplicated_df = warehouse.save(
        f"cleaned_{name}", joined_df.where(~is_superseded).select(*rows.columns)
    )
    if duplicate_count := find_duplicate_keys(
        deduplicated_df.withColumns(key_columns), key_names
    ).count():
        raise ValidationFailed(f"{duplicate_count} keys of {name} are still repeated")
    return joined_df.where(is_superseded).select(
        F.lit(name).alias("table_name"), F.col(row_id).alias("deleted_id"), "kept_id"
    )


def unique_key_migration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the prediction and notice logs deduplicated on their unique keys; return the dropped ids."""
    landing = Landing(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    key_specs = {
        "prediction_log": (
            [F.col("ticker"), F.col("prediction_date")],
            "prediction_id",
        ),
        "layoff_notices": (
            [F.col("company"), F.col("state_code"), event_date()],
            "notice_id",
        ),
    }
    jobs = [
        partial(enforce_unique_key, warehouse, name, landing.table(name), *spec)
        for name, spec in key_specs.items()
    ]
    return union_all(run_concurrently(spark, jobs))
