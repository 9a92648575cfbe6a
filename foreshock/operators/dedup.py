"""Deduplication and upserts by key. These use aggregations, so a hot key's duplicates collapse before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.functions.columns import any_of

_MIN_ID = -(2**63)
_COPIES_PER_CHUNK = 10_000


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, preserving any null values in that row."""
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    latest_values = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``, replacing whole rows. Keys must be unique within each input."""
    combined_df = existing_df.select(
        *updates_df.columns, F.lit(0).alias("_layer")
    ).unionByName(updates_df.withColumn("_layer", F.lit(1)))
    return deduplicate_latest(combined_df, keys, "_layer").drop("_layer")


def upsert(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    refresh: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df`` in order of ``sequence_col``, whose values must be unique.

    Rows with new keys are inserted whole. For existing keys, only the ``refresh`` columns are overwritten, even with
    nulls. As with a SQL unique constraint, a key containing a null never conflicts. Reapplying a batch is idempotent.
    """
    combined_df = existing_df.withColumn("_step", F.lit(_MIN_ID)).unionByName(
        updates_df.withColumn("_step", F.col(sequence_col))
    )
    null_key_group = F.when(
        any_of(F.col(key).isNull() for key in keys), F.col(sequence_col)
    )
    agg_exprs = [
        (F.max_by if name in refresh else F.min_by)(name, "_step").alias(name)
        for name in existing_df.columns
        if name not in keys
    ]
    return (
        combined_df.groupBy(*keys, null_key_group)
        .agg(*agg_exprs)
        .select(*existing_df.columns)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count as ``copies``. Keys containing nulls are ignored."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are split into chunks and distributed across tasks."""
    output_cols = [name for name in df.columns if name != count_col]
    chunk_starts = F.sequence(
        F.lit(1).cast("long"), F.col(count_col), F.lit(_COPIES_PER_CHUNK).cast("long")
    )
    chunks_df = (
        df.where(F.col(count_col) > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(*output_cols, "_start")
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + _COPIES_PER_CHUNK - 1, count_col)
    )
    return chunks_df.select(*output_cols, F.explode(copy_indices)).select(*output_cols)
