"""Row numbers and running totals over a global ordering, without moving all rows to a single partition.

Rows are range-partitioned into consecutive slices. Each slice is processed independently, and only its totals are
carried forward as offsets for later slices.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreshock.schemas import INT, LONG, schema_of
from foreshock.workspace import materialize, create_literal_df

_SLICE_COLUMN = "_slice"


def _assign_range_slices(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a slice ID that is non-decreasing in ``order``; tied rows share a slice.

    Spark resamples the range bounds on each evaluation, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order: Column, measures: Sequence[str]
) -> DataFrame:
    """Add ``running_<measure>`` and ``total_<measure>`` within each group of the non-null columns ``by``.

    ``df`` should be pre-aggregated to one row per group and ordering value, so that no value can skew a slice.
    """
    sliced_df = _assign_range_slices(df, *by, order)
    group_window = Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals_df = sliced_df.groupBy(*by, _SLICE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets_df = slice_totals_df.select(
        *by,
        _SLICE_COLUMN,
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(total_window).alias(f"total_{name}") for name in measures],
    )
    slice_window = Window.partitionBy(*by, _SLICE_COLUMN).orderBy(order)
    return sliced_df.join(offsets_df, [*by, _SLICE_COLUMN]).select(
        *df.columns,
        *[
            (F.col(f"_before_{name}") + F.sum(name).over(slice_window)).alias(
                f"running_{name}"
            )
            for name in measures
        ],
        *[f"total_{name}" for name in measures],
    )


def add_row_numbers(
    df: DataFrame, *order: Column | str, name: str = "position"
) -> DataFrame:
    """Add a 1-based global row number sorted by ``order``, which should have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced_df = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sorted(
        sliced_df.groupBy(_SLICE_COLUMN).agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in slice_stats), initial=1)
    offsets = [
        (slice_id, start - first_id)
        for (slice_id, first_id, _), start in zip(slice_stats, starts, strict=False)
    ]
    offsets_df = create_literal_df(
        df.sparkSession, offsets, schema_of(**{_SLICE_COLUMN: INT, "_shift": LONG})
    )
    joined_df = sliced_df.join(F.broadcast(offsets_df), _SLICE_COLUMN)
    return joined_df.select((F.col("_id") + F.col("_shift")).alias(name), *df.columns)


def build_batch_predicates(
    df: DataFrame, arrival_column: str, max_batches: int
) -> list[Column]:
    """Return predicates that split ``df`` into up to ``max_batches`` consecutive batches by a non-null ID or time.

    Each is a plain range filter, so Parquet statistics can prune on it. Rows that arrived together share a batch.
    """
    low, high = df.agg(F.min(arrival_column), F.max(arrival_column)).first()
    if low is None:
        return []
    data_type = df.schema[arrival_column].dataType
    boundaries = sorted(
        {low + (high - low) * step // max_batches for step in range(1, max_batches + 1)}
    )
    upper_bounds = [F.lit(str(boundary)).cast(data_type) for boundary in boundaries]
    arrival = F.col(arrival_column)
    return [
        arrival <= upper_bounds[0],
        *[
            (arrival > lower) & (arrival <= upper)
            for lower, upper in pairwise(upper_bounds)
        ],
    ]
