"""Time series alignment: as-of joins, forward fill and densification.

Every input must have at most one row per entity and day, so an entity's window size is bounded by the number of days
rather than its raw row count. Deduplicate with ``deduplicate_latest`` or ``distinct`` first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreshock.functions.columns import date_array
from foreshock.workspace import materialize, get_shuffle_partitions, union_all


@dataclass(frozen=True)
class AsOfSource:
    """The right side of an as-of join. Its rows take effect ``lag_days`` after the date in column ``on``.

    A date matches the latest row on or before it ('backward'), the earliest row on or after it ('forward'), or only a
    row on the same date ('exact').
    """

    rows: DataFrame
    on: str
    direction: Literal["backward", "forward", "exact"] = "backward"
    lag_days: int = 0

    def effective(self, by: Sequence[str]) -> Column:
        """Return the first date a row can match. For 'forward', that is the day after the previous row's lagged date."""
        lagged_date = F.date_add(self.on, self.lag_days)
        if self.direction != "forward":
            return lagged_date
        return F.date_add(
            F.lag(lagged_date).over(Window.partitionBy(*by).orderBy(self.on)), 1
        )

    def reaches(self, row: Column, as_of_date: Column) -> Column:
        """Return whether a row that has taken effect is still valid on ``as_of_date``."""
        lagged_date = F.date_add(row[self.on], self.lag_days)
        return {
            "backward": lagged_date <= as_of_date,
            "forward": lagged_date >= as_of_date,
            "exact": lagged_date == as_of_date,
        }[self.direction]


def partition_by_entity(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by entity key so that all series are co-partitioned and Spark can skip later shuffles."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *by)


def asof_join(
    spine: DataFrame, by: Sequence[str], on: str, *sources: AsOfSource
) -> DataFrame:
    """Join each spine row to its nearest row in each source, with nulls where there is no match.

    Whole rows are matched, so a null in the nearest row is not filled from another row. All inputs are unioned and
    sorted once per entity, which avoids the row explosion of a range join.
    """
    ordered_window = Window.partitionBy(*by).orderBy(
        F.asc_nulls_first("_day"), F.asc_nulls_first("_in_spine")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sources_by_alias = {f"_side{i}": source for i, source in enumerate(sources)}
    dfs = [
        partition_by_entity(spine, by).withColumns(
            {"_day": F.col(on), "_in_spine": F.lit(True)}
        )
    ]
    for alias, source in sources_by_alias.items():
        values = F.struct(*[name for name in source.rows.columns if name not in by])
        source_df = partition_by_entity(source.rows.dropna(subset=[*by, source.on]), by)
        dfs.append(
            source_df.select(
                *by, source.effective(by).alias("_day"), values.alias(alias)
            )
        )
    filled_df = union_all(dfs).withColumns(
        {
            alias: F.last(alias, ignorenulls=True).over(running_window)
            for alias in sources_by_alias
        }
    )
    valid_matches = {
        alias: F.when(source.reaches(F.col(alias), F.col(on)), F.col(alias))
        for alias, source in sources_by_alias.items()
    }
    return (
        filled_df.where("_in_spine")
        .withColumns(valid_matches)
        .select(*spine.columns, *[f"{alias}.*" for alias in sources_by_alias])
    )


def asof_join_shared(
    spine: DataFrame, on: str, series: DataFrame, series_on: str, lag_days: int = 0
) -> DataFrame:
    """Run a backward as-of join against a series shared by all entities.

    An unpartitioned window would move the whole spine into one task. Instead, the series is forward-filled to at most
    one row per day and broadcast, so the spine is not shuffled.
    """
    daily_df = materialize(forward_fill_daily(series, [], series_on, "_day"))
    max_date = daily_df.agg(F.max("_day")).scalar()
    lookup_date = F.when(
        F.col(on).isNotNull(), F.least(F.date_sub(on, lag_days), max_date)
    )
    return (
        spine.withColumn("_day", lookup_date)
        .join(F.broadcast(daily_df), "_day", "left")
        .drop("_day")
    )


def forward_fill_daily(
    df: DataFrame, by: Sequence[str], on: str, date_col: str = "calendar_date"
) -> DataFrame:
    """Repeat each row for every day from its date until the entity's next row. The last row appears once."""
    end_date = F.date_sub(F.lead(on).over(Window.partitionBy(*by).orderBy(on)), 1)
    dated_df = (partition_by_entity(df, by) if by else df).dropna(subset=[on])
    intervals_df = dated_df.withColumn("_until", F.coalesce(end_date, F.col(on)))
    value_cols = [name for name in df.columns if name not in by]
    return intervals_df.select(
        *by, F.explode(F.sequence(on, "_until")).alias(date_col), *value_cols
    )


def densify_daily(
    entities: DataFrame, days: Sequence[date], on: str, measures: DataFrame
) -> DataFrame:
    """Return one row per entity and day with its summed ``measures``, filling days without data with 0.

    Only days with data are aggregated. Missing days are generated afterwards within each entity's partition, so no
    aggregation has to hold the full entity-by-day grid.
    """
    by, calendar = entities.columns, date_array(days)
    measure_cols = [name for name in measures.columns if name not in (*by, on)]
    listed_df = partition_by_entity(entities, by).withColumn("_listed", F.lit(True))
    is_listed = F.bool_or("_listed").alias("_listed")
    grouped = union_all([listed_df, partition_by_entity(measures, by)]).groupBy(*by, on)
    daily_totals_df = grouped.agg(
        is_listed, *[F.sum(name).alias(name) for name in measure_cols]
    )
    active_days = F.collect_list(
        F.when(F.array_contains(calendar, F.col(on)), F.struct(on, *measure_cols))
    )
    history_df = (
        daily_totals_df.groupBy(*by)
        .agg(is_listed, active_days.alias("_busy"))
        .where("_listed")
    )
    all_dates = F.concat(
        F.col("_busy")[on], F.array_except(calendar, F.col("_busy")[on])
    )
    grid_df = history_df.withColumn(on, all_dates).select(
        *by, F.inline(F.arrays_zip(on, "_busy"))
    )
    return grid_df.select(
        *by,
        on,
        *[
            F.coalesce(F.col("_busy")[name], F.lit(0)).alias(name)
            for name in measure_cols
        ],
    )


def collect_distinct_days(df: DataFrame, timestamp_col: str) -> list[date]:
    """Collect the distinct dates of ``timestamp_col``, ascending. The date range bounds the result, not the row count."""
    days_df = df.select(F.col(timestamp_col).cast("date")).dropna().distinct()
    return sorted(day for (day,) in days_df.collect())
