"""Rolling statistics for time series with at most one row per entity and day. Window sizes are in rows, not days."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def _trailing_window(by: Sequence[str], order_by: str, window_size: int) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(1 - window_size, Window.currentRow)
    )


def log_return(price: str, by: Sequence[str], order_by: str) -> Column:
    """Return the log of the ratio of each price to the previous price, or null unless both are positive."""
    previous_price = F.lag(price).over(Window.partitionBy(*by).orderBy(order_by))
    return F.when(
        (F.col(price) > 0) & (previous_price > 0), F.ln(F.col(price) / previous_price)
    )


def rolling_mean(
    value: str, by: Sequence[str], order_by: str, window_size: int
) -> Column:
    """Return the mean of the non-null values in the last ``window_size`` rows; only one value is required."""
    return F.avg(value).over(_trailing_window(by, order_by, window_size))


def rolling_volatility(
    returns: str, by: Sequence[str], order_by: str, window_size: int
) -> Column:
    """Return the annualised sample standard deviation of the last ``window_size`` returns.

    The result is null unless at least half of them (rounded down, minimum two) are non-null.
    """
    window = _trailing_window(by, order_by, window_size)
    has_min_periods = F.count(returns).over(window) >= max(window_size // 2, 2)
    return F.when(
        has_min_periods,
        F.stddev_samp(returns).over(window) * math.sqrt(TRADING_DAYS_PER_YEAR),
    )


def get_trailing_rows(
    df: DataFrame, by: Sequence[str], order_by: str, num_rows: int
) -> DataFrame:
    """Return the latest ``num_rows`` rows per entity, which is all the history that subsequent windows need."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc(order_by))
    )
    return (
        df.withColumn("_age", recency_rank)
        .where(F.col("_age") <= num_rows)
        .drop("_age")
    )
