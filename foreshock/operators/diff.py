"""Value-level diff between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_ROW = "row"


def diff_values(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return one row per change: ``keys``, ``column_name``, ``change``, and ``old_value`` and ``new_value`` as doubles.

    A value is 'filled' if it was null, 'cleared' if it became null, and 'revised' if it changed by more than
    ``tolerance``. A key missing from one side yields a single ``WHOLE_ROW`` record marked 'added' or 'removed'. Keys
    must be unique on each side, so the join has no skew. NaN equals NaN, and key matching is null-safe.

    The inputs are compared in a single full outer join of whole rows, and only the rows that differ are unpivoted.
    """

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        values = F.array(*[F.col(column).cast("double") for column in value_cols])
        return df.select(F.struct(*keys).alias("key"), values.alias(alias))

    def build_entry(name: str, old_value: Column, new_value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    old_values = F.col("old")
    new_values = F.col("new")
    null_double = F.lit(None).cast("double")
    changed_rows_df = (
        pack_rows(old_df, "old")
        .join(pack_rows(new_df, "new"), "key", "full")
        .where(~old_values.eqNullSafe(new_values))
    )
    row_change = F.when(old_values.isNull(), "added").when(
        new_values.isNull(), "removed"
    )
    column_entries = F.array(
        *[
            build_entry(name, old_values[i], new_values[i])
            for i, name in enumerate(value_cols)
        ]
    )
    entries = F.when(row_change.isNull(), column_entries).otherwise(
        F.array(build_entry(WHOLE_ROW, null_double, null_double))
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    value_change = F.when(old_value.isNull(), "filled").when(
        new_value.isNull(), "cleared"
    )
    value_change = F.when(
        ~old_value.eqNullSafe(new_value),
        value_change.when(F.abs(new_value - old_value) > tolerance, "revised"),
    )
    unpivoted_df = changed_rows_df.select(
        "key.*", row_change.alias("change"), F.inline(entries)
    )
    changes_df = unpivoted_df.select(
        *keys,
        "column_name",
        F.coalesce("change", value_change).alias("change"),
        old_value,
        new_value
    )
    return changes_df.dropna(subset=["change"])
