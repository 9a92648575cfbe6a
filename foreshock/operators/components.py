"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.functions.columns import explode_rows
from foreshock.operators.joins import fits_broadcast, salted_join
from foreshock.workspace import materialize


def connected_components(
    links_df: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    Components are computed separately per ``group_cols``. Paths shrink geometrically, so the number of iterations is
    logarithmic in path length. A node's neighbours are aggregated to their minimum rather than collected.
    """
    endpoints = [
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    ]
    edges_df = materialize(
        links_df.where(F.col(src_col) != F.col(dst_col)).select(*group_cols, *endpoints)
    )
    # Iterations never add edges, so one size check covers all of them.
    can_broadcast = fits_broadcast(edges_df)

    def with_min_neighbour(df: DataFrame, endpoint_col: str) -> DataFrame:
        """Add ``least``, the minimum of the neighbours smaller than each edge's ``endpoint_col`` node."""
        min_neighbour_df = df.groupBy(*group_cols, F.col("node").alias("_end")).agg(
            F.min("root").alias("least")
        )
        keyed_df = df.withColumn("_end", F.col(endpoint_col))
        join_keys = [*group_cols, "_end"]
        return (
            keyed_df.join(F.broadcast(min_neighbour_df), join_keys, "left")
            if can_broadcast
            else salted_join(keyed_df, min_neighbour_df, join_keys, "left")
        )

    while not _is_star_forest(edges_df, group_cols):
        large_star_df = with_min_neighbour(edges_df, "root").select(
            *group_cols, "node", F.coalesce("least", "root").alias("root")
        )
        small_star_df = with_min_neighbour(
            materialize(large_star_df.distinct()), "node"
        )
        child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        edges_df = materialize(
            small_star_df.select(
                *group_cols, child_node.alias("node"), F.col("least").alias("root")
            ).distinct()
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.select(
        *group_cols,
        explode_rows(
            {"end": F.col("node"), "points": True},
            {"end": F.col("root"), "points": False},
        )
    )
    degrees_df = endpoints_df.groupBy(*group_cols, "end").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("unsettled")
    )
    return degrees_df.agg(F.count_if("unsettled")).first()[0] == 0
