"""Skew-safe equi-joins for a large table in which a few hot keys may account for most of the rows."""

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foreshock.schemas import INT, LONG, schema_of
from foreshock.workspace import get_shuffle_partitions, create_literal_df

ROWS_PER_SALT = 50_000

# Keys are counted in a fixed number of hash buckets. A bucket several times the average size indicates a hot key.
_BUCKETS = 2**14
_HOT_KEY_FACTOR = 4
_BYTES_PER_FIELD = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", setting).groups()
    return int(amount) * 1024 ** " kmgt".index(unit or " ")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows``, which must have a flat schema, fits within the session's broadcast threshold.

    The size is measured from the data because Spark's estimates are unreliable after an explode.
    """
    string_sizes = [
        F.octet_length(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    ]
    row_bytes = sum(
        (F.coalesce(size, F.lit(0)) for size in string_sizes),
        F.lit(_BYTES_PER_FIELD * len(rows.columns)),
    )
    ((total_bytes,),) = rows.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= _get_broadcast_threshold(rows.sparkSession)


class SkewSafeLookup:
    """A right-side lookup table for joins that must not send all left rows of a hot key to a single task.

    ``rows`` is scanned once to measure its size, so it should be cheap to re-read. If it fits, it is broadcast and the
    left side is not shuffled; otherwise the left side's hot keys are salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = rows
        self.keys = list(keys)

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows)

    def join(
        self, left: DataFrame, how: str = "inner", rows_per_piece: int = ROWS_PER_SALT
    ) -> DataFrame:
        """Join ``left`` to the lookup table with an inner, left, semi or anti join."""
        if self.is_small:
            return left.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(left, self.rows, self.keys, how, rows_per_piece)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_piece: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join by salting the hot keys of ``left`` and replicating the matching ``right`` rows for each salt value.

    Adaptive query execution also splits skewed joins, but not when a side reuses the partitioning of an aggregation,
    and it detects skew by input bytes rather than by matches. The salt is a row hash, so retries are deterministic.
    """
    spark = left.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    bucket_sizes = dict(left.groupBy(bucket).count().collect())
    threshold = max(
        rows_per_piece, _HOT_KEY_FACTOR * sum(bucket_sizes.values()) // _BUCKETS
    )
    max_salts = get_shuffle_partitions(spark)
    hot_buckets = [
        (bucket_id, min(math.ceil(size / threshold), max_salts))
        for bucket_id, size in bucket_sizes.items()
        if size > threshold
    ]
    if not hot_buckets:
        return left.join(right.hint("merge"), list(keys), how)
    salt_counts_df = create_literal_df(
        spark, hot_buckets, schema_of(_bucket=LONG, _pieces=INT)
    )
    num_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt_count(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bucket", bucket).join(
            F.broadcast(salt_counts_df), "_bucket", "left"
        )

    salt = F.pmod(F.xxhash64(*left.columns), num_salts).cast("int")
    salted_df = add_salt_count(left).select(*left.columns, salt.alias("_salt"))
    replicated_df = add_salt_count(right).select(
        *right.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
