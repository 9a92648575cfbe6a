"""A short fingerprint of a table's content."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each hash is summed in three parts of this bit width, so the sums fit in a long for up to two trillion rows.
_PART_BITS = 22


def fingerprint(df: DataFrame) -> str:
    """Return an eight-digit hex checksum of the schema and rows, independent of their order and the file layout.

    Row hashes are summed, so each task emits only four numbers. Unlike XOR, a sum does not cancel out duplicate rows.
    """
    columns = sorted(df.columns)
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent null column undetected.
    row_hash = F.xxhash64(*columns, *[F.isnull(name) for name in columns])
    low, middle, high = (F.shiftright("hash", i * _PART_BITS) for i in range(3))
    parts = [
        low.bitwiseAND(2**_PART_BITS - 1),
        middle.bitwiseAND(2**_PART_BITS - 1),
        high,
    ]
    row_count, *part_sums = (
        df.select(row_hash.alias("hash")).agg(F.count("*"), *map(F.sum, parts)).first()
    )
    hash_sum = (
        sum(part_sum << i * _PART_BITS for i, part_sum in enumerate(part_sums))
        if row_count
        else None
    )
    return hashlib.sha256(
        f"{sorted(df.dtypes)}|{row_count}|{hash_sum}".encode()
    ).hexdigest()[:8]
