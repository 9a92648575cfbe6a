"""Defensive reads of sources that may be missing, corrupt or incomplete. Source files are never modified."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.stores.files import Location
from foreshock.workspace import create_empty_df

log = logging.getLogger(__name__)

# Only these errors indicate bad files. Others, such as a lost executor, must fail the job rather than read as empty.
_BAD_FILE_ERRORS = (
    "UNABLE_TO_INFER_SCHEMA",
    "CANNOT_READ_FILE_FOOTER",
    "CANNOT_MERGE_SCHEMAS",
    "PATH_NOT_FOUND",
    "ChecksumException",
)


class MissingColumns(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"missing columns: {', '.join(names)}")


class ReadResult(NamedTuple):
    rows: DataFrame
    usable: bool


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the ``required`` lowercase names that are missing from ``df``, ignoring the case of its columns."""
    present = {name.lower() for name in df.columns}
    return [name for name in required if name not in present]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types, matching names case-insensitively."""
    if missing := find_missing_columns(df, schema.names):
        raise MissingColumns(missing)
    return lowercase_columns(df).select(
        *[F.col(field.name).try_cast(field.dataType) for field in schema]
    )


def try_read_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """Read Parquet with an inferred schema and lowercase column names. Return None if any path is missing or unreadable."""
    if not all(Location(spark, path).exists() for path in paths):
        return None
    try:
        return lowercase_columns(
            spark.read.option("mergeSchema", "true").parquet(*paths)
        )
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _BAD_FILE_ERRORS):
            return None
        raise


def read_guarded(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> ReadResult:
    """Read a source and conform it to ``schema``. If it is unusable, log a warning and fall back to an empty DataFrame."""
    df = try_read_parquet(spark, paths)
    if df is None:
        reason = "missing or unreadable"
    elif missing := find_missing_columns(df, schema.names):
        reason = f"without {', '.join(missing)}"
    else:
        return ReadResult(conform_to_schema(df, schema), usable=True)
    log.warning("Source %s is %s; reading it as empty", paths[0], reason)
    return ReadResult(create_empty_df(spark, schema), usable=False)
