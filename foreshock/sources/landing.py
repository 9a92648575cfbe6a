"""The landing zone for raw feeds, with one ``<table>.parquet`` file or directory per feed."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.schemas import ARRIVAL_TIME_COLUMNS, LANDING_SCHEMAS
from foreshock.sources.guard import (
    conform_to_schema,
    lowercase_columns,
    try_read_parquet,
    read_guarded,
)
from foreshock.stores.files import Location

TableSource = DataFrame | str | None

_MIN_BYTES_PER_TASK = 64 * 2**10


class Landing:
    """Reader for landed tables. Tables listed in ``optional`` read as empty, with a warning, if missing or invalid.

    If ``through`` is set, raw feeds are read as of the end of that day. ``given`` maps table names to DataFrames or
    Parquet paths that override the landed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        optional: Collection[str] = (),
        through: date | None = None,
        given: Mapping[str, TableSource] | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self.optional = optional
        self.through = through
        self._given = {
            name: conform_to_schema(
                source if isinstance(source, DataFrame) else spark.read.parquet(source),
                LANDING_SCHEMAS[name],
            )
            for name, source in (given or {}).items()
            if source is not None
        }

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.arrived(name, self.whole_table(name))

    def arrived(self, name: str, df: DataFrame) -> DataFrame:
        """Filter out rows of the table ``name`` that arrived after ``through``."""
        if self.through is None or name not in ARRIVAL_TIME_COLUMNS:
            return df
        return df.where(
            F.coalesce(
                F.col(ARRIVAL_TIME_COLUMNS[name]).cast("date") <= self.through,
                F.lit(True),
            )
        )

    def whole_table(self, name: str) -> DataFrame:
        """Like ``table``, but ignore the ``through`` cutoff."""
        if name in self._given:
            return self._given[name]
        path = self.location(name).path
        if name in self.optional:
            return read_guarded(self.spark, [path], LANDING_SCHEMAS[name]).rows
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(path)

    def if_usable(self, name: str) -> DataFrame | None:
        """Read the table with its declared schema. Warn and return None if it is missing, unreadable or incomplete."""
        if name in self._given:
            return self.table(name)
        df, usable = read_guarded(
            self.spark, [self.location(name).path], LANDING_SCHEMAS[name]
        )
        return self.arrived(name, df) if usable else None

    def as_written(self, name: str) -> DataFrame:
        """Read the table with an inferred schema for validation; a declared schema would null-fill missing columns."""
        return lowercase_columns(self.spark.read.parquet(self.location(name).path))

    def as_found(self, name: str) -> DataFrame | None:
        """Like ``as_written``, but return None if the table is missing or unreadable."""
        return try_read_parquet(self.spark, [self.location(name).path])

    def spread(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Repartition the table, or ``df`` read from it, to parallelise expensive parsing.

        A scan cannot split a row group, so a single file with few row groups would leave most cores idle. Any other
        table keeps its scan partitioning.
        """
        df = self.table(name) if df is None else df
        source = self.location(name)
        if not source.is_file() or not df.inputFiles():
            return df
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            source.size_bytes() // _MIN_BYTES_PER_TASK,
        )
        return (
            df.repartition(num_partitions)
            if num_partitions > 2 * source.row_groups()
            else df
        )
