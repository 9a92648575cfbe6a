"""Progress checkpoints that let an interrupted run resume.

A checkpoint is valid only for its run date, so yesterday's partial run cannot cause today's work to be skipped.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.operators.joins import SkewSafeLookup
from foreshock.schemas import STRING, schema_of
from foreshock.stores.files import Journal, Location
from foreshock.stores.table import Table
from foreshock.workspace import new_scratch_path

log = logging.getLogger(__name__)

LOAD_BATCHES = 3


class ProgressTracker:
    """Track the items, such as tickers or states, that a load has completed. The item count can grow with the data."""

    def __init__(self, folder: Location):
        self.table = Table(folder, schema_of(item=STRING))

    def finished(self, run_date: date) -> DataFrame | None:
        """Return the items completed on ``run_date``, or None if the checkpoint is missing, unreadable or for another date."""
        if not self.table.exists():
            return None
        if not self.table.is_readable():
            log.warning(
                "The progress record %s is unreadable; starting afresh",
                self.table.folder.path,
            )
            return None
        return (
            self.table.read().distinct()
            if self.table.notes().get("run_date") == run_date.isoformat()
            else None
        )

    def mark(self, df: DataFrame, item_col: str, run_date: date) -> DataFrame:
        """Add a boolean ``finished`` column indicating whether each row's item is complete."""
        finished_df = self.finished(run_date)
        if finished_df is None:
            return df.withColumn("finished", F.lit(False))
        flags_df = finished_df.select(
            F.col("item").alias(item_col), F.lit(True).alias("finished")
        )
        return (
            SkewSafeLookup(flags_df, [item_col])
            .join(df, "left")
            .fillna({"finished": False})
        )

    def pending(self, df: DataFrame, item_col: str, run_date: date) -> DataFrame:
        """Return the rows whose item is not yet complete."""
        return (
            self.mark(df, item_col, run_date)
            .where(~F.col("finished"))
            .select(*df.columns)
        )

    def in_waves(
        self,
        df: DataFrame,
        item_col: str,
        run_date: date,
        num_batches: int = LOAD_BATCHES,
    ) -> Iterator[DataFrame]:
        """Yield the pending rows in batches, checkpointing each batch when the next is requested.

        An interruption loses at most one batch of work. Parquet readers cannot prune on the hash that assigns items
        to batches, so the input is scanned once and staged with one partition per batch. Each batch then reads only
        its own partition.
        """
        spark = df.sparkSession
        staging_dir = Location(spark, new_scratch_path(spark, "waves"))
        batched_df = self.pending(df, item_col, run_date).withColumn(
            "wave", F.pmod(F.xxhash64(item_col), F.lit(num_batches))
        )
        batched_df.write.partitionBy("wave").parquet(staging_dir.path)
        for partition_dir in staging_dir.children("wave=*"):
            batch_df = spark.read.schema(df.schema).parquet(partition_dir.path)
            yield batch_df
            self.record(batch_df.select(item_col), run_date)

    def record(self, items_df: DataFrame, run_date: date) -> None:
        """Add the values of a single-column DataFrame to the checkpoint for ``run_date``."""
        write = (
            self.table.replace if self.finished(run_date) is None else self.table.append
        )
        write(
            items_df.toDF("item").dropna().distinct(),
            notes={"run_date": run_date.isoformat()},
        )

    def clear(self) -> None:
        self.table.clear()


@dataclass(frozen=True)
class StageLog:
    """Track the names of the stages that a run has completed."""

    journal: Journal

    def finished(self, run_date: date) -> list[str]:
        try:
            state = self.journal.read()
        except ValueError:
            log.warning(
                "The stage log %s is unreadable; starting afresh",
                self.journal.folder.path,
            )
            return []
        return state["stages"] if state.get("run_date") == run_date.isoformat() else []

    def record(self, stage: str, run_date: date) -> None:
        self.reset([*self.finished(run_date), stage], run_date)

    def reset(self, finished_stages: Iterable[str], run_date: date) -> None:
        self.journal.write(
            {"run_date": run_date.isoformat(), "stages": list(finished_stages)}
        )

    def clear(self) -> None:
        self.journal.write({})
