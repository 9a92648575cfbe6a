"""Shared scratch space and common SparkSession and DataFrame helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")
_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            root = tempfile.mkdtemp(prefix="foreshock-")
        if urlparse(root).path.rstrip("/") + "/" not in f"{sc.getCheckpointDir()}/":
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory, so that the result survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .limit(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow embeds them in the plan, so no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Result]],
    max_workers: int = 8,
    pool: str | None = None,
) -> list[Result]:
    """Submit independent Spark jobs concurrently to make use of otherwise idle cores.

    Under Spark's fair scheduler, jobs in ``pool`` get their share of the cores regardless of other pools' backlogs.
    """

    def run_job(job: Callable[[], Result]) -> Result:
        if pool:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
        return job()

    with ThreadPoolExecutor(max_workers) as executor:
        # Wrap each job separately: a wrapper holds one copy of Spark's local properties, which threads must not share.
        futures = [
            executor.submit(inheritable_thread_target(spark)(run_job), job)
            for job in jobs
        ]
        return [future.result() for future in futures]
