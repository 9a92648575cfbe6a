"""Corpus table reader and Spark helpers shared by the corpus operators."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreshock.operators.joins import SkewSafeLookup
from foreshock.stores.files import Location
from foreshock.workspace import new_scratch_path

DOC_KEY_COLUMNS = ["_id", "_variant"]

_MIN_BYTES_PER_TASK = 128 * 2**10
_MAX_TASKS_PER_ROW_GROUP = 8
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_RANGE = 2**62
_CONF_LOCK = threading.Lock()
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches a run of ASCII letters, digits and non-ASCII characters in lowercased text.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``directory``.

    A scan cannot split a single file with one row group, so such a file is repartitioned according to its size.
    """
    source = Location(spark, str(directory)) / f"{name}.parquet"
    df = spark.read.parquet(source.path)
    if not source.is_file() or source.row_groups() > 1:
        return df
    num_partitions = min(
        _MAX_TASKS_PER_ROW_GROUP, source.size_bytes() // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df


def select_id_and_text(documents_df: DataFrame, whole_row: bool = False) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings.

    To avoid name collisions with an operator's columns, other input columns are dropped. With ``whole_row``, they are
    instead nested in a ``document`` struct, from which ``restore_input_columns`` rebuilds the row. The struct stores
    only a null flag for ``text``, to avoid duplicating it.
    """
    columns = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ]
    document_struct = (
        F.struct("*").withField("text", F.col("text").isNull()).alias("document")
    )
    return documents_df.select(*columns, *[document_struct] * whole_row)


def restore_input_columns(rows: DataFrame) -> DataFrame:
    """Rebuild the original input columns from the ``document`` struct and the ``text`` column."""
    text = F.when(~F.col("document.text"), F.col("text"))
    return rows.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def add_document_key(documents_df: DataFrame, whole_row: bool = False) -> DataFrame:
    """Apply ``select_id_and_text`` and add the non-null ``DOC_KEY_COLUMNS``.

    Two rows share a key only if both id and text are equal. Unlike a row number, a content-based key is stable across
    recomputation. If the ids are unique and non-null, ``_variant`` is a constant and costs nothing to store or shuffle.
    """
    df = select_id_and_text(documents_df, whole_row)
    is_null_id = F.col("doc_id").isNull()
    has_unique_ids = (
        df.groupBy("doc_id").count().where(is_null_id | (F.col("count") > 1)).count()
        == 0
    )
    variant = (
        F.lit(0).cast("long") if has_unique_ids else F.xxhash64(is_null_id, "text")
    )
    return df.withColumns({"_id": F.coalesce("doc_id", F.lit(0)), "_variant": variant})


def join_document_texts(
    results_df: DataFrame, keyed_documents_df: DataFrame
) -> DataFrame:
    """Join materialized results, unique on ``DOC_KEY_COLUMNS``, to their documents.

    If there are few results, a semi join filters the documents first so that unmatched text is not shuffled.
    """
    id_lookup = SkewSafeLookup(results_df.select("_id"), ["_id"])
    texts_df = (
        id_lookup.join(keyed_documents_df, "left_semi")
        if id_lookup.is_small
        else keyed_documents_df
    )
    return join_results(texts_df, results_df, "inner")


def join_results(
    keyed_documents_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Sort-merge join documents to their materialized results, which grow with the corpus and must not be broadcast.

    Without the hint, Spark would decide based on file size, which is misleading because repeated phrases and empty
    lists compress to almost nothing.
    """
    return keyed_documents_df.join(results_df.hint("merge"), DOC_KEY_COLUMNS, how)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def sample_per_label(rows: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows per label, adding a ``rank`` based on the hash column ``draw``.

    Rows are prefiltered using the label counts, so only about ``2 * max_rows`` rows per label are shuffled, however
    frequent the label is.
    """
    label_counts = SkewSafeLookup(
        stored(rows.groupBy(label_col).count(), "label-counts"), [label_col]
    )
    unit_hash = F.pmod("draw", F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    candidates_df = (
        label_counts.join(rows)
        .where(unit_hash * F.col("count") <= 2 * max_rows)
        .drop("count")
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(label_col).orderBy(unit_hash))
    )
    return ranked_df.where(F.col("rank") <= max_rows)


def extract_terms(text: Column) -> Column:
    """Tokenize text into words, dropping ASCII punctuation and lowercasing only the letters A to Z."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return F.regexp_extract_all(lowered, F.lit(_TERM_PATTERN), 0)


def stored(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read it back, releasing the upstream shuffle files."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, rather than at a later garbage collection."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # With concurrent callers, only the thread that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
