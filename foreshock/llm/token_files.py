"""Read and write token files: a corpus's token ids in ascending ``doc_id`` order, encoded with Simple-8b.

A directory holds one file per ``shard`` of consecutive documents. Uncompressed Parquet is used only as a container, so
that any storage Spark can write to works and a failed task leaves no partial file. Each record is one document:
``shard``, ``doc_id``, ``offset`` (token offset within the shard), ``n_tokens``, and the binary ``words``, ``blocks``
and ``escapes`` columns documented in ``simple8b``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreshock.llm import simple8b
from foreshock.llm.batches import (
    Batches,
    Ragged,
    split_batches,
    map_batches,
    map_chunks,
)
from foreshock.llm.corpus import select_id_and_text, stored
from foreshock.llm.tokenizing import tokenize_texts
from foreshock.operators.joins import SkewSafeLookup

RECORD_SCHEMA = "shard int, doc_id long, offset long, n_tokens long, words binary, blocks binary, escapes binary"


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to ``path``, which must not already exist.

    A null or empty text produces only ``end_id``. No rows are dropped: rows with the same ``doc_id`` are ordered by
    text hash, and null ids sort last. Other columns are ignored, and empty input produces a directory with no tokens.
    Long texts are never truncated and use as many blocks as needed.
    """
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sharded = ordered.withColumn("shard", F.spark_partition_id())
    records = map_batches(
        sharded, partial(_encode_records, tokenizer, end_id), RECORD_SCHEMA
    )
    records.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, and ``ids`` as little-endian uint32.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    # An unpartitioned window is safe here because its input has only one row per file.
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = records.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shards = stored(
        sizes.select(
            "shard", F.coalesce(F.sum("size").over(preceding), F.lit(0)).alias("before")
        ),
        "shards",
    )
    with_start = (
        SkewSafeLookup(shards, ["shard"])
        .join(records)
        .withColumn("start", F.col("before") + F.col("offset"))
    )
    return map_chunks(
        with_start,
        _decode_records,
        "doc_id long, start long, n_tokens long, ids binary",
        by="words",
    )


def _encode_records(tokenizer: str, end_id: int, batches: Batches) -> Batches:
    tokens_written = 0
    for chunk in split_batches(batches):
        ids = tokenize_texts(tokenizer, chunk["text"], end_id)
        index = {
            "shard": chunk["shard"],
            "doc_id": chunk["doc_id"],
            "offset": tokens_written + ids.offsets[:-1],
        }
        encoded = {
            name: column.to_binary()
            for name, column in simple8b.encode(ids)._asdict().items()
        }
        yield pa.record_batch(index | {"n_tokens": ids.sizes} | encoded)
        tokens_written += len(ids.values)


def _decode_records(chunk: pa.RecordBatch) -> dict:
    dtypes = {
        "words": np.dtype("<u8"),
        "blocks": simple8b.OFFSETS_DTYPE,
        "escapes": np.dtype("<u4"),
    }
    encoded = simple8b.EncodedIds(
        **{name: Ragged.of_bytes(chunk[name], dtype) for name, dtype in dtypes.items()}
    )
    ids = simple8b.decode(encoded, chunk["n_tokens"].to_numpy())
    return {
        "doc_id": chunk["doc_id"],
        "start": chunk["start"],
        "n_tokens": ids.sizes,
        "ids": ids.to_binary(),
    }
