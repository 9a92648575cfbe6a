"""Compute the word shingle sets of a corpus and the document frequency of each shingle.

Shingles are identified by a 64-bit hash, so two documents of n words have a collision probability of about n^2 / 2^63.
There is roughly one posting per word. Postings are shuffled packed, one row per task and bucket, and counted in NumPy.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from foreshock.llm.batches import (
    Batches,
    Ragged,
    split_batches,
    find_words,
    coalesce_batches,
    map_batches,
    factorize_words,
    sizes_to_offsets,
    concat_ranges,
)
from foreshock.llm.corpus import add_document_key, stored

SET_KEY_COLUMNS = ["n_shingles", "digest", "second_digest"]
POSTINGS_PER_BUCKET = 2**21
# A shingle is hot if it accounts for more than 1 / MAX_HOT_SHINGLES of all postings, which bounds the number of hot keys.
MAX_HOT_SHINGLES = 2**16

_MIN_CHUNK_DOC_FREQUENCY = 4
_SHUFFLE_BATCH_BYTES = 16 * 2**20
_POSTING_DTYPES = {"node": np.int64, "shingle": np.uint64, "frequency": np.uint8}
_PACKED_POSTINGS_SCHEMA = "bucket long, node binary, shingle binary, frequency binary"
_SHINGLE_STATS_SCHEMA = "doc_id long, node long, n_shingles long, digest long, second_digest long, shingle long, holders long"


@dataclass(frozen=True)
class Shingled:
    """A shingled corpus keyed by ``node``: the document id, combined with a hash of the text unless ids are unique.

    ``documents`` holds the ``doc_id`` and ``SET_KEY_COLUMNS`` of every row. ``sets`` holds one row per distinct,
    non-empty shingle set, with its minimum ``node``, its minimum ``doc_id`` and its row count as ``copies``.
    """

    texts: DataFrame
    shingle_words: int
    documents: DataFrame
    sets: DataFrame
    tallies: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, shingle_words: int) -> "Shingled":
        texts = add_document_key(documents).select(
            "doc_id", F.col("_id").bitwiseXOR(F.col("_variant")).alias("node"), "text"
        )
        stats_df = stored(
            map_batches(
                texts,
                partial(_compute_shingle_stats, shingle_words),
                _SHINGLE_STATS_SCHEMA,
            ),
            "shingled",
        )
        doc_stats_df = stats_df.where(F.col("shingle").isNull())
        min_ids = [F.min(name).alias(name) for name in ("node", "doc_id")]
        sets = (
            doc_stats_df.where("n_shingles > 0")
            .groupBy(*SET_KEY_COLUMNS)
            .agg(*min_ids, F.count("*").alias("copies"))
        )
        partial_counts_df = stats_df.select("shingle", "holders").dropna()
        return cls(
            texts,
            shingle_words,
            doc_stats_df.select("doc_id", *SET_KEY_COLUMNS),
            stored(sets, "shingle-sets"),
            partial_counts_df,
        )

    def map_shared(
        self, func: Callable[[pa.Table, Ragged, Ragged], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to batches of ``sets``, the shingles each set shares with other rows, and their frequencies.

        Frequencies are document counts on a log2 scale and are consistent across all occurrences of a shingle.
        Duplicate rows may list their shingles more than once. To avoid skew, hot shingles are counted up front and
        their postings are partitioned by node rather than by shingle.
        """
        num_postings = self.documents.agg(F.sum("n_shingles")).first()[0] or 0
        doc_counts_df = self.tallies.groupBy("shingle").agg(
            F.sum("holders").alias("holders")
        )
        hot = doc_counts_df.where(
            F.col("holders") > num_postings // MAX_HOT_SHINGLES
        ).toArrow()
        parallelism = self.texts.sparkSession.sparkContext.defaultParallelism
        buckets = _next_prime(max(num_postings // POSTINGS_PER_BUCKET, parallelism) + 1)

        def count_postings(packed: pa.Table) -> pa.Table:
            nodes, shingles, hot_frequencies = _unpack_postings(packed)
            codes, _ = pd.factorize(shingles)
            frequencies = np.where(
                hot_frequencies > 0,
                hot_frequencies,
                _log2_frequency(np.bincount(codes))[codes],
            )
            shared = [
                values[frequencies > 0] for values in (nodes, shingles, frequencies)
            ]
            return pa.table(_pack_postings(shared[0] % buckets, shared))

        def apply_to_bucket(packed: pa.Table, sets: pa.Table) -> pa.Table:
            nodes, *values = _unpack_postings(packed)
            set_indices = pd.Index(sets["node"].to_numpy()).get_indexer(nodes)
            order = np.argsort(set_indices, kind="stable")[
                np.count_nonzero(set_indices < 0) :
            ]
            offsets = sizes_to_offsets(
                np.bincount(set_indices[order], minlength=len(sets))
            )
            return func(sets, *(Ragged(column[order], offsets) for column in values))

        postings_df = map_batches(
            self.texts.drop("doc_id"),
            partial(_emit_postings, self.shingle_words, hot, buckets),
            _PACKED_POSTINGS_SCHEMA,
        )
        counted_df = postings_df.groupBy("bucket").applyInArrow(
            count_postings, _PACKED_POSTINGS_SCHEMA
        )
        sets = self.sets.select(
            F.pmod("node", F.lit(buckets)).alias("bucket"),
            "node",
            "n_shingles",
            "copies",
        )
        return (
            counted_df.groupBy("bucket")
            .cogroup(sets.groupBy("bucket"))
            .applyInArrow(apply_to_bucket, schema)
        )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text, after ASCII lowercasing and splitting on whitespace.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    lowercased = Ragged.of_bytes(pc.ascii_lower(texts))
    words, lengths = find_words(lowercased)
    word_ids, vocabulary = factorize_words(lowercased, lengths)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(vocabulary),
    )
    padding = shingle_words - 1
    padded = np.insert(word_hashes[word_ids], np.repeat(words.offsets[1:], padding), 0)
    sizes = np.maximum(words.sizes - padding, words.sizes > 0)
    starts = concat_ranges(words.offsets[:-1] + padding * np.arange(len(words)), sizes)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        hashes = splitmix64_mix(hashes + padded[position:][starts])
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return Ragged(hashes, offsets).where(is_first_occurrence[:-1])


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= ``minimum``. A prime bucket count avoids skew when ids have a constant stride."""
    return next(
        n
        for n in range(minimum, 2 * minimum)
        if all(n % factor for factor in range(2, int(n**0.5) + 1))
    )


def _log2_frequency(doc_counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(doc_counts)).astype(np.uint8)


def _compute_shingle_stats(shingle_words: int, batches: Batches) -> Batches:
    """Yield one row per text with its set size and digests, plus a count row per shingle that is frequent in a chunk."""
    for chunk in split_batches(batches):
        sets = shingle_sets(chunk["text"], shingle_words)
        digests = (
            sets.sums(values.view(np.int64))
            for values in (sets.values, splitmix64_mix(sets.values))
        )
        per_text = pa.table(
            [chunk["doc_id"], chunk["node"], sets.sizes, *digests],
            ["doc_id", "node", *SET_KEY_COLUMNS],
        )
        shingles, doc_counts = np.unique(sets.values.view(np.int64), return_counts=True)
        per_shingle = pa.table({"shingle": shingles, "holders": doc_counts}).filter(
            doc_counts >= _MIN_CHUNK_DOC_FREQUENCY
        )
        yield from pa.concat_tables(
            [per_text, per_shingle], promote_options="default"
        ).to_batches()


def _emit_postings(
    shingle_words: int, hot: pa.Table, buckets: int, batches: Batches
) -> Batches:
    """Yield all postings, packed by bucket. Only hot shingles have a frequency yet; the rest have 0 until counted."""
    hot_shingles = pd.Index(hot["shingle"].to_numpy().view(np.uint64))
    frequencies = _log2_frequency(np.append(hot["holders"].to_numpy(), 1))

    def build_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
        chunk = chunk.take(np.unique(chunk["node"].to_numpy(), return_index=True)[1])
        sets = shingle_sets(chunk["text"], shingle_words)
        nodes = np.repeat(chunk["node"].to_numpy(), sets.sizes)
        return pa.record_batch(
            [nodes, sets.values, frequencies[hot_shingles.get_indexer(sets.values)]],
            list(_POSTING_DTYPES),
        )

    for batch in coalesce_batches(
        map(build_postings, split_batches(batches)), _SHUFFLE_BATCH_BYTES
    ):
        nodes, shingles, hot_frequencies = columns = [
            column.to_numpy() for column in batch.columns
        ]
        yield _pack_postings(
            np.where(hot_frequencies > 0, nodes, shingles.view(np.int64)) % buckets,
            columns,
        )


def _pack_postings(buckets: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Pack postings into one row per bucket. Order is preserved so that runs of the same node compress well."""
    sizes = np.bincount(buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(len(sizes))), kind="stable")
    offsets = sizes_to_offsets(sizes[sizes > 0])
    packed = [Ragged(values[order], offsets).to_binary() for values in columns]
    return pa.record_batch(
        [np.flatnonzero(sizes), *packed], ["bucket", *_POSTING_DTYPES]
    )


def _unpack_postings(packed: pa.Table) -> list[np.ndarray]:
    return [
        Ragged.of_bytes(packed[name].combine_chunks(), dtype).values
        for name, dtype in _POSTING_DTYPES.items()
    ]
