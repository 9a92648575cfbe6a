"""Score texts by their probability under a log-bilinear language model trained on the corpus itself.

The model predicts *symbols*. Each sufficiently frequent token is a symbol with its own embedding: the most frequent
(the shortlist) are predicted directly, the others through a class-factored softmax. Rare tokens are bucketed into 64
symbols by spelling class. A token's probability is its symbol's probability times its share of the symbol's smoothed
count, where each spelling class reserves half a count for unseen tokens. The distribution is therefore normalized over
a vocabulary of any size, while the long tail stays in a distributed table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.llm.batches import (
    Batches,
    Ragged,
    split_batches,
    find_words,
    map_batches,
    map_chunks,
    factorize_words,
    sizes_to_offsets,
)
from foreshock.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_id_and_text,
    add_document_key,
    stored,
)
from foreshock.llm.log_bilinear import LogBilinear
from foreshock.operators.dedup import repeat_rows

SMOOTHING = 0.5
NUM_SPELLING_CLASSES = 64
# Counts of the most frequent tokens are sent to every task (at most 8 MiB of token text); the rest are joined.
SHIPPED_TOKENS, SHIPPED_TOKEN_BYTES = 2**18, 32

# Words never contain whitespace, so a space is safe to use as the end-of-text token.
_END_TOKEN = b" "
_COUNT_MERGE_THRESHOLD = 2**20
_WEIGHTS_PER_BLOCK = 2**14
_OVERHEAD_BYTES = 32
_ENCODED_SCHEMA = (
    "_id long, _variant long, doc_id long, trains boolean, symbols binary, n_known long, log_counts double, "
    "token binary, places long"
)


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters. ``order`` is the number of context symbols used to predict the next one.

    The ``shortlist`` most frequent tokens get their own symbols, as does any token seen at least ``min_count`` times.
    Every task holds these symbols in memory, so their size is estimated before they are collected. If it would exceed
    ``model_bytes``, the rarest stay in the distributed tail and are scored by exact count like other tail tokens.
    """

    shortlist: int = 192
    order: int = 3
    dimensions: int = 16
    rounds: int = 1
    shard_tokens: int = 2_000_000
    seed: int = 42
    min_count: int = 100
    model_bytes: int = 128 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Token counts and symbol assignments for the training corpus.

    ``counts`` holds every ``token`` and its ``count``; ``frequent`` holds a subset, with each token's ``symbol``.
    ``masses`` holds the smoothed counts of the entire spelling classes and of the shortlist tokens. For the remaining
    tokens with their own symbol, ``stems`` holds the spelling class and ``word_masses`` the smoothed count, both
    ordered by class.
    """

    counts: DataFrame
    frequent: pa.Table
    masses: np.ndarray
    tokens: int
    distinct: int
    stems: np.ndarray
    class_sizes: np.ndarray
    word_masses: np.ndarray

    @property
    def symbol_masses(self) -> np.ndarray:
        residual_masses = self.masses - np.bincount(
            self.stems, self.word_masses, len(self.masses)
        )
        class_masses = Ragged(self.stems, sizes_to_offsets(self.class_sizes)).sums(
            self.word_masses
        )
        return np.concatenate([residual_masses, class_masses, self.word_masses])


def score_texts(
    documents: DataFrame, trains: Column, shape: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on all tokens of the rows that satisfy ``trains``, a predicate on ``doc_id``, then score every row.

    Tokens are whitespace-separated, ASCII-lowercased words plus one end-of-text token. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the log10
    probabilities ``base_score`` (smoothed unigram model) and ``score`` (log-bilinear model).

    Null text is treated as empty, so it has only the end-of-text token. Duplicate rows each count in training and get
    identical results, a null id is treated like any other id, and other columns are ignored. With no training data,
    every token is unseen. Long texts are not truncated, ties in token count are broken by byte order, and empty input
    produces empty output.
    """
    trains = F.coalesce(trains, F.lit(False))
    vocabulary = count_tokens(select_id_and_text(documents).where(trains), shape)
    encode_fn = partial(_encode_texts, vocabulary.frequent)
    encoded_df = stored(
        map_batches(
            add_document_key(documents).withColumn("trains", trains),
            encode_fn,
            _ENCODED_SCHEMA,
        ),
        "symbols",
    )
    texts_df = encoded_df.where(F.col("token").isNull()).drop("token", "places")
    model = train(
        texts_df.where("trains").select(*DOC_KEY_COLUMNS, "symbols"), vocabulary, shape
    )

    schema = "_id long, _variant long, doc_id long, trains boolean, n_tokens long, n_known long, log_counts double, "
    score_fn = partial(_score, model, np.log(vocabulary.symbol_masses))
    scored_df = map_chunks(texts_df, score_fn, schema + "log_rest double", by="symbols")
    rare_tokens_df = encoded_df.select(*DOC_KEY_COLUMNS, "token", "places").join(
        vocabulary.counts, "token"
    )
    log_count_delta = F.col("places") * F.log10(
        (F.col("count") + SMOOTHING) / SMOOTHING
    )
    corrections_df = rare_tokens_df.select(
        *DOC_KEY_COLUMNS,
        F.col("places").alias("n_known"),
        log_count_delta.alias("log_counts"),
    )

    n_copies = F.count("n_tokens")
    doc_totals = scored_df.unionByName(
        corrections_df, allowMissingColumns=True
    ).groupBy(*DOC_KEY_COLUMNS)
    doc_totals = doc_totals.agg(
        *[
            F.max(name).alias(name)
            for name in ("doc_id", "trains", "n_tokens", "log_rest")
        ],
        *[(F.sum(name) / n_copies).alias(name) for name in ("n_known", "log_counts")],
        n_copies.alias("copies"),
    )
    total_mass = vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
    return repeat_rows(doc_totals, "copies").select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(total_mass))).alias(
            "base_score"
        ),
        (F.col("log_counts") + F.col("log_rest")).alias("score"),
    )


def count_tokens(texts: DataFrame, shape: ModelConfig) -> Vocabulary:
    """Build the vocabulary from exact token counts. Each task pre-aggregates, so frequent words do not cause skew."""
    partial_counts_df = map_batches(
        texts.select("text"),
        _count_partition_tokens,
        "token binary, count long, class int",
    )
    counts_df = stored(
        partial_counts_df.groupBy("token", "class").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    min_count = _min_count_for_budget(counts_df, shape)
    short_tokens_df = counts_df.where(F.octet_length("token") <= SHIPPED_TOKEN_BYTES)
    top_tail_tokens = _top_k_tokens(short_tokens_df, SHIPPED_TOKENS).filter(
        pc.field("count") < min_count
    )
    common_tokens = counts_df.where(F.col("count") >= min_count).toArrow()
    frequent = pa.concat_tables([common_tokens, top_tail_tokens]).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    shortlist = frequent.slice(0, shape.shortlist)
    shortlist_masses = shortlist["count"].to_numpy() + SMOOTHING
    masses = SMOOTHING - np.bincount(
        shortlist["class"].to_numpy(), shortlist_masses, NUM_SPELLING_CLASSES
    )
    class_stats = counts_df.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    for class_id, n_tokens, n_distinct in class_stats:
        masses[class_id] += n_tokens + SMOOTHING * n_distinct
    n_tokens, n_distinct = (
        sum(row[col_index] for row in class_stats) for col_index in (1, 2)
    )

    symbols = frequent["class"].to_numpy().astype(np.intp)
    word_indices = len(shortlist) + np.argsort(
        symbols[len(shortlist) : len(common_tokens)], kind="stable"
    )
    stems = symbols[word_indices]
    word_masses = frequent["count"].to_numpy()[word_indices] + SMOOTHING
    class_sizes = _compute_class_sizes(stems)
    symbols[: len(shortlist)] = NUM_SPELLING_CLASSES + np.arange(len(shortlist))
    symbols[word_indices] = (
        NUM_SPELLING_CLASSES
        + len(shortlist)
        + len(class_sizes)
        + np.arange(len(word_indices))
    )
    frequent = (
        frequent.drop("class")
        .append_column("symbol", pa.array(symbols, pa.int32()))
        .combine_chunks()
    )
    masses = np.append(masses, shortlist_masses)
    return Vocabulary(
        counts_df.drop("class"),
        frequent,
        masses,
        n_tokens,
        n_distinct,
        stems,
        class_sizes,
        word_masses,
    )


def train(texts: DataFrame, vocabulary: Vocabulary, shape: ModelConfig) -> LogBilinear:
    """Train on ``symbols`` by parameter averaging: each round trains one replica per shard and averages the replicas.

    Averaging only works if the replicas share an embedding space, so the model is first warm-started on shard 0, using
    only the shortlist and the spelling classes. The remaining words are initialized from their spelling class.
    Shards are assigned by hashing the document key, which makes the model independent of the input partitioning.
    """
    rng = np.random.default_rng(shape.seed)
    model = LogBilinear.untrained(
        vocabulary.masses / vocabulary.masses.sum(), shape.order, shape.dimensions, rng
    )
    n_shards = vocabulary.tokens // shape.shard_tokens + 1
    sharded_df = texts.select(
        F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(n_shards)).alias("shard"),
        *DOC_KEY_COLUMNS,
        "symbols",
    )
    model = _train_round(
        model,
        sharded_df.where("shard = 0"),
        1,
        0.03,
        shape,
        _map_to_coarse_symbols(vocabulary),
    )
    word_shares = vocabulary.word_masses / vocabulary.masses[vocabulary.stems]
    model = model.with_words(vocabulary.stems, vocabulary.class_sizes, word_shares)
    for _ in range(shape.rounds):
        model = _train_round(
            model, sharded_df, n_shards, 0.01, shape, np.arange(len(model.noise))
        )
    return model


def spelling_class(tokens: Ragged) -> np.ndarray:
    """Return a class id below ``NUM_SPELLING_CLASSES`` for each token.

    The id combines a hash of the first two bytes with the type of the last byte: ``.!?``, ``,;:``, other punctuation,
    or no punctuation.
    """
    ending_types = np.array(
        [2 * (chr(byte).isascii() and not chr(byte).isalnum()) for byte in range(256)],
        np.int32,
    )
    ending_types[list(b".!?")], ending_types[list(b",;:")] = 3, 1
    first_indices = tokens.offsets[:-1]
    last_indices = tokens.offsets[1:] - 1
    prefix_hash = (
        tokens.values[first_indices].astype(np.int32) * 31
        + tokens.values[np.minimum(first_indices + 1, last_indices)]
    )
    return (
        prefix_hash % 61 % (NUM_SPELLING_CLASSES // 4) * 4
        + ending_types[tokens.values[last_indices]]
    )


def _min_count_for_budget(counts: DataFrame, shape: ModelConfig) -> int:
    """Return the lowest count threshold, at least ``min_count``, at which tokens and weights fit in ``model_bytes``."""
    token_bytes = F.octet_length("token") + 4 * (shape.dimensions + 1) + _OVERHEAD_BYTES
    bytes_by_count = (
        counts.where(F.col("count") >= shape.min_count)
        .groupBy("count")
        .agg(F.sum(token_bytes))
        .collect()
    )
    histogram = np.array(sorted(bytes_by_count, reverse=True), np.int64).reshape(-1, 2)
    over_budget_counts = histogram[np.cumsum(histogram[:, 1]) > shape.model_bytes, 0]
    return int(over_budget_counts.max(initial=shape.min_count - 1)) + 1


def _compute_class_sizes(stems: np.ndarray) -> np.ndarray:
    """Split each stem's words into classes of up to about sqrt(total words), which keeps both softmaxes small."""
    max_size = isqrt(len(stems)) + 1
    return np.array(
        [
            min(max_size, remaining)
            for n_words in np.bincount(stems)
            for remaining in range(n_words, 0, -max_size)
        ],
        np.intp,
    )


def _map_to_coarse_symbols(vocabulary: Vocabulary) -> np.ndarray:
    """Map each symbol to its id in the coarse model, which has only the shortlist and the spelling classes."""
    class_stems = vocabulary.stems[sizes_to_offsets(vocabulary.class_sizes)[:-1]]
    return np.concatenate(
        [np.arange(len(vocabulary.masses)), class_stems, vocabulary.stems]
    )


def _train_round(
    model: LogBilinear,
    sharded_df: DataFrame,
    count: int,
    learning_rate: float,
    shape: ModelConfig,
    symbol_map: np.ndarray,
) -> LogBilinear:
    """Run one training round over ``count`` shards, remapping symbols through ``symbol_map``.

    Each weight is updated by its token-weighted mean delta across the replicas that changed it.
    """
    trainer = _make_shard_trainer(
        model, learning_rate, shape, symbol_map.astype(np.uint32)
    )
    partitioned_df = sharded_df.repartitionById(count, F.col("shard").cast("int"))
    deltas_df = map_batches(
        partitioned_df, trainer, "first long, tokens long, moved binary, changes binary"
    )
    mean_deltas = (
        deltas_df.groupBy("first")
        .applyInArrow(_average_weight_deltas, "first long, changes binary")
        .toArrow()
    )
    weights = model.flattened()
    for block in mean_deltas.to_pylist():
        block_weights = weights[block["first"] : block["first"] + _WEIGHTS_PER_BLOCK]
        block_weights += np.frombuffer(block["changes"], "<f4", len(block_weights))
    return model.with_parameters(weights)


# The Iterator type hints tell Spark to pass each group as a stream of batches.
def _average_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weighted_sums, token_counts = np.zeros((2, _WEIGHTS_PER_BLOCK))
    for chunk in split_batches(batches, "changes"):
        for update in chunk.to_pylist():
            changed_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(update["moved"], np.uint8))
            )
            weighted_sums[changed_indices] += (
                np.frombuffer(update["changes"], "<f4").astype(float) * update["tokens"]
            )
            token_counts[changed_indices] += update["tokens"]
    mean_deltas = (weighted_sums / np.maximum(token_counts, 1)).astype("<f4")
    yield pa.record_batch(
        {"first": [update["first"]], "changes": [mean_deltas.tobytes()]}
    )


def _top_k_tokens(counts: DataFrame, k: int) -> pa.Table:
    """Return the ``k`` most frequent tokens, breaking ties by token.

    Pre-filtering with a cutoff from the count histogram keeps each task's top-k list small.
    """
    histogram = np.array(
        sorted(counts.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    ).reshape(-1, 2)
    cutoffs = histogram[np.cumsum(histogram[:, 1]) >= k, 0]
    candidates_df = counts.where(F.col("count") >= int(cutoffs.max(initial=0)))
    return candidates_df.orderBy(F.desc("count"), "token").limit(k).toArrow()


def _tokenize_chunk(chunk: pa.RecordBatch) -> tuple[Ragged, pa.Array]:
    """Return the token ids of each text and the distinct tokens indexed by id."""
    texts = Ragged.of_bytes(pc.ascii_lower(chunk["text"]))
    words, lengths = find_words(texts)
    word_ids, distinct_words = factorize_words(texts, lengths)
    token_ids = Ragged(
        np.insert(word_ids, words.offsets[1:], len(distinct_words)),
        words.offsets + np.arange(len(texts) + 1),
    )
    return token_ids, pa.concat_arrays([distinct_words, pa.array([_END_TOKEN])])


def _count_partition_tokens(batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pa.Table]) -> pa.RecordBatch:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        tokens = totals["token"].combine_chunks()
        counts = totals["count_sum"].combine_chunks()
        return pa.record_batch(
            {
                "token": tokens,
                "count": counts,
                "class": spelling_class(Ragged.of_bytes(tokens)),
            }
        )

    partial_counts = []
    for chunk in split_batches(batches):
        token_ids, distinct_tokens = _tokenize_chunk(chunk)
        partial_counts.append(
            pa.table({"token": distinct_tokens, "count": np.bincount(token_ids.values)})
        )
        if sum(map(len, partial_counts)) > _COUNT_MERGE_THRESHOLD:
            yield merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield merge_counts(partial_counts)


def _encode_texts(frequent: pa.Table, batches: Batches) -> Batches:
    """Yield one row per text with its symbols, plus one row per text and distinct token missing from ``frequent``.

    The per-text rows treat the missing tokens as unseen; the per-token rows are used to correct for that later.
    """
    counts = np.append(frequent["count"].to_numpy(), 0)
    log_counts = np.log10(counts + SMOOTHING)
    symbol_by_rank = np.append(frequent["symbol"].to_numpy(), 0)
    for chunk in split_batches(batches):
        token_ids, distinct_tokens = _tokenize_chunk(chunk)
        ranks = (
            pc.index_in(distinct_tokens, frequent["token"])
            .fill_null(len(frequent))
            .to_numpy()
        )
        symbols = np.where(
            ranks < len(frequent),
            symbol_by_rank[ranks],
            spelling_class(Ragged.of_bytes(distinct_tokens)),
        )
        is_rare = (ranks == len(frequent))[token_ids.values]
        per_text = {
            name: chunk[name] for name in (*DOC_KEY_COLUMNS, "doc_id", "trains")
        } | {
            "symbols": Ragged(
                symbols.astype("<u4")[token_ids.values], token_ids.offsets
            ).to_binary(),
            "n_known": token_ids.sizes - token_ids.sums(is_rare),
            "log_counts": token_ids.sums(log_counts[ranks][token_ids.values]),
        }
        pair_keys, occurrences = np.unique(
            token_ids.owners[is_rare] * len(distinct_tokens)
            + token_ids.values[is_rare],
            return_counts=True,
        )
        row_indices, rare_ids = np.divmod(pair_keys, len(distinct_tokens))
        per_token = {
            name: chunk[name].take(row_indices) for name in DOC_KEY_COLUMNS
        } | {"token": distinct_tokens.take(rare_ids), "places": occurrences}
        yield from pa.concat_tables(
            [pa.table(per_text), pa.table(per_token)], promote_options="default"
        ).to_batches()


def _make_shard_trainer(
    model: LogBilinear, learning_rate: float, shape: ModelConfig, symbol_map: np.ndarray
) -> Callable[[Batches], Batches]:
    """Return a function that trains a replica of ``model`` on one shard and yields its sparse weight deltas.

    A shard that is oversized because of duplicate rows is processed in parts, with one replica per part.
    """

    def train_replica(buffered_chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffered_chunks).sort_by(
            [(name, "ascending") for name in DOC_KEY_COLUMNS]
        )
        texts = Ragged.of_bytes(table["symbols"].combine_chunks(), "<u4")
        texts = Ragged(symbol_map[texts.values], texts.offsets)
        replica = model.with_parameters(model.flattened())
        replica.fit(
            texts,
            learning_rate,
            np.random.default_rng([shape.seed, table["shard"][0].as_py()]),
        )
        deltas = (replica.flattened() - model.flattened()).astype("<f4")
        blocks = []
        for offset in range(0, len(deltas), _WEIGHTS_PER_BLOCK):
            block = deltas[offset : offset + _WEIGHTS_PER_BLOCK]
            sparse_block = {
                "moved": np.packbits(block != 0).tobytes(),
                "changes": block[block != 0].tobytes(),
            }
            blocks.append({"first": offset, "tokens": len(texts.values)} | sparse_block)
        return pa.RecordBatch.from_pylist(blocks)

    def train_shard(batches: Batches) -> Batches:
        buffered_chunks, n_tokens = [], 0
        for chunk in split_batches(batches, "symbols"):
            buffered_chunks.append(chunk)
            n_tokens += len(Ragged.of_bytes(chunk["symbols"], "<u4").values)
            if n_tokens > 2 * shape.shard_tokens:
                yield train_replica(buffered_chunks)
                buffered_chunks, n_tokens = [], 0
        if buffered_chunks:
            yield train_replica(buffered_chunks)

    return train_shard


def _score(model: LogBilinear, log_masses: np.ndarray, chunk: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(chunk["symbols"], "<u4")
    token_scores = (
        model.log_probabilities(model.histories(texts), texts.values)
        - log_masses[texts.values]
    )
    return {
        **{name: chunk[name] for name in (*DOC_KEY_COLUMNS, "doc_id", "trains")},
        "n_tokens": texts.sizes,
        **{name: chunk[name] for name in ("n_known", "log_counts")},
        "log_rest": texts.sums(token_scores) / np.log(10),
    }
