"""Detect benchmark contamination in a training corpus with a positional inverted index, using only DataFrame functions.

The index has a posting for every word of every document. It is partitioned by document, so frequent words do not become
hot keys, and sorted by term within each partition. Each benchmark n-gram is looked up by its two rarest words: their
posting lists are shifted by the words' offsets and intersected. The few remaining candidates are verified against the text.

Term frequencies are computed from the term column alone. The postings are then scanned once to fetch the required lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.functions.columns import bind_once
from foreshock.llm.corpus import (
    DOC_KEY_COLUMNS,
    add_document_key,
    stored,
    extract_terms,
    join_results,
    join_document_texts,
)
from foreshock.operators.joins import SkewSafeLookup

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 2,
    whole_row: bool = False,
) -> DataFrame:
    """Compare ``documents`` with ``benchmark`` (``item_id``, ``text``) and return one row per input row:

    - ``doc_id``, ``n_words``, and ``n_hit``: the number of words covered by exact matches of ``window``-word n-grams;
    - ``items`` with an exact match, and ``near_items`` with only proximity matches (see ``find_matches``), both as
      sorted string arrays;
    - ``contaminated``: whether there is any exact match;
    - with ``whole_row``, the columns ``corpus.restore_input_columns`` needs to rebuild the input row. Otherwise other
      columns are ignored.

    An item shorter than ``window`` is a single n-gram, and a null or wordless text has none. An item with a null id
    counts towards ``n_hit`` but is not listed. Duplicate rows get identical results, and rows with a shared or null id
    are searched independently. Long texts are not truncated. Empty input returns no rows, and an empty benchmark
    produces no matches.
    """
    keyed_documents = add_document_key(documents, whole_row)
    matches, word_counts = find_matches(
        build_inverted_index(keyed_documents), keyed_documents, benchmark, window, slack
    )

    def collect_item_ids(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("item_id"))))

    exact_span = F.when(
        F.col("exact"),
        F.struct("start", (F.col("start") + F.col("length")).alias("end")),
    )
    hits = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        _count_covered_positions(F.sort_array(F.collect_set(exact_span))).alias(
            "n_hit"
        ),
        collect_item_ids(F.col("exact")).alias("items"),
        F.array_except(
            collect_item_ids(F.lit(True)), collect_item_ids(F.col("exact"))
        ).alias("near_items"),
    )
    return join_results(
        keyed_documents, stored(word_counts.join(hits, DOC_KEY_COLUMNS, "left"), "hits")
    ).select(
        "doc_id",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_words", "n_hit")],
        *[F.coalesce(name, F.array()).alias(name) for name in ("items", "near_items")],
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        *["text", "document"] * whole_row,
    )


def build_inverted_index(keyed_documents: DataFrame) -> DataFrame:
    """Materialize a posting per word and end-of-text token: hashed ``term``, ``DOC_KEY_COLUMNS``, 0-based ``place``."""
    tokens = F.concat(extract_terms(F.col("text")), F.array(F.lit(_END_TOKEN)))
    words = keyed_documents.select(
        *DOC_KEY_COLUMNS, F.posexplode(tokens).alias("place", "word")
    )
    postings = words.select(F.xxhash64("word").alias("term"), *DOC_KEY_COLUMNS, "place")
    return stored(postings.sortWithinPartitions("term"), "postings")


def find_matches(
    index: DataFrame,
    keyed_documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Return ``DOC_KEY_COLUMNS``, ``item_id``, ``start``, ``length`` and ``exact`` for every benchmark n-gram match.

    An n-gram is aligned with each occurrence of its rarest word in the text. It is a proximity match if every word
    occurs within ``slack`` positions of its expected position, and an exact match if every word is at that position.
    The second DataFrame holds ``n_words`` per document key, computed from the same scan of the postings.
    """
    ngrams = stored(_extract_benchmark_ngrams(benchmark, window), "windows")
    probes = stored(_select_rarest_term_pairs(ngrams.select("phrase"), index), "probes")
    pair_columns = ["rarest", "second", "gap"]
    term_pairs = stored(probes.select(*pair_columns).distinct(), "pairs")
    end_term = F.xxhash64(F.lit(_END_TOKEN))
    query_terms = term_pairs.select(F.explode(F.array("rarest", "second"))).union(
        index.sparkSession.range(1).select(end_term)
    )
    postings = stored(
        SkewSafeLookup(query_terms.toDF("term").distinct(), ["term"]).join(
            index, "left_semi"
        ),
        "posting-lists",
    )
    word_counts = (
        postings.where(F.col("term") == end_term)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.max("place").cast("long").alias("n_words"))
    )

    pair_positions = stored(
        _intersect_postings(postings, term_pairs, slack), "pair-places"
    )
    pair_lookup = SkewSafeLookup(
        probes.select(F.xxhash64(*pair_columns).alias("pair"), "phrase", "offset"),
        ["pair"],
    )
    candidate = F.struct((F.col("place") - F.col("offset")).alias("start"), "phrase")
    candidates = stored(
        pair_lookup.join(pair_positions)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(candidate).alias("found")),
        "candidates",
    )

    nullable_matches = bind_once(
        extract_terms(F.col("text")),
        lambda words: F.transform(
            "found", lambda x: _verify_candidate(words, x, slack)
        ),
    )
    verified = (
        join_document_texts(candidates, keyed_documents)
        .select(*DOC_KEY_COLUMNS, F.inline(F.array_compact(nullable_matches)))
        .distinct()
    )
    return (
        SkewSafeLookup(ngrams, ["phrase"])
        .join(stored(verified, "matches"))
        .drop("phrase"),
        word_counts,
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct ``item_id`` and ``phrase`` pairs, where ``phrase`` is a space-joined n-gram."""

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window), " ")
        )

    items = benchmark.select(
        F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")
    )
    ngrams = items.select(
        "item_id",
        F.explode(bind_once(extract_terms(F.col("text")), build_ngrams)).alias(
            "phrase"
        ),
    )
    return ngrams.where(F.col("phrase") != "").distinct()


def _select_rarest_term_pairs(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Return each distinct ``phrase`` with its ``rarest`` term and ``offset``, ``second`` rarest term, and their ``gap``.

    Ties are broken by position, earliest first. A single-word phrase uses the same term for both.
    """
    words = phrases.select(
        "phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "word")
    )
    words = words.select("phrase", "offset", F.xxhash64("word").alias("term"))
    term_counts = (
        SkewSafeLookup(words.select("term").distinct(), ["term"])
        .join(index, "left_semi")
        .groupBy("term")
        .count()
    )
    words_with_counts = (
        SkewSafeLookup(stored(term_counts, "list-lengths"), ["term"])
        .join(words, "left")
        .fillna({"count": 0})
    )
    terms_by_frequency = F.sort_array(
        F.collect_set(F.struct("count", "offset", "term"))
    )
    ranked = words_with_counts.groupBy("phrase").agg(terms_by_frequency.alias("by"))
    rarest = F.col("by")[0]
    second = F.coalesce(F.get("by", 1), F.col("by")[0])
    return ranked.where(rarest["count"] > 0).select(
        "phrase",
        rarest["term"].alias("rarest"),
        rarest["offset"].alias("offset"),
        second["term"].alias("second"),
        (second["offset"] - rarest["offset"]).alias("gap"),
    )


def _intersect_postings(
    index: DataFrame, term_pairs: DataFrame, slack: int
) -> DataFrame:
    """Return postings of each ``pair``'s rarest term where its second term is at offset ``gap``, within ``slack``.

    The range join is bucketed by position to avoid a row explosion on long texts where both words are frequent.
    """

    def lookup_postings(term_column: str, shift: Column) -> DataFrame:
        query_terms = term_pairs.select(
            F.col(term_column).alias("term"),
            F.xxhash64(*term_pairs.columns).alias("pair"),
            shift.alias("shift"),
        )
        return (
            SkewSafeLookup(query_terms, ["term"])
            .join(index)
            .select(
                "pair",
                *DOC_KEY_COLUMNS,
                (F.col("place") - F.col("shift")).alias(term_column),
            )
        )

    def to_bucket(position: Column) -> Column:
        return F.floor(position / (8 * slack + 1))

    bucket_range = F.sequence(
        to_bucket(F.col("rarest") - slack), to_bucket(F.col("rarest") + slack)
    )
    rarest_postings = lookup_postings("rarest", F.lit(0)).withColumn(
        "cell", F.explode(bucket_range)
    )
    second_postings = lookup_postings("second", F.col("gap")).withColumn(
        "cell", to_bucket(F.col("second"))
    )
    joined = rarest_postings.join(
        second_postings, ["pair", *DOC_KEY_COLUMNS, "cell"]
    ).where(F.abs(F.col("rarest") - F.col("second")) <= slack)
    return joined.select("pair", *DOC_KEY_COLUMNS, F.col("rarest").alias("place"))


def _verify_candidate(words: Column, candidate: Column, slack: int) -> Column:
    """Return a match struct for the candidate, or null if it does not match the text."""
    start = candidate["start"]
    phrase_words = F.split(candidate["phrase"], " ")

    def all_words_within(max_distance: int) -> Column:
        shifts = F.sequence(F.lit(-max_distance), F.lit(max_distance))
        found = F.transform(
            phrase_words,
            lambda word, offset: F.exists(
                shifts,
                lambda shift: F.get(words, start + offset + shift).eqNullSafe(word),
            ),
        )
        return F.array_min(found)

    match = F.struct(
        candidate["phrase"].alias("phrase"),
        start.cast("long").alias("start"),
        F.size(phrase_words).cast("long").alias("length"),
        all_words_within(0).alias("exact"),
    )
    return F.when(all_words_within(slack), match)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        added = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["total"] + added).alias("total"), end.alias("end"))

    initial = F.struct(
        *[F.lit(0).cast("long").alias(name) for name in ("total", "end")]
    )
    return F.aggregate(spans, initial, merge_span, lambda acc: acc["total"])
