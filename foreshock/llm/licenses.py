"""License text detection by n-gram diagonal voting, using only DataFrame functions.

Each word n-gram (``NGRAM_SIZE`` words) of each document is hashed and joined to the template n-grams. A matching n-gram
votes for a diagonal: its position in the document minus its position in the template. An exact copy puts all its votes
on one diagonal, and each inserted or deleted word shifts them to an adjacent one, so nearby diagonals are merged into
bands. Spans with enough votes are verified against the document by word-level edit distance.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.functions.columns import bind_once
from foreshock.llm.corpus import (
    DOC_KEY_COLUMNS,
    add_document_key,
    stored,
    extract_terms,
    join_results,
    join_document_texts,
)
from foreshock.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from foreshock.operators.joins import SkewSafeLookup
from foreshock.workspace import create_literal_df

NGRAM_SIZE = 3

# Each word is encoded as one character, starting at this code point, so Spark's Levenshtein distance counts word edits.
_FIRST_CODE_POINT = 0x10000
_TEMPLATE_SCHEMA = (
    "template int, label string, text string, min_score double, decisive array<string>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Find license template matches in each document.

    Returns one row per input row, with 0-based word positions:

    - ``doc_id`` and ``n_words``;
    - for ``base_templates``: the match count ``n_base``, the minimum and maximum start positions ``first_word`` and
      ``last_word`` (null if there is no match), and ``base_labels``;
    - for all templates: ``labels``, the highest similarity ``score`` (0 if there is no match), and the sorted ``spans``,
      each with ``start``, ``length``, ``label`` and ``score``. Labels are deduplicated, sorted and comma-separated.

    Null or empty text has no words and no labels. Overlapping matches are all counted. Duplicate rows get identical
    results, rows with a shared or null id are scanned independently, and other columns are ignored. Long texts are not
    truncated, and empty input produces empty output.
    """
    keyed_df = add_document_key(documents)
    templates = list(dict.fromkeys([*base_templates, *templates]))
    templates_df = _build_template_table(documents.sparkSession, templates)
    bands_df = stored(_find_candidate_spans(keyed_df, templates_df), "licence-bands")
    candidates_df = SkewSafeLookup(templates_df, ["template"]).join(
        bands_df.where("is_candidate")
    )
    doc_candidates_df = stored(
        candidates_df.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list(F.struct("*")).alias("candidates")
        ),
        "licences",
    )
    verified_spans = bind_once(
        extract_terms(F.col("text")),
        lambda words: F.transform("candidates", lambda span: _verify_span(words, span)),
    )
    matches_df = join_document_texts(doc_candidates_df, keyed_df).select(
        *DOC_KEY_COLUMNS, F.sort_array(F.array_compact(verified_spans)).alias("spans")
    )

    word_counts_df = bands_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.max("n_words").cast("long").alias("n_words")
    )
    scanned_df = stored(
        word_counts_df.join(matches_df.distinct(), DOC_KEY_COLUMNS, "left"),
        "scanned-documents",
    )
    joined_df = join_results(keyed_df, scanned_df).fillna({"n_words": 0})
    spans = F.coalesce("spans", F.array())
    base_spans = F.filter(
        spans, lambda span: span["template"] < len(set(base_templates))
    )

    def format_labels(span_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(span_array["label"])), ",")

    return joined_df.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"),
        F.transform(spans, lambda span: span.dropFields("template")).alias("spans"),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build the template lookup table.

    The columns are ``template`` (id), ``label``, ``wording`` (normalized text), ``size`` (word count), ``edits``
    (maximum edit distance) and ``decisive`` (phrases that a match must contain).
    """
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    words = extract_terms(F.col("text"))
    required_phrases = F.transform(
        "decisive", lambda phrase: F.array_join(extract_terms(phrase), " ")
    )
    templates_df = create_literal_df(
        spark, template_rows, StructType.fromDDL(_TEMPLATE_SCHEMA)
    ).select(
        "template",
        "label",
        F.array_join(words, " ").alias("wording"),
        F.size(words).alias("size"),
        F.floor(F.size(words) * (1 - F.col("min_score")) + 1e-9)
        .cast("int")
        .alias("edits"),
        F.array_join(required_phrases, ",").alias("decisive"),
    )
    if invalid_template := templates_df.where(_min_required_votes() < 1).first():
        raise ValueError(
            f"A match of '{invalid_template.wording}' need not keep {NGRAM_SIZE} of its words in a row."
        )
    return templates_df


def _min_required_votes() -> Column:
    """Return the minimum number of template n-grams in any match, given that an edit breaks at most ``NGRAM_SIZE``."""
    return F.col("size") - NGRAM_SIZE + 1 - NGRAM_SIZE * F.col("edits")


def _explode_ngrams(df: DataFrame, words: Column, *passthrough_cols: str) -> DataFrame:
    """Return one row per word position ``place``, with ``passthrough_cols``, the n-gram hash ``gram`` and ``n_words``."""
    # With an inner explode, the optimizer would add a filter that tokenizes the text a second time.
    exploded_df = df.select(*passthrough_cols, words.alias("words")).select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    ngram_hash = F.xxhash64(
        "word",
        *[F.get("words", F.col("place") + offset) for offset in range(1, NGRAM_SIZE)],
    )
    return exploded_df.select(
        *passthrough_cols,
        "place",
        ngram_hash.alias("gram"),
        F.size("words").alias("n_words"),
    )


def _find_candidate_spans(keyed_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return one row per diagonal band, with ``DOC_KEY_COLUMNS``, ``template``, ``start``, ``end`` and ``is_candidate``.

    Every document with at least one word gets a row, with a null template if necessary, so ``n_words`` is available
    without a second pass.
    """
    template_ngrams_df = _explode_ngrams(
        templates_df, F.split("wording", " "), "template", "size", "edits"
    )
    template_ngrams_df = template_ngrams_df.where(
        F.col("place") + NGRAM_SIZE <= F.col("size")
    ).drop("n_words")
    ngram_lookup = SkewSafeLookup(
        template_ngrams_df.withColumnRenamed("place", "template_place"), ["gram"]
    )
    ngram_matches_df = ngram_lookup.join(
        _explode_ngrams(keyed_df, extract_terms(F.col("text")), *DOC_KEY_COLUMNS),
        "left",
    ).where("template IS NOT NULL OR place = 0")
    group_cols = [*DOC_KEY_COLUMNS, "n_words", "template", "size", "edits"]
    diagonals_df = ngram_matches_df.groupBy(
        *group_cols, (F.col("place") - F.col("template_place")).alias("diagonal")
    ).agg(
        F.count("*").alias("votes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "edits"
    )
    banded_df = diagonals_df.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(diagonal_window)
    )
    bands_df = banded_df.groupBy(*group_cols, "band").agg(
        F.sum("votes").alias("votes"),
        F.min_by("diagonal", F.struct("first", -F.col("votes"), "diagonal")).alias(
            "start"
        ),
        (
            F.max_by("diagonal", F.struct("last", "votes", "diagonal")) + F.col("size")
        ).alias("end"),
    )
    start = F.greatest("start", F.lit(0))
    is_candidate = F.col("votes") >= _min_required_votes()
    return bands_df.select(
        *DOC_KEY_COLUMNS,
        "n_words",
        "template",
        start.alias("start"),
        "end",
        is_candidate.alias("is_candidate"),
    )


def _verify_span(words: Column, span: Column) -> Column:
    """Return the span with its label and score, or null if it exceeds the edit limit or lacks a required phrase.

    Insertions and deletions before the first matching n-gram or after the last do not shift any diagonal. Each span
    boundary is therefore first moved, by at most the template's edit limit, to the position that minimizes the edit
    distance. Ties go to the nearest position.
    """
    template_words = F.split(span["wording"], " ")
    max_edits = span["edits"]
    search_start = F.greatest(span["start"] - max_edits, F.lit(0))

    def slice_words(start: Column, end: Column) -> Column:
        return F.slice(words, start + 1, F.greatest(end - start, F.lit(0)))

    def encode_as_chars(word_array: Column) -> Column:
        code_points = F.transform(
            word_array,
            lambda word: F.hex(
                F.array_position(template_words, word) + _FIRST_CODE_POINT
            ),
        )
        return F.decode(
            F.unhex(
                F.array_join(
                    F.transform(
                        code_points, lambda code_point: F.lpad(code_point, 8, "0")
                    ),
                    "",
                )
            ),
            "UTF-32",
        )

    def refine_boundary(
        initial_pos: Column, align_at: Callable[[Column], Column]
    ) -> Column:
        def build_sort_key(pos: Column) -> Column:
            return bind_once(
                align_at(pos),
                lambda alignment: F.struct(
                    alignment["edits"],
                    F.abs(pos - initial_pos),
                    alignment.alias("stretch"),
                ),
            )

        positions = F.sequence(
            F.greatest(initial_pos - max_edits, F.lit(0)), initial_pos + max_edits
        )
        return F.array_min(F.transform(positions, build_sort_key))["stretch"]

    def find_best_alignment(encoded_pair: Column) -> Column:
        def align(start: Column, end: Column) -> Column:
            edit_distance = F.levenshtein(
                F.substring(encoded_pair[0], start - search_start + 1, end - start),
                encoded_pair[1],
            )
            return F.struct(
                edit_distance.alias("edits"), start.alias("start"), end.alias("end")
            )

        best_start = refine_boundary(
            span["start"], lambda start: align(start, span["end"])
        )["start"]
        return bind_once(
            best_start,
            lambda start: refine_boundary(span["end"], lambda end: align(start, end)),
        )

    def validate_alignment(alignment: Column) -> Column:
        matched_words = slice_words(alignment["start"], alignment["end"])

        def contains_phrase(phrase: Column) -> Column:
            return (phrase == "") | _pad_with_spaces(
                F.array_join(matched_words, " ")
            ).contains(_pad_with_spaces(phrase))

        result = F.struct(
            alignment["start"].cast("long").alias("start"),
            F.size(matched_words).cast("long").alias("length"),
            span["label"].alias("label"),
            (1 - alignment["edits"] / span["size"]).alias("score"),
            span["template"].alias("template"),
        )
        return F.when(
            (alignment["edits"] <= max_edits)
            & F.forall(F.split(span["decisive"], ","), contains_phrase),
            result,
        )

    encoded_pair = F.array(
        encode_as_chars(slice_words(search_start, span["end"] + max_edits)),
        encode_as_chars(template_words),
    )
    return bind_once(bind_once(encoded_pair, find_best_alignment), validate_alignment)


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))
