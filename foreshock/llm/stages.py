"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage and the directory of the auxiliary tables. All
stages but the last preserve the input columns. No stage truncates long texts, and empty input always produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreshock.llm.corpus import (
    DOC_KEY_COLUMNS,
    add_document_key,
    read_table,
    restore_input_columns,
    stored,
)
from foreshock.llm.decontamination import measure_contamination
from foreshock.llm.quality import score_quality, train_line_model
from foreshock.llm.queries import training_pieces
from foreshock.llm.simhash import assign_fingerprint_groups
from foreshock.llm.suffix_dedup import remove_duplicate_substrings


def drop_low_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    model = train_line_model(docs, read_table(spark, input_dir, "labels"))
    return restore_input_columns(
        score_quality(docs, model, whole_row=True).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, with null ids ordered last.

    Exact duplicate rows are reduced to one row, as are all null and blank texts together.
    """
    keyed_df = add_document_key(docs, whole_row=True)
    groups_df = assign_fingerprint_groups(
        keyed_df.drop("document"), shingle_words=4, max_distance=4
    )
    members_df = stored(
        groups_df.groupBy("group", "doc_id", *DOC_KEY_COLUMNS).count(), "group-members"
    )
    first_member = F.min(
        F.struct(F.col("doc_id").isNull(), *DOC_KEY_COLUMNS, "count")
    ).alias("first")
    canonical_df = (
        members_df.groupBy("group")
        .agg(first_member)
        .select(*[f"first.{name}" for name in (*DOC_KEY_COLUMNS, "count")])
    )
    duplicate_keys_df = (
        members_df.select(*DOC_KEY_COLUMNS)
        .join(canonical_df, DOC_KEY_COLUMNS, "left")
        .where(~F.col("count").eqNullSafe(1))
    )
    # Only keys of non-canonical rows and repeated canonical rows are listed. If there are few, no other text is shuffled.
    stored_keys_df = stored(duplicate_keys_df, "near-duplicates")
    unique_df = keyed_df.join(stored_keys_df, DOC_KEY_COLUMNS, "left_anti")
    repeated_keys_df = stored_keys_df.where(F.col("count") > 1)
    if repeated_keys_df.isEmpty():
        return restore_input_columns(unique_df)
    # Spark applies this limit within each input partition first, so a heavily duplicated row does not become a hot key.
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(F.to_json("document"))
    )
    deduplicated_df = (
        keyed_df.join(repeated_keys_df, DOC_KEY_COLUMNS, "left_semi")
        .withColumn("copy", row_number)
        .where("copy = 1")
        .drop("copy")
    )
    return restore_input_columns(unique_df.unionByName(deduplicated_df))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more bytes that occur in an earlier document, and drop documents this leaves empty.

    ``n_chars`` is recomputed for modified texts. Null texts, empty texts and duplicate rows pass through.
    """
    deduplicated_df = remove_duplicate_substrings(
        docs, min_bytes=50, whole_row=True
    ).where((F.col("n_removed") == 0) | (F.col("text") != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("document.n_chars")
        )
        deduplicated_df = deduplicated_df.withColumn(
            "document", F.col("document").withField("n_chars", n_chars)
        )
    return restore_input_columns(deduplicated_df)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts, empty texts and duplicates pass through."""
    report_df = measure_contamination(
        docs, read_table(spark, input_dir, "benchmark"), window=10, whole_row=True
    )
    return restore_input_columns(report_df.where(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the pieces with their ids. A null text yields only its end token."""
    return training_pieces(docs)
