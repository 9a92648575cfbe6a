"""Queries that run each corpus operator with production settings on a full ``input_dir`` table and summarize it."""

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.llm.clustering import cluster_vectors
from foreshock.llm.corpus import in_fold, read_table, stored
from foreshock.llm.decontamination import measure_contamination
from foreshock.llm.jaccard import find_jaccard_components
from foreshock.llm.language import identify_languages, train_language_model
from foreshock.llm.licenses import scan_licenses
from foreshock.llm.lm_scoring import score_texts
from foreshock.llm.packing import pack_documents
from foreshock.llm.quality import score_quality, train_line_model
from foreshock.llm.simhash import find_near_duplicate_groups
from foreshock.llm.suffix_dedup import remove_duplicate_substrings
from foreshock.llm.token_files import read_token_files, write_token_files
from foreshock.llm.tokenizing import read_tokenizer
from foreshock.llm.vector_codes import quantize_vectors
from foreshock.llm.vectors import to_integer_vectors
from foreshock.llm.wrappers import extract_main_text
from foreshock.operators.joins import SkewSafeLookup
from foreshock.workspace import new_scratch_path


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. 20% of documents are ``held_out`` of training to measure accuracy."""
    documents = read_table(spark, input_dir, "documents")
    held_out = in_fold(0)
    predictions_df = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability. 20% of documents are ``held_out`` of the counts and training."""
    return score_texts(read_table(spark, input_dir, "documents"), trains=~in_fold(1))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, input_dir, "pages"))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences, with a checksum instead of its token ids."""
    return training_pieces(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    ).drop("ids")


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into training sequences and return each piece with its token ``ids`` and their checksum."""
    pieces_df = pack_documents(
        documents,
        read_tokenizer("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        capacity=4096,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(read_table(spark, input_dir, "documents")).drop("spans")


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure benchmark contamination per document, with a digest of the matched benchmark items."""
    report_df = measure_contamination(
        *(read_table(spark, input_dir, name) for name in ("documents", "benchmark")),
        window=10
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using a line model trained on labelled documents."""
    documents = read_table(spark, input_dir, "documents")
    model = train_line_model(documents, read_table(spark, input_dir, "labels"))
    return score_quality(documents, model).drop("boilerplate_lines")


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, input_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files for all documents, then read them back to report each document's offset and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, input_dir, "documents"), token_dir, tokenizer, end_id=0
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much of each document duplicates an earlier one, with a digest of the deduplicated bytes."""
    return remove_duplicate_substrings(
        read_table(spark, input_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, quantization error, total error for its label, and a codebook digest."""
    vectors = to_integer_vectors(
        read_table(spark, input_dir, "embeddings"), scale=256, carried=["label"]
    )
    codes_df, codebooks = quantize_vectors(vectors, parts=16, entries=64, rounds=2)
    # Wrap the join key in a struct so that null labels match each other.
    codes_df = codes_df.withColumn("label", F.struct("label"))
    label_errors_df = stored(
        codes_df.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label-errors",
    )
    code = F.lower(F.hex("code")).alias("code")
    digest = F.lit(_digest(codebooks)).alias("codebooks_sha256")
    return (
        SkewSafeLookup(label_errors_df, ["label"])
        .join(codes_df)
        .select("vec_id", code, "error", "label_error", digest)
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and the minimum id in its connected component (Jaccard >= 85%)."""
    documents = read_table(spark, input_dir, "documents")
    return find_jaccard_components(
        documents, shingle_words=4, percent=85, count_links=False
    )


def embedding_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with per-cluster and total inertia and a digest of its centroid."""
    vectors = to_integer_vectors(read_table(spark, input_dir, "embeddings"), scale=256)
    assignments_df, centroids = cluster_vectors(
        vectors, dimensions=64, clusters=40, rounds=5, seed=2
    )
    inertias = dict(assignments_df.groupBy("cluster").agg(F.sum("distance")).collect())
    inertia_by_cluster = F.lit(
        [inertias.get(cluster, 0) for cluster in range(len(centroids))]
    ).cast("array<long>")
    return assignments_df.withColumns(
        {
            "cluster_inertia": F.get(inertia_by_cluster, "cluster"),
            "inertia": F.lit(sum(inertias.values())).cast("long"),
            "centroid_sha256": F.get(
                F.lit(list(map(_digest, centroids))).cast("array<string>"), "cluster"
            ),
        }
    )


def _digest(components: np.ndarray) -> str:
    return sha256(",".join(map(str, components.ravel())).encode()).hexdigest()
