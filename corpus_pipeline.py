"""Pipeline from raw documents to packed training sequences: filter, deduplicate twice, decontaminate, pack."""

from pyspark.sql import DataFrame, SparkSession

from foreshock.llm import stages
from foreshock.llm.corpus import read_table, stored

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also contains ``labels`` and ``benchmark``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor does not recompute
    earlier stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
