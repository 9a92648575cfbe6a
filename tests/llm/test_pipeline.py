import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foreshock.llm.corpus import stored
from tests.llm.samples import (
    edge_case_documents,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows

SHARED = generate_text("shared", 60)
ITEM = generate_text("item", 30)
TEXTS = {
    1: f"{generate_text(1, 900)} {SHARED}",
    2: generate_text(2, 100),
    3: "$$$ ".join(generate_text(3, 100).split()),
    4: generate_text(2, 100),
    5: f"{generate_text(1, 900)} {SHARED} More.",
    6: f"{generate_text(6, 100)}~{SHARED}",
    7: f"{generate_text(7, 100)} {ITEM}",
    8: None,
    9: SHARED,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents_df = create_documents_df(
        spark, [*TEXTS.items(), (2, TEXTS[2])]
    ).withColumn("n_chars", F.length("text").cast("long"))
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    spark.createDataFrame([(2, 1), (3, 0)], "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_filters_expected_documents_and_preserves_schema(spark, folder):
    documents_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids_by_stage = [
        [1, 2, 2, 4, 5, 6, 7, 9],
        [1, 2, 6, 7, 9],
        [1, 2, 6, 7],
        [1, 2, 6],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        documents_df = stored(stage(spark, documents_df, folder), name)
        assert documents_df.dtypes == input_df.dtypes
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(documents_df, "doc_id")
        ] == expected, name
    remaining_texts = {1: TEXTS[1], 2: TEXTS[2], 6: generate_text(6, 100) + "~"}
    expected = [
        (doc_id, text, len(text), "extra") for doc_id, text in remaining_texts.items()
    ]
    assert (
        collect_sorted_rows(documents_df, "doc_id", "text", "n_chars", "document")
        == expected
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(corpus_pipeline.STAGES[-1][1](spark, documents_df, folder))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = edge_case_documents()
    result_df = stage(spark, create_documents_df(spark, documents), folder)
    if name == "packing":
        assert collect_sorted_rows(result_df.where("start = 0"), "doc_id") == in_order(
            row[:1] for row in documents
        )
    else:
        expected = {
            "quality_rules": [
                row
                for row in documents
                if row[0] in (903, 905, 906, 907, None) and row[1]
            ],
            "simhash_near_dedup": set(documents) - {*documents[1:3], (None, None)},
        }
        assert collect_sorted_rows(result_df, "doc_id", "text") == in_order(
            expected.get(name, documents)
        )
    assert stage(spark, create_documents_df(spark, []), folder).isEmpty()
