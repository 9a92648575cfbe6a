import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foreshock.llm.batches import Ragged
from foreshock.llm.crf import ChainField
from foreshock.llm.quality import (
    CONTENT,
    PRIOR_MODEL,
    _compute_line_features,
    score_quality,
    train_line_model,
)
from tests.llm.samples import (
    edge_case_documents,
    split_on_whitespace,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def field_and_chains():
    rng = np.random.default_rng(8)
    sequences = Ragged(rng.normal(size=(12, 4)), np.array([0, 5, 5, 6, 12]))
    return ChainField(rng.normal(size=(4, 3)), rng.normal(size=(3, 3))), sequences


def path_scores(crf: ChainField, sequence: np.ndarray) -> dict[tuple, float]:
    emissions = sequence @ crf.weights
    return {
        path: sum(emissions[pair] for pair in enumerate(path))
        + sum(crf.transitions[pair] for pair in pairwise(path))
        for path in product(range(len(crf.transitions)), repeat=len(sequence))
    }


def test_viterbi_finds_highest_scoring_path(field_and_chains):
    crf, sequences = field_and_chains
    scores_by_sequence = [
        path_scores(crf, sequences[row]) for row in range(len(sequences))
    ]
    assert crf.decode(sequences).tolist() == [
        label for scores in scores_by_sequence for label in max(scores, key=scores.get)
    ]


def test_forward_backward_matches_finite_differences(field_and_chains):
    crf, sequences = field_and_chains
    rng = np.random.default_rng(9)
    labels = Ragged(rng.integers(3, size=12), sequences.offsets)

    def loss() -> float:
        scores_and_paths = [
            (path_scores(crf, sequences[row]), tuple(labels[row]))
            for row in range(len(sequences))
        ]
        return sum(
            np.logaddexp.reduce(list(map(float, scores.values()))) - scores[path]
            for scores, path in scores_and_paths
        )

    for param, gradient in zip(
        crf, crf.gradients(sequences, labels.values), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = loss()
        param += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(10)
    fragments = ["a ", "a ", "b ", "é\t", "#|", "\n", "\n", "\r\n", " \n", "\u00a0"]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=3 * doc_id))) for doc_id in range(120)
    ] + edge_case_documents()

    def reference_metrics(doc_id, text):
        words = split_on_whitespace(text, lower=False)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        num_repeated_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )
        num_symbols = sum(character in "#*$%&|<>" for character in text or "")
        failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
        return (
            doc_id,
            len(words),
            len("".join(words)),
            num_symbols,
            len(lines) - len(set(lines)),
            num_repeated_words,
            failed,
        )

    result_df = score_quality(create_documents_df(spark, documents))
    assert collect_sorted_rows(result_df, *result_df.columns[:7]) == in_order(
        reference_metrics(*document) for document in documents
    )
    assert result_df.where("kept and base_failed").isEmpty()
    assert collect_sorted_rows(
        score_quality(create_documents_df(spark, [(1, None)]))
    ) == [(1, 0, 0, 0, 0, 0, True, False, 0.0, [])]
    assert score_quality(create_documents_df(spark, [])).isEmpty()


def test_content_ratio_determines_whether_document_is_kept(spark):
    menu = " | ".join(generate_text("menu", 20).split()).rstrip(".")
    paragraph = generate_text("body", 80).replace("\n", " ")
    documents = [
        (1, f"{menu}\n\n{paragraph}\nBUY NOW!!! $$$"),
        (2, f"{menu}\n{paragraph[:60]}."),
    ]
    result_df = score_quality(create_documents_df(spark, documents))
    assert collect_sorted_rows(
        result_df, "doc_id", "base_failed", "kept", "boilerplate_lines"
    ) == [
        (1, False, True, [0, 3]),
        (2, False, False, [0]),
    ]


def test_filter_decision_matches_brute_force_decoding(spark):
    rng = random.Random(11)
    lines = [
        *(generate_text(number, 4 + number).replace("\n", " ") for number in range(12)),
        "BUY NOW!!! $$$",
        "1 2 3 4 5",
    ]
    lines += [" | ".join(generate_text(-number, 25).split()) for number in range(1, 7)]
    documents = [
        (doc_id, "\n".join(rng.sample(lines, rng.randint(1, 7))))
        for doc_id in range(80)
    ]
    results = collect_sorted_rows(
        score_quality(create_documents_df(spark, documents)),
        "doc_id",
        "base_failed",
        "kept",
        "content_share",
    )
    for (_, text), (_, failed, kept, content_share) in zip(
        documents, results, strict=True
    ):
        scores = path_scores(
            PRIOR_MODEL,
            _compute_line_features(Ragged.of_bytes(pa.array([text]))).features.values,
        )
        char_counts = [len("".join(line.split())) for line in text.split("\n")]
        content_chars = sum(
            size
            for size, label in zip(
                char_counts, max(scores, key=scores.get), strict=True
            )
            if label == CONTENT
        )
        assert content_share == pytest.approx(
            content_chars / sum(char_counts)
        ) and kept == (not failed and 2 * content_chars >= sum(char_counts))
    assert {kept for _, failed, kept, _ in results if not failed} == {False, True}


def test_predicts_held_out_labels(spark, tables):
    documents_df, labels_df = (
        spark.read.parquet(f"{tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_line_model(documents_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = (
        score_quality(documents_df, model)
        .where("not base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert (
        model is not PRIOR_MODEL
        and keep_rate_by_label[1] > 0.98
        and keep_rate_by_label[0] < 0.1
    )

    paragraph = generate_text("paragraph", 80).replace("\n", " ")
    unterminated_df = create_documents_df(
        spark, [(1, paragraph[:-3]), (2, paragraph.replace(".", "").lower())]
    )
    assert collect_sorted_rows(score_quality(unterminated_df, model), "kept") == [
        (True,),
        (True,),
    ]


def test_uninformative_labels_fall_back_to_prior_model(spark):
    rows = [(905, 1), (906, 0), (906, 1), (907, None), (None, 0), (900, 0)]
    for labels in ([], rows):
        labels = spark.createDataFrame(labels, "doc_id long, quality int")
        assert (
            train_line_model(
                create_documents_df(spark, edge_case_documents(100)), labels
            )
            is PRIOR_MODEL
        )
