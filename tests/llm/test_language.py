import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from foreshock.llm.gru import PAD_TOKEN, ByteTagger
from foreshock.llm.language import (
    LanguageModel,
    identify_languages,
    detect_language_spans,
    train_language_model,
)
from foreshock.llm.queries import document_languages
from tests.llm.samples import (
    edge_case_documents,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows

SYLLABLES = {
    "north": "sk tr kn ög rst mm".split(),
    "south": "la mi no ra ña ío".split(),
    "east": "да ни ко мы".split(),
}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, SYLLABLES[language]), language)
        for language in SYLLABLES
        for doc_id in range(20)
    ]
    return create_labelled_df(
        spark,
        [*rows, (None, None, "none"), (70, "123", "digits"), (71, "Unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_language_model(lessons, steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    tagger = ByteTagger.random(3, 2, rng, np.float64)
    windows = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=(6, 5))
    windows[4:, 0] = PAD_TOKEN

    def loss() -> float:
        label_probs = np.take_along_axis(
            tagger.probabilities(windows), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[windows != PAD_TOKEN]).mean()

    for param, gradient in zip(
        tagger.parameters, tagger.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = loss()
        param += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_affect_bidirectional_predictions():
    tagger = ByteTagger.random(4, 3, np.random.default_rng(2))
    window = np.array([[7], [8], [9]])
    padded_probs = tagger.probabilities(np.vstack([window, np.full((5, 1), PAD_TOKEN)]))
    np.testing.assert_allclose(
        padded_probs[:3], tagger.probabilities(window), atol=1e-6
    )
    assert not padded_probs[3:].any()


def test_predicts_language_of_held_out_documents(spark, tables):
    ground_truth_df = spark.read.parquet(f"{tables}/documents.parquet")
    held_out_df = (
        document_languages(spark, tables)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
    expected_ids = [
        (doc_id,)
        for (doc_id,) in collect_sorted_rows(ground_truth_df, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert collect_sorted_rows(held_out_df, "doc_id") == expected_ids


def reference_probabilities(tagger: ByteTagger, text: bytes) -> np.ndarray:
    """Run the GRU over the full text once in each direction and return the mean of the per-byte softmax outputs."""
    logits = np.tile(tagger.bias.T.astype(float), (len(text), 1))
    for weights, positions in (
        (tagger.forwards, range(len(text))),
        (tagger.backwards, reversed(range(len(text)))),
    ):
        state = np.zeros(weights.output.shape[1])
        for position in positions:
            input_proj = weights.inputs[:, text[position]]
            hidden_proj = state @ weights.recurrent
            update_gate, reset_gate = 1 / (
                1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[position] += weights.output @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("extra_memory", [0, 3])
def test_windowed_inference_matches_full_sequence_inference(spark, extra_memory):
    tagger = ByteTagger.random(4, 3, np.random.default_rng(3))
    for direction in (tagger.forwards, tagger.backwards):
        direction.inputs[0] += extra_memory
    texts = [
        "a",
        "ab" * 512,
        "ab" * 512 + "c",
        "z" * 1500 + generate_text(1, 700).lower(),
        generate_text(2, 260).lower(),
    ]
    mean_probs = [reference_probabilities(tagger, text.encode()) for text in texts]
    expected = [
        (n, "xyz"[probs.argmax()], pytest.approx(probs.max(), abs=2e-5))
        for n, probs in enumerate(mean_probs)
    ]
    assert (
        collect_sorted_rows(
            identify_languages(
                create_documents_df(spark, enumerate(texts)),
                LanguageModel([*"xyz"], tagger),
            )
        )
        == expected
    )


def test_ties_resolve_to_first_language(spark):
    tagger = ByteTagger.random(2, 2, np.random.default_rng(4))
    tagger.forwards.output[:] = tagger.backwards.output[:] = 0
    assert collect_sorted_rows(
        identify_languages(
            create_documents_df(spark, [(1, "tie")]), LanguageModel([*"ab"], tagger)
        )
    ) == [(1, "a", 0.5)]


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    prefix = generate_text("a", 300, SYLLABLES["north"]) + " "
    suffix = generate_text("b", 900, SYLLABLES["south"])
    documents_df = create_documents_df(spark, [(1, prefix + suffix), (2, None)])
    (_, language, score), _ = collect_sorted_rows(
        identify_languages(documents_df, model)
    )
    assert language == "south" and 0.6 < score < 0.85
    spans = collect_sorted_rows(
        detect_language_spans(documents_df, model), "start", "length", "lang"
    )
    labels = [language for _, length, language in spans for _ in range(length)]
    assert len(labels) == len((prefix + suffix).encode())
    assert labels[: len(prefix.encode())].count("north") > 0.95 * len(prefix.encode())


def test_returns_prediction_for_every_edge_case_row(spark, model):
    documents = edge_case_documents()
    result = collect_sorted_rows(
        identify_languages(create_documents_df(spark, documents), model)
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in documents
    ]
    assert in_order(
        (doc_id, language == "und") for doc_id, language, _ in result
    ) == in_order(expected)
    assert all(
        score == 0 if language == "und" else 1 / 3 <= score <= 1
        for _, language, score in result
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_training_skips_unusable_labels_and_is_independent_of_partitioning(
    lessons, model
):
    retrained_model = train_language_model(lessons.repartition(5), steps=60)
    assert model.languages == retrained_model.languages == sorted(SYLLABLES)
    assert all(
        map(np.array_equal, model.tagger.parameters, retrained_model.tagger.parameters)
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(create_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "Some words")]), empty_model)
    ) == [(1, "und", 0.0)]
