import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foreshock.llm import lm_scoring
from foreshock.llm.batches import Ragged
from foreshock.llm.lm_scoring import ModelConfig, score_texts
from foreshock.llm.log_bilinear import LogBilinear
from foreshock.llm.queries import language_model_scores
from tests.llm.samples import (
    edge_case_documents,
    split_on_whitespace,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def random_model():
    rng = np.random.default_rng(3)
    return LogBilinear(
        rng.normal(size=(6, 4)),
        rng.normal(size=(2, 4, 4)),
        rng.normal(size=5),
        np.arange(1, 6) / 15,
    )


@pytest.fixture
def factored_model(random_model):
    """Return a class-factored model in which symbols 5 to 7 are the classes of words 8 to 12."""
    return random_model.with_words(
        np.array([0, 0, 0, 3, 3]),
        np.array([2, 1, 2]),
        np.array([0.1, 0.2, 0.3, 0.5, 0.25]),
    )


def test_word_probabilities_start_as_fraction_of_stem_and_stay_normalised(
    random_model, factored_model
):
    def probabilities(model, history, symbols):
        return np.exp(
            model.log_probabilities(
                np.tile(np.array(history)[:, None], len(symbols)), np.array(symbols)
            )
        )

    leaves = [*range(5), *range(8, 13)]
    fractions = [0.4, 1, 1, 0.25, 1, 0.1, 0.2, 0.3, 0.5, 0.25]
    expected = (
        probabilities(random_model, [0, 3], [*range(5), *factored_model.stems])
        * fractions
    )
    assert probabilities(factored_model, [9, 12], leaves) == pytest.approx(expected)
    randomised_model = factored_model.with_parameters(
        np.random.default_rng(5).normal(size=len(factored_model.flattened()))
    )
    for history in ([13, 13], [9, 12], [1, 10]):
        assert probabilities(randomised_model, history, leaves).sum() == pytest.approx(
            1
        )


def test_history_word_gradient_propagates_to_stem(factored_model):
    rng = np.random.default_rng(6)
    model = factored_model.with_parameters(
        rng.normal(size=len(factored_model.flattened()))
    )
    histories = rng.integers(14, size=(2, 9))
    symbols = rng.integers(13, size=9)
    noise_samples = rng.integers(13, size=(3, 4))

    def loss() -> float:
        inputs = model.features + np.pad(model.features[model.stems], ((8, 1), (0, 0)))
        predicted = sum(
            inputs[prev_symbols] @ matrix
            for prev_symbols, matrix in zip(histories, model.context, strict=True)
        )
        logits = (
            predicted @ model.features[:-1].T + model.bias - np.log(4 * model.noise)
        )
        noise_logits = np.take_along_axis(
            logits, np.repeat(noise_samples, 3, axis=0), axis=1
        )
        return (
            np.logaddexp(0, -logits[np.arange(9), symbols])
            + np.logaddexp(0, noise_logits).sum(axis=1)
        ).mean()

    for param, gradient in zip(
        model.parameters, model.gradients(histories, symbols, noise_samples)
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = loss()
        param += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_probabilities_sum_to_one_after_any_history(random_model):
    for history in ([5, 5], [0, 5], [3, 1]):
        histories = np.repeat(np.array(history)[:, None], 5, axis=1)
        assert np.exp(
            random_model.log_probabilities(histories, np.arange(5))
        ).sum() == pytest.approx(1)


def test_histories_do_not_cross_document_boundaries(random_model):
    texts = Ragged(np.array([0, 1, 2, 3, 4]), np.array([0, 3, 3, 5]))
    assert random_model.histories(texts).tolist() == [[5, 0, 1, 5, 3], [5, 5, 0, 5, 5]]


def test_noise_contrastive_gradient_matches_finite_differences(random_model):
    rng = np.random.default_rng(4)
    histories = rng.integers(6, size=(2, 9))
    symbols = rng.integers(5, size=9)
    noise_samples = rng.integers(5, size=(3, 4))
    features, context, bias, noise, *_ = random_model

    def loss() -> float:
        predicted = sum(
            features[prev_symbols] @ matrix
            for prev_symbols, matrix in zip(histories, context, strict=True)
        )
        logits = predicted @ features[:-1].T + bias - np.log(4 * noise)
        noise_logits = np.take_along_axis(
            logits, np.repeat(noise_samples, 3, axis=0), axis=1
        )
        return (
            np.logaddexp(0, -logits[np.arange(9), symbols])
            + np.logaddexp(0, noise_logits).sum(axis=1)
        ).mean()

    for param, gradient in zip(
        random_model.parameters,
        random_model.gradients(histories, symbols, noise_samples),
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = loss()
        param += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("shipped", [2**18, 200])
def test_counts_and_unigram_scores_match_brute_force(spark, monkeypatch, shipped):
    monkeypatch.setattr(lm_scoring, "SHIPPED_TOKENS", shipped)
    documents = [
        *((doc_id, generate_text(doc_id, 50) + " " + "x" * 40) for doc_id in range(30)),
        *edge_case_documents(),
    ]
    tokenised = [
        (doc_id, doc_id is None or doc_id % 4 == 3, [*split_on_whitespace(text), None])
        for doc_id, text in documents
    ]
    counts = Counter(
        token for _, held_out, words in tokenised if not held_out for token in words
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = in_order(
        (
            doc_id,
            held_out,
            len(words),
            sum(word in counts for word in words),
            counts.total(),
        )
        + (sum(math.log10((counts[word] + 0.5) / smoothed_total) for word in words),)
        for doc_id, held_out, words in tokenised
    )
    result = collect_sorted_rows(
        score_texts(
            create_documents_df(spark, documents), F.col("doc_id").bitwiseAND(3) != 3
        )
    )
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row[5] for row in result] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in result)


def test_learns_word_order_across_shards_regardless_of_partitioning(spark):
    cycle = "north east south west "
    documents = [(doc_id, cycle * 250) for doc_id in range(400)]
    documents += [(-1, cycle * 25), (-2, "west south east north " * 25)]
    config = ModelConfig(shard_tokens=150_000)
    results = [
        collect_sorted_rows(
            score_texts(
                create_documents_df(spark, documents, num_partitions),
                F.col("doc_id") >= 0,
                config,
            ).where("held_out")
        )
        for num_partitions in (1, 5)
    ]
    (*_, shuffled_base_score, shuffled_score), (
        *_,
        ordered_base_score,
        ordered_score,
    ) = results[0]
    assert shuffled_base_score == pytest.approx(ordered_base_score)
    assert shuffled_score < ordered_base_score < ordered_score / 0.3
    assert [row[-1] for row in results[1]] == pytest.approx(
        [shuffled_score, ordered_score], rel=1e-5
    )


def test_distinguishes_out_of_shortlist_words_within_a_spelling_class(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "SHIPPED_TOKENS", 200)
    words = [f"wo{number:03}" for number in range(400)]
    swapped_words = [
        *words[:300],
        words[350],
        *words[301:350],
        words[300],
        *words[351:],
    ]
    documents = [(doc_id, " ".join(words * 5)) for doc_id in range(200)]
    documents += [(-1, " ".join(words)), (-2, " ".join(swapped_words))]
    scores_df = score_texts(
        create_documents_df(spark, documents), F.col("doc_id") >= 0
    ).where("held_out")
    (*_, swapped_base_score, swapped_score), (*_, base_score, score) = (
        collect_sorted_rows(scores_df)
    )
    assert swapped_base_score == pytest.approx(base_score)
    assert swapped_score < score - 2


@pytest.mark.parametrize("model_bytes", [2**27, 8_000])
def test_scores_match_per_token_reference(spark, monkeypatch, model_bytes):
    captured, original_train = [], lm_scoring.train

    def train_spy(texts, vocabulary, config):
        captured.extend([vocabulary, original_train(texts, vocabulary, config)])
        return captured[-1]

    monkeypatch.setattr(lm_scoring, "train", train_spy)
    documents = [
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(40)),
        (-1, generate_text(-1, 200) + " Unseen!"),
        (-2, None),
    ]
    config = ModelConfig(shortlist=20, min_count=3, model_bytes=model_bytes)
    scores = dict(
        collect_sorted_rows(
            score_texts(
                create_documents_df(spark, documents), F.col("doc_id") >= 0, config
            ),
            "doc_id",
            "score",
        )
    )
    vocabulary, model = captured
    assert 0 < len(model.stems) <= model_bytes // (4 * config.dimensions)

    def tokenise(text):
        return [word.encode() for word in [*split_on_whitespace(text), " "]]

    def lookup_symbol(token):
        (spelling_class,) = lm_scoring.spelling_class(
            Ragged(np.frombuffer(token, np.uint8), np.array([0, len(token)]))
        )
        return symbol_by_token.get(token, spelling_class)

    def embed(symbol):
        is_word = model.top <= symbol < len(model.noise)
        stem_embedding = (
            model.features[model.stems[symbol - model.top]] if is_word else 0
        )
        return model.features[symbol].astype(float) + stem_embedding

    def reference_score(text):
        history = [len(model.noise)] * config.order
        total = 0
        for token in tokenise(text):
            predicted = sum(
                embed(prev_symbol) @ matrix
                for prev_symbol, matrix in zip(history, model.context)
            )
            exp_logits = np.exp(model.features[:-1] @ predicted + model.bias)
            symbol = lookup_symbol(token)
            probability = exp_logits[parents[symbol]] / exp_logits[: model.top].sum()
            if symbol >= model.top:
                probability *= (
                    exp_logits[symbol]
                    / exp_logits[model.top :][
                        parents[model.top :] == parents[symbol]
                    ].sum()
                )
            total += math.log10(
                probability * (counts[token] + 0.5) / smoothed_totals[symbol]
            )
            history.insert(0, symbol)
        return total

    symbol_by_token = {
        row["token"]: row["symbol"] for row in vocabulary.frequent.to_pylist()
    }
    top_level_symbols = np.arange(model.top)
    parents = np.append(
        top_level_symbols,
        np.repeat(top_level_symbols[-len(model.class_sizes) :], model.class_sizes),
    )
    counts = Counter(
        token for doc_id, text in documents if doc_id >= 0 for token in tokenise(text)
    )
    smoothed_totals = Counter(
        dict.fromkeys(range(lm_scoring.NUM_SPELLING_CLASSES), 0.5)
    )
    for token, count in counts.items():
        smoothed_totals[lookup_symbol(token)] += count + 0.5
    for doc_id, text in documents[-4:]:
        assert scores[doc_id] == pytest.approx(reference_score(text), rel=1e-5)


def test_softmax_is_numerically_stable_for_extreme_logits(random_model):
    scaled_model = LogBilinear(
        *(30 * param.astype(np.float32) for param in random_model.parameters),
        random_model.noise,
    )
    log_probs = scaled_model.log_probabilities(
        np.repeat([[3], [1]], 5, axis=1), np.arange(5)
    )
    assert (
        np.isfinite(log_probs).all()
        and log_probs.min() < -1000
        and np.exp(log_probs).sum() == pytest.approx(1, abs=0.05)
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    rows = language_model_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_handles_empty_training_set(spark):
    assert score_texts(create_documents_df(spark, []), F.lit(True)).isEmpty()
    (row,) = score_texts(
        create_documents_df(spark, [(1, "two words")]), F.lit(False)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0)) and row.score <= 1e-3
