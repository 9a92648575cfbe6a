"""Tests for mentions, tone scoring and the sentiment table. The headlines and the toy classifier are synthetic."""

import json
import math
import random
import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from foreshock.models.text import make_onnx_loader
from foreshock.operators.substrings import SubstringMatcher
from foreshock.plans.sentiment import daily, mentions, tone
from foreshock.specs import build_spec_query
from tests.support import (
    assert_matches_sql,
    day,
    write_landing,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
)

LEXICON = [
    {"word": "grim", "valence": -2.0},
    {"word": "élan", "valence": 1.0},
    {"word": "meh", "valence": 0.125},
]
COMPANIES = [
    {"company_id": 1, "ticker": "ACM", "company_name": "Acme Inc"},
    {"company_id": 2, "ticker": "B.X", "company_name": None},
]


def make_entry(
    entry_id, title, summary=None, ticker=None, fetched=10, published=None
) -> dict:
    timestamps = {
        "fetched_at": timestamp_at(fetched),
        "published_at": None if published is None else timestamp_at(published),
    }
    return {
        "entry_id": entry_id,
        "feed_name": "wire",
        "ticker": ticker,
        "title": title,
        "summary": summary,
        **timestamps,
    }


@pytest.mark.parametrize("whole_words", [False, True])
def test_substring_matcher_agrees_with_brute_force_search(
    spark, as_if_large, whole_words
):
    rng = random.Random(6)
    alphabet = "ab1.é\U00020001📉?"
    words = sorted(
        {"".join(rng.choices(alphabet, k=rng.choice([1, 3, 4, 6]))) for _ in range(40)}
    )
    texts = ["".join(rng.choices(alphabet + "  ", k=40)) for _ in range(60)]
    texts += ["", "".join(rng.choices(alphabet, k=3000))]
    pattern = r"(?<!\w){}(?!\w)" if whole_words else "{}"
    expected = [
        (text_no, word_no)
        for text_no, text in enumerate(texts)
        for word_no, word in enumerate(words)
        if re.search(pattern.format(re.escape(word)), text)
    ]
    matcher = SubstringMatcher(
        spark.createDataFrame(list(enumerate(words)), "word_no int, word string"),
        whole_words,
    )
    assert (
        collect_sorted_rows(
            matcher.find(
                spark.createDataFrame(
                    list(enumerate(texts)), "text_no int, text string"
                )
            )
        )
        == expected
    )


def test_mentions_by_substring_and_by_whole_word(spark, tmp_path):
    entries = [
        make_entry(1, "Tariffs rose since May"),
        *[make_entry(2, "ACME's JOB", "CUTS hit b.x")] * 3,
        make_entry(3, "Layoff at B.X", ticker="ACM", published=3),
        make_entry(4, "Acme layoff", published=2.999),
        make_entry(5, "Acme layoff", ticker="UNTRACKED"),
        make_entry(6, "Acme job  cut"),
        make_entry(7, None, "filler " * 3000 + "Acme redundancies", published=99),
    ]
    landing_dir = write_landing(tmp_path, companies=COMPANIES, feed_entries=entries)
    whole_word_matches = [
        (2, "ACM", "wire"),
        (2, "B.X", "wire"),
        (3, "ACM", "own_feed"),
        (7, "ACM", "wire"),
    ]
    assert (
        collect_sorted_rows(
            mentions.feed_mentions_whole_word(spark, landing_dir),
            "entry_id",
            "ticker",
            "via",
        )
        == whole_word_matches
    )
    assert collect_sorted_rows(
        mentions.feed_mentions(spark, landing_dir), "entry_id", "ticker", "via"
    ) == [(1, "ACM", "wire"), *whole_word_matches]


def test_tone_counts_repeated_words_and_deduplicates_entries(spark, tmp_path):
    entries = [
        *[make_entry(1, "GRIM-grim", "<b>Élan</b>2")] * 3,
        make_entry(2, "meh elan"),
        make_entry(3, " "),
        make_entry(4, "42"),
    ]
    assert collect_sorted_rows(
        tone.entry_tone(
            spark, write_landing(tmp_path, feed_entries=entries, tone_lexicon=LEXICON)
        )
    ) == [
        (1, 3, -3 / math.sqrt(24), -1),
        (2, 1, 0.125 / math.sqrt(15 + 0.125**2), 0),
        (3, 0, None, None),
        (4, 0, 0.0, 0),
    ]


def test_only_valid_retry_replaces_news_page(spark, tmp_path):
    def make_page(*titles):
        return json.dumps({"articles": [{"title": title} for title in titles]})

    responses = [
        ("A", 1, make_page("élan")),
        ("A", 1, make_page("grim", " ")),
        ("A", 1, "{}"),
        ("A", 2, make_page("x")),
        ("B", 1, None),
    ]
    rows = [
        {
            "response_id": response_id,
            "ticker": ticker,
            "page_no": page_no,
            "body": body,
            "fetched_at": timestamp_at(0),
        }
        for response_id, (ticker, page_no, body) in enumerate(responses)
    ]
    scores = tone.news_daily_scores(
        spark, write_landing(tmp_path, news_responses=rows, tone_lexicon=LEXICON)
    )
    assert collect_sorted_rows(scores) == [
        ("A", day(0), 3, -0.5),
        ("B", day(0), 0, 0.0),
    ]


def test_model_scores_full_text_and_falls_back_to_lexicon(spark, tmp_path):
    def working_loader():
        return lambda texts: [
            "POSITIVE" if "boom" in text else "neutral" for text in texts
        ]

    def failing_loader():
        raise OSError("no weights")

    entries = [
        *[make_entry(1, "grim boom")] * 2,
        make_entry(2, "x " * 900, "boom"),
        make_entry(3, None),
        make_entry(4, "y"),
    ]
    entries.append(make_entry(5, "x " * 300, "boom " * 300))
    landing_dir = write_landing(tmp_path, feed_entries=entries, tone_lexicon=LEXICON)
    model_tone_df = tone.text_model_tone(
        spark, landing_dir, [failing_loader, working_loader]
    )
    assert collect_sorted_rows(model_tone_df) == [
        (entry_id, value, "model")
        for entry_id, value in enumerate([1, 0, None, 0, 1], 1)
    ]
    assert collect_sorted_rows(
        tone.text_model_tone(spark, landing_dir, [failing_loader, f"{tmp_path}/absent"])
    )[0] == (1, -1, "lexicon")


def bag_of_words_onnx(weights: np.ndarray) -> bytes:
    """Return an ONNX model that sums one row of weights per token, encoded directly in the protobuf wire format."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_message(*fields: tuple[int, int | bytes]) -> bytes:
        return b"".join(
            (
                encode_varint(field_number << 3) + encode_varint(value)
                if isinstance(value, int)
                else encode_varint(field_number << 3 | 2)
                + encode_varint(len(value))
                + value
            )
            for field_number, value in fields
        )

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, element_type)))))
        )

    reduce_attributes = (5, encode_message((1, b"axes"), (8, 1), (20, 7))), (
        5,
        encode_message((1, b"keepdims"), (3, 0), (20, 2)),
    )
    graph = encode_message(
        (
            1,
            encode_message(
                (1, b"weights"), (1, b"input_ids"), (2, b"rows"), (4, b"Gather")
            ),
        ),
        (
            1,
            encode_message(
                (1, b"rows"), (2, b"logits"), (4, b"ReduceSum"), *reduce_attributes
            ),
        ),
        (
            5,
            encode_message(
                *[(1, size) for size in weights.shape],
                (2, 1),
                (8, b"weights"),
                (9, weights.tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"logits", 1)),
    )
    return encode_message((1, 7), (7, graph), (8, encode_message((2, 11))))


def export_classifier(model_dir: Path, **config: int) -> str:
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir.mkdir()
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "averted": 1, "looms": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    labels = dict(enumerate(["neutral", "positive", "negative"]))
    (model_dir / "config.json").write_text(json.dumps({"id2label": labels, **config}))
    (model_dir / "model.onnx").write_bytes(
        bag_of_words_onnx(np.diag([0, 1, 1]).astype(np.float32))
    )
    return str(model_dir)


def test_text_over_max_sequence_length_is_chunked_without_truncation(
    spark, tmp_path, monkeypatch
):
    classify = make_onnx_loader(
        spark, export_classifier(tmp_path / "short-sighted", max_position_embeddings=16)
    )()
    session_cls = pytest.importorskip("onnxruntime").InferenceSession
    input_batches = []
    original_run = session_cls.run
    monkeypatch.setattr(
        session_cls,
        "run",
        lambda *args: input_batches.append(args[-1]["input_ids"])
        or original_run(*args),
    )
    texts = ["looms " * 40 + "裁 averted " * 60, "裁 " * 100 + "looms", "looms"]
    assert classify(texts) == ["positive", "neutral", "negative"]
    assert input_batches[0].shape[1] == 16 and np.bincount(input_batches[0].ravel())[
        1:
    ].tolist() == [60, 42]


def test_exported_classifier_scores_sentiment_table(spark, tmp_path):
    entries = [
        make_entry(1, "the layoff is averted", ticker="ACM"),
        make_entry(2, "layoff looms", ticker="B.X"),
    ]
    landing_dir = write_landing(
        tmp_path / "landed", companies=COMPANIES, feed_entries=entries
    )
    sentiment_df = daily.sentiment_daily_load(
        spark, landing_dir, text_models=[export_classifier(tmp_path / "classifier")]
    )
    assert dict(
        collect_sorted_rows(sentiment_df, "ticker", "sentiment_score")
    ) == pytest.approx({"ACM": 1, "B.X": -1})


def test_classifiers_ship_to_executors_as_files_without_name_collisions(
    spark, tmp_path, monkeypatch
):
    add_file = spark.sparkContext.addFile

    def add_file_in_cluster_mode(path: str, recursive: bool = False) -> None:
        assert Path(path).is_file(), "A cluster refuses local folders."
        add_file(path, recursive)

    monkeypatch.setattr(spark.sparkContext, "addFile", add_file_in_cluster_mode)
    landing_dir = write_landing(
        tmp_path / "landed", feed_entries=[make_entry(1, "layoff looms")]
    )
    for label, expected in {"negative": -1, "positive": 1}.items():
        (tmp_path / label).mkdir()
        model_dir = export_classifier(tmp_path / label / "model")
        Path(model_dir, "config.json").write_text(
            json.dumps({"id2label": {0: "neutral", 1: "neutral", 2: label}})
        )
        for _ in range(2):
            assert collect_sorted_rows(
                tone.text_model_tone(spark, landing_dir, [model_dir])
            ) == [(1, expected, "model")]


def test_lookback_covers_gap_since_last_run():
    assert [
        days for _, days in daily.compute_lookbacks([day(0), day(1), day(5), day(90)])
    ] == [8, 2, 5, 30]
    assert daily.compute_lookbacks([day(5)], previous_run=day(3)) == [(day(5), 3)]


def test_incremental_load_is_idempotent_and_matches_full_load(
    spark, few_tables, tmp_path
):
    static_tables = {
        name: run_sql(f"FROM {name}", few_tables).to_pylist()
        for name in ("companies", "tone_lexicon")
    }
    for run_idx, cutoff in enumerate(
        [datetime(2024, 11, 1, 12), datetime(2026, 1, 1), datetime(2026, 1, 1)]
    ):
        source_tables = {
            name: run_sql(
                f"FROM {name} WHERE fetched_at < '{cutoff}'", few_tables
            ).to_pylist()
            for name in daily.TEXT_SOURCES
        }
        sentiment_df = daily.sentiment_daily_load(
            spark,
            write_landing(tmp_path / str(run_idx), **static_tables, **source_tables),
            f"{tmp_path}/out",
        )
    assert_matches_sql(sentiment_df, build_spec_query("sentiment_table"), few_tables)


def test_load_writes_only_when_at_least_one_source_has_data(spark, tmp_path, warehouse):
    daily.sentiment_daily_load(
        spark,
        write_landing(tmp_path / "none", companies=COMPANIES),
        warehouse.folder.path,
    )
    assert not warehouse.sentiment.exists()
    feeds_only = {
        "feed_entries": [make_entry(1, "grim Acme layoff")],
        "news_responses": None,
    }
    landing_dir = write_landing(
        tmp_path / "one", companies=COMPANIES, tone_lexicon=LEXICON, **feeds_only
    )
    expected_score = pytest.approx(-1)
    assert collect_sorted_rows(
        daily.sentiment_daily_load(spark, landing_dir, warehouse.folder.path)
    ) == [
        ("ACM", day(10), expected_score, expected_score, 1.0),
        ("B.X", day(10), 0.0, 0.0, 0.0),
    ]


def test_texts_rejected_by_model_are_skipped_but_counted(
    spark, tmp_path, warehouse, caplog
):
    def rejecting_loader():
        def score_text(text: str) -> int:
            if "Acme" not in text:
                raise ValueError("made-up refusal")
            return -("grim" in text)

        return lambda texts: [score_text(text) for text in texts]

    titles = [
        "Acme layoff",
        "ACME layoff grim",
        "Acme layoff " + "filler " * 300 + "grim",
    ] * 30
    articles = [
        {"title": "Acme", "description": "grim"},
        {"title": "élan"},
        {"title": "\u00a0"},
    ]
    landing_dir = write_landing(
        tmp_path,
        companies=COMPANIES,
        tone_lexicon=LEXICON,
        feed_entries=[
            make_entry(entry_id, title, "b.x") for entry_id, title in enumerate(titles)
        ],
        news_responses=[
            {
                "response_id": day_offset,
                "ticker": "ACM",
                "body": json.dumps({"articles": page}),
                "fetched_at": timestamp_at(day_offset),
            }
            for day_offset, page in {10: articles, 11: articles[1:]}.items()
        ],
    )
    sentiment_df = daily.sentiment_model_load(
        spark, landing_dir, warehouse.folder.path, [rejecting_loader]
    )
    assert collect_sorted_rows(sentiment_df.drop("sentiment_score_ma7d")) == [
        ("ACM", day(10), pytest.approx((-0.5 * 90 - 3) / 93), 90, 61, 31),
        ("ACM", day(11), 0, 0, 0, 1),
        ("B.X", day(10), pytest.approx(-0.5), 90, 60, 30),
        ("B.X", day(11), 0, 0, 0, 0),
    ]
    assert_matches_sql(
        sentiment_df,
        build_spec_query(
            "model_sentiment", rejection="SELECT 'layoff grim|élan' AS pattern"
        ),
        landing_dir,
    )
    assert "The model rejected 62 of 183 articles and mentions" in caplog.text

    lexicon_sentiment_df = daily.sentiment_daily_load(
        spark, landing_dir, warehouse.folder.path
    )
    assert_matches_sql(
        lexicon_sentiment_df, build_spec_query("sentiment_table"), landing_dir
    )
    windowed_tone_df = tone.text_model_tone(spark, landing_dir, [rejecting_loader])
    assert collect_sorted_rows(windowed_tone_df, "entry_id", "tone")[:3] == [
        (0, 0),
        (1, None),
        (2, None),
    ]


def test_missing_model_falls_back_to_lexicon_then_to_counts_only(
    spark, tmp_path, caplog
):
    tables = {
        "companies": COMPANIES[:1],
        "feed_entries": [make_entry(1, "grim Acme layoff")],
    }
    for lexicon, score, scored_count in [(LEXICON, pytest.approx(-1), 1), (None, 0, 0)]:
        landing_dir = write_landing(
            tmp_path / str(scored_count), tone_lexicon=lexicon, **tables
        )
        sentiment_df = daily.sentiment_model_load(
            spark, landing_dir, text_models=[f"{tmp_path}/absent"]
        )
        assert collect_sorted_rows(sentiment_df) == [
            ("ACM", day(10), score, score, 1, scored_count, 0)
        ]
        assert ("neither a sentiment model nor a word list" in caplog.text) == (
            lexicon is None
        )
