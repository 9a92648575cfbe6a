"""Tests for license scanning and benchmark decontamination."""

import hashlib
import random
from collections import Counter

import pytest

from foreshock.llm.corpus import (
    DOC_KEY_COLUMNS,
    add_document_key,
    stored,
    join_document_texts,
)
from foreshock.llm.decontamination import measure_contamination
from foreshock.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from foreshock.llm.licenses import scan_licenses
from foreshock.llm.queries import benchmark_overlap
from tests.llm.samples import (
    edge_case_documents,
    create_documents_df,
    in_order,
    generate_text,
    split_terms,
)
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, phrase string"
    )


def word_ngrams(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_terms(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_overlap(
    text: str | None, items: list, ngram_size: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of matched words, and the IDs of the matching benchmark items."""
    words = split_terms(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngrams = word_ngrams(item_text, ngram_size)
        for length in {len(ngram) for ngram in ngrams}:
            for start in range(len(words)):
                if tuple(words[start : start + length]) in ngrams:
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def test_counts_every_base_phrase_occurrence(spark, as_if_large):
    rng = random.Random(6)
    parts = [
        "under the",
        "MIT",
        "license",
        "Under-the MIT_License",
        "apache license",
        "version 2",
        "cc by",
        "NC",
        "é",
    ]
    documents = [
        (doc_id, " ".join(rng.choices(parts, k=doc_id))) for doc_id in range(60)
    ] + edge_case_documents()
    documents += [(70, "CC BY-NC cc by nc")] * 2 + [
        (70, "x cc by nc"),
        (None, generate_text(1, 9000) + " cc by nc"),
    ]

    def expected_row(doc_id, text):
        words = split_terms(text)
        phrases = [(label, split_terms(phrase)) for label, phrase, *_ in BASE_PHRASES]
        matches = [
            (pos, label)
            for label, terms in phrases
            for pos in range(len(words))
            if words[pos : pos + len(terms)] == terms
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    result = scan_licenses(create_documents_df(spark, documents))
    assert collect_sorted_rows(result, *result.columns[:6]) == in_order(
        expected_row(*document) for document in documents
    )
    assert result.where("labels != base_labels or score != int(n_base > 0)").isEmpty()


def min_edit_distance(pattern: list[str], words: list[str]) -> int:
    """Return the minimum edit distance between ``pattern`` and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != pattern_word),
                )
            )
    return min(row)


def test_edited_notices_are_scored_by_min_edit_distance(spark):
    # The license notice is synthetic.
    rng = random.Random(5)
    template_words = [f"clause{i}" for i in range(30)]
    documents = []
    for doc_id in range(400):
        words = list(template_words)
        for _ in range(doc_id % 9):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
        documents.append(
            (
                doc_id,
                " ".join(
                    ["before"] * rng.randrange(8) + words + ["after"] * rng.randrange(8)
                ),
            )
        )
    edit_distances = [
        min_edit_distance(template_words, text.split()) for _, text in documents
    ]
    result = scan_licenses(
        create_documents_df(spark, documents),
        [LicenseTemplate("made-up", " ".join(template_words), 0.8)],
    )
    assert {0, 6, 7} <= set(edit_distances)
    assert collect_sorted_rows(result, "doc_id", "labels", "score") == [
        (
            (doc_id, "made-up", pytest.approx(1 - distance / 30))
            if distance <= 6
            else (doc_id, "", 0)
        )
        for doc_id, distance in enumerate(edit_distances)
    ]


def test_edited_notices_match_across_adjacent_diagonals(spark):
    text_by_label = {template.label: template.text for template in NOTICES}
    words = text_by_label["mit"].split()
    edited = " ".join([*words[:8], "really", "truly", *words[8:15], *words[16:]])
    documents = [
        (1, f"{generate_text(1, 20)} {edited} {generate_text(2, 20)}"),
        (2, " ".join(words[15:] + words[:15])),
        (3, " ".join(words[:12])),
        (4, text_by_label["gpl-3"] + " All rights reserved."),
        (5, text_by_label["gpl-3"].replace("GNU", "GNU Lesser")),
        (6, " ".join(words[2:])),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in scan_licenses(create_documents_df(spark, documents)).collect()
    }
    labels = [rows_by_id[doc_id].labels for doc_id, _ in documents]
    assert labels == ["mit", "", "", "all-rights-reserved,gpl-3", "lgpl", "mit"]
    assert rows_by_id[1].spans == [
        (20, len(words) + 1, "mit", pytest.approx(1 - 3 / len(words)))
    ]
    assert not any(row.n_base for row in rows_by_id.values())


def test_long_license_matches_across_diagonals_within_edit_budget(spark):
    words = [f"clause{i}" for i in range(100)]
    document = " ".join([*words[:50], *["inserted"] * 9, *words[50:]])
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, document)]),
        [LicenseTemplate("made-up", " ".join(words), 0.9)],
    ).collect()
    assert row.spans == [(0, 109, "made-up", pytest.approx(0.91))]


def test_rejects_template_that_voting_could_miss(spark):
    with pytest.raises(ValueError, match="public domain"):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("free", "Public domain")]
        )


@pytest.mark.parametrize("large", [False, True])
def test_phrase_and_proximity_matches_equal_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(7)

    def random_text(n_words: int) -> str:
        return " ".join(
            rng.choices(["a", "B", "b,", "c", "d", "É", "é", "f", "g", "h"], k=n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 9))) for item_id in range(5, 17)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "漢字"),
        (None, "two words"),
        (4, "la la la la la"),
        items[0],
        (5, "unseen a b"),
    ]
    documents = [
        (doc_id, random_text(doc_id)) for doc_id in range(80)
    ] + edge_case_documents(3000)
    documents += [(906, items[1][1]), (None, items[2][1]), (None, items[2][1])]
    term_counts = Counter(word for _, text in documents for word in split_terms(text))

    def has_proximity_match(words: list[str], ngram: tuple[str, ...]) -> bool:
        anchor_offset = min(range(len(ngram)), key=lambda pos: term_counts[ngram[pos]])
        return any(
            all(
                word in words[max(pos - 1, 0) : max(pos + 2, 0)]
                for pos, word in enumerate(ngram, anchor_pos - anchor_offset)
            )
            for anchor_pos in range(len(words))
            if words[anchor_pos] == ngram[anchor_offset]
        )

    def expected_row(doc_id, text):
        n_words, n_hit, exact_ids = reference_overlap(text, items, 4)
        words = split_terms(text)
        near_ids = {
            str(item_id)
            for item_id, item_text in items
            if any(
                has_proximity_match(words, ngram) for ngram in word_ngrams(item_text, 4)
            )
        }
        return (
            doc_id,
            n_words,
            n_hit,
            exact_ids,
            sorted(near_ids - {"None", *exact_ids}),
            n_hit > 0,
        )

    result = collect_sorted_rows(
        measure_contamination(
            create_documents_df(spark, documents),
            benchmark(spark, items),
            window=4,
            slack=1,
        )
    )
    assert result == in_order(expected_row(*document) for document in documents)
    assert any(row[4] for row in result)


def test_benchmark_overlap_query_matches_brute_force(spark, few_tables):
    items = collect_sorted_rows(spark.read.parquet(f"{few_tables}/benchmark.parquet"))
    expected = []
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{few_tables}/documents.parquet"), "doc_id", "text"
    ):
        n_words, n_hit, matched_ids = reference_overlap(text, items, 10)
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(matched_ids), digest, n_hit > 0))
    assert (
        collect_sorted_rows(benchmark_overlap(spark, few_tables).drop("n_near_items"))
        == expected
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert measure_contamination(
        create_documents_df(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert collect_sorted_rows(
        measure_contamination(
            create_documents_df(spark, [(1, "a b")]), benchmark(spark, [])
        )
    ) == [(1, 2, 0, [], [], False)]


def test_per_document_results_are_not_broadcast_even_when_small(spark, capsys):
    documents = spark.range(40).selectExpr(
        "id AS doc_id", "'under the mit license' AS text"
    )
    keyed_df = add_document_key(documents)
    results_by_join_type = {
        "LeftOuter": [
            measure_contamination(documents, benchmark(spark, [(1, "mit license")])),
            scan_licenses(documents),
        ],
        "Inner": [
            join_document_texts(
                stored(keyed_df.select(*DOC_KEY_COLUMNS), "found"), keyed_df
            )
        ],
    }
    for join_type, results in results_by_join_type.items():
        for result in results:
            result.explain()
            (join_line,) = [
                line
                for line in capsys.readouterr().out.splitlines()
                if "Join" in line and join_type in line
            ]
            assert "SortMergeJoin" in join_line and result.count() == 40
