"""Test the Jaccard similarity join against a brute-force all-pairs comparison on synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreshock.llm import jaccard
from foreshock.llm.batches import Ragged, sizes_to_offsets
from foreshock.llm.jaccard import find_jaccard_components
from foreshock.llm.prefix_filters import PrefixFilters
from foreshock.llm.queries import similar_documents
from foreshock.llm.shingles import shingle_sets
from tests.llm.samples import (
    edge_case_documents,
    split_on_whitespace,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows


def reference_shingles(text: str | None, length: int) -> set[tuple]:
    words = split_on_whitespace(text)
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_clusters(
    documents: list[tuple], length: int, percent: int
) -> list[tuple]:
    sets = [reference_shingles(text, length) for _, text in documents]
    clusters, degrees = list(range(len(sets))), Counter()
    for i, j in combinations(range(len(sets)), 2):
        if meets_jaccard_threshold(sets[i], sets[j], percent):
            degrees.update([i, j])
            if clusters[i] != clusters[j]:
                clusters = [
                    clusters[i] if cluster == clusters[j] else cluster
                    for cluster in clusters
                ]
    members = [
        (cluster, doc_id)
        for cluster, (doc_id, _) in zip(clusters, documents, strict=True)
        if doc_id is not None
    ]
    min_doc_ids = dict(sorted(members, reverse=True))
    return in_order(
        (row[0], len(sets[n]), min_doc_ids.get(clusters[n]), degrees[n])
        for n, row in enumerate(documents)
    )


def edited(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["odd"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def near_duplicate_corpus() -> list[tuple]:
    """Build dense and sparse clusters, a chain, duplicates, a shared passage, short texts, and pairs at the threshold."""
    numbered_words = [f"w{number}" for number in range(400)]
    texts = [
        *(edited(generate_text("tight", 200), 1, n) for n in range(60)),
        *(edited(generate_text("loose", 120), n % 5, n) for n in range(60)),
        *(
            " ".join(numbered_words[start : start + 103])
            for start in range(100, 290, 8)
        ),
        *[generate_text("copied", 50), generate_text("copied", 50).replace(" ", "\t ")]
        * 15,
        *(generate_text("passage", 100) + " " + generate_text(n, n) for n in range(40)),
        *[
            "a",
            "A",
            "a b",
            "a b c",
            "a b c d",
            "a b c d e",
            "a a a a",
            "a a a a a a",
            "b a",
        ],
        *(" ".join(numbered_words[:end]) for end in (23, 20, 17)),
        edited(generate_text("long", 20_000), 100, 0),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_documents(),
        (None, generate_text("twice", 40)),
    ]


@pytest.mark.parametrize(
    "length, percent, block_sets", [(4, 85, 1024), (4, 85, 3), (2, 50, 7)]
)
def test_components_and_edge_counts_match_brute_force(
    spark, length, percent, block_sets
):
    result_df = find_jaccard_components(
        create_documents_df(spark, near_duplicate_corpus()),
        length,
        percent,
        block_sets=block_sets,
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        near_duplicate_corpus(), length, percent
    )


def test_skipping_connected_blocks_preserves_components(spark, as_if_large):
    result_df = find_jaccard_components(
        create_documents_df(spark, near_duplicate_corpus()),
        4,
        85,
        count_links=False,
        block_sets=3,
    )
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_clusters(near_duplicate_corpus(), 4, 85)
    ]


def test_large_near_duplicate_cluster_avoids_comparing_all_block_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_compare = jaccard._BlockJoin._compare

    def compare_spy(join, pairs, members):
        pair_counts.append(pairs.count())
        return original_compare(join, pairs, members)

    monkeypatch.setattr(jaccard._BlockJoin, "_compare", compare_spy)
    documents = [(n, f"{generate_text('viral', 150)} mark{n}") for n in range(1500)]
    result_df = find_jaccard_components(
        create_documents_df(spark, documents), 4, 85, count_links=False, block_sets=10
    )
    assert collect_sorted_rows(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 300


def test_similar_documents_query_matches_brute_force(spark, tables):
    table = pq.read_table(f"{tables}/documents.parquet")
    expected = brute_force_clusters(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)),
        4,
        85,
    )
    assert collect_sorted_rows(similar_documents(spark, tables)) == [
        row[:3] for row in expected
    ]


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " "), (3, "alone")]])
def test_handles_corpus_without_similar_pairs(spark, documents):
    assert collect_sorted_rows(
        find_jaccard_components(create_documents_df(spark, documents))
    ) == brute_force_clusters(documents, 5, 80)


@given(
    st.lists(
        st.text("aAbÉé \n\x00\xa0", max_size=25) | st.none(), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
@settings(max_examples=300, deadline=None)
def test_hashing_shingles_preserves_set_sizes_and_overlaps(texts, length):
    hashed = shingle_sets(pa.array(texts, pa.string()), length)
    reference = [reference_shingles(t, length) for t in texts]
    assert hashed.sizes.tolist() == list(map(len, reference))
    for i, j in combinations(range(len(texts)), 2):
        assert len(set(hashed[i]) & set(hashed[j])) == len(reference[i] & reference[j])


def test_additional_prefix_orderings_prune_only_false_positives():
    rng = random.Random(3)
    sets = [set(rng.sample(range(300), 40)) for _ in range(100)]
    sets += [
        set(rng.sample(sorted(shingles), rng.randint(32, 40))) for shingles in sets
    ]
    values = np.array([n for shingles in sets for n in shingles], np.uint64)
    offsets = sizes_to_offsets(np.array(list(map(len, sets))))
    table = pa.table(
        {
            "node": np.arange(200),
            "n_shingles": np.diff(offsets),
            "copies": np.ones(200, int),
        }
    )
    true_pairs = {
        pair
        for pair in combinations(range(200), 2)
        if meets_jaccard_threshold(sets[pair[0]], sets[pair[1]], 85)
    }
    false_positives = []
    for num_orderings in (1, 2, 3):
        filters = PrefixFilters(85, num_orderings)
        prefixed = filters.with_prefixes(
            table, Ragged(values, offsets), Ragged(values % 3, offsets)
        )
        candidates = set(
            zip(
                *filters.candidates(prefixed.to_batches()[0], np.arange(200)),
                strict=True,
            )
        )
        assert true_pairs <= candidates
        false_positives.append(len(candidates - true_pairs))
    assert (
        true_pairs
        and false_positives[0] > false_positives[1] > false_positives[2]
        and false_positives[2] < false_positives[0] / 2
    )
