"""Tests for similarity joins and name groups against a brute-force pairwise comparison. All names are synthetic."""

import random
from itertools import combinations, pairwise

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreshock.functions.subsequence import subsequence_length, subsequence_lengths
from foreshock.operators import similarity
from foreshock.operators.components import connected_components
from foreshock.operators.signatures import (
    LONG_LCS_LENGTH,
    block_picks,
    block_signatures,
    min_lcs_length,
    generate_sliding_patterns,
)
from foreshock.operators.similarity import (
    generate_candidate_pairs,
    similar_to_targets,
    similarity_self_join,
)
from foreshock.plans.employers.groups import employer_name_groups
from foreshock.plans.employers.matching import (
    employer_names_match,
    employer_names_match_approx,
)
from tests import brute_force
from tests.support import write_landing, collect_sorted_rows


def generate_misspellings(
    rng: random.Random, lengths: list[int], copies: int
) -> list[str]:
    alphabet = "abcdeiklmnorstu é速📉"
    texts = set()
    for length in lengths:
        original = rng.choices(alphabet, k=length)
        for _ in range(copies):
            text = list(original)
            for _ in range(rng.randrange(length // 4 + 2)):
                pos = rng.randrange(len(text) + 1)
                text[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add("".join(text))
    return sorted(texts - {""})


@given(st.text("abé📉", max_size=80), st.text("abé📉", max_size=80))
@settings(deadline=None, database=None)
def test_subsequence_length(first, second):
    assert subsequence_length(first, second) == brute_force.lcs_length(first, second)


@given(
    st.lists(
        st.tuples(
            *[
                st.text("ab\0📉", max_size=8).map(
                    lambda text: text * len(text) + text[7:]
                )
            ]
            * 2
        )
    )
)
@settings(deadline=None, database=None)
def test_vectorised_subsequence_lengths(pairs):
    pairs = [*pairs, ("ab" * 32, "ba" * 32)]
    lengths = subsequence_lengths(*map(pd.Series, zip(*pairs, strict=True)))
    assert lengths.tolist() == [brute_force.lcs_length(*pair) for pair in pairs]


@given(
    st.sampled_from([70, 80, 90, 100]), st.integers(3, 5), st.integers(1, 70), st.data()
)
@settings(max_examples=400, deadline=None, database=None)
def test_block_signatures_overlap_for_any_allowed_insertions(
    cutoff, gram, lcs_length, data
):
    texts = {is_probe: list(range(lcs_length)) for is_probe in (True, False)}
    for insertion in range(
        (200 - 2 * cutoff) * lcs_length // cutoff - data.draw(st.integers(0, 2))
    ):
        text = texts[data.draw(st.booleans())]
        text.insert(data.draw(st.integers(0, len(text))), -1 - insertion)

    def compute_signatures(is_probe: bool) -> set:
        text = texts[is_probe]
        if lcs_length < LONG_LCS_LENGTH:
            min_lcs = min_lcs_length(sum(map(len, texts.values())), cutoff)
            patterns, starts = block_picks(
                len(text), min_lcs, cutoff, gram, is_probe
            ), [0]
        else:
            patterns, starts = list(
                generate_sliding_patterns(LONG_LCS_LENGTH, cutoff, is_probe)
            ), range(len(text))
        shifted_patterns = [
            (tag, [start + offset for offset in offsets])
            for tag, offsets in patterns
            for start in starts
        ]
        return {
            (tag, *[text[pos] for pos in positions])
            for tag, positions in shifted_patterns
            if positions[-1] < len(text)
        }

    assert compute_signatures(True) & compute_signatures(False)


@pytest.mark.parametrize("lengths", [(8, 24), (64, 80)], ids=["names", "long texts"])
def test_unrelated_texts_rarely_share_signatures(spark, lengths):
    rng = random.Random(3)

    def make_signatures_df(is_probe: bool):
        texts = [
            ("".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(*lengths))),)
            for _ in range(60)
        ]
        return block_signatures(
            spark.createDataFrame(texts, "text string"), 80, 4, is_probe, lengths[1]
        )

    candidates_df = make_signatures_df(True).join(
        make_signatures_df(False).withColumnRenamed("text", "target"), "signature"
    )
    assert candidates_df.select("text", "target").distinct().count() < 0.02 * 60 * 60


@pytest.mark.parametrize("cutoff, gram", [(80, 3), (80, 6), (90, 4)])
def test_finds_all_similar_pairs_between_two_sets(
    spark, as_if_large, monkeypatch, cutoff, gram
):
    monkeypatch.setattr(
        "foreshock.operators.similarity.gram_length", lambda targets: gram
    )
    corpus = generate_misspellings(
        random.Random(cutoff), [*range(1, 30), 58, 63, 66, 90], copies=7
    )
    texts = corpus[::2]
    targets = corpus[1::2] + corpus[:6:2]
    dfs = [
        spark.createDataFrame([(text,) for text in side], "text string")
        for side in (texts, targets)
    ]
    scored = [
        (text, target, brute_force.similarity(text, target))
        for text in texts
        for target in targets
    ]
    expected = sorted(pair for pair in scored if pair[2] >= cutoff)
    assert len(expected) > 50
    assert collect_sorted_rows(similar_to_targets(*dfs, cutoff)) == expected


def test_finds_all_similar_pairs_when_every_signature_is_a_hot_key(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("foreshock.operators.similarity.COMMON_TARGETS", 0)
    monkeypatch.setattr("foreshock.operators.similarity.window_cost", lambda: 0)
    corpus = generate_misspellings(random.Random(4), [*range(1, 24), 36], copies=10)
    texts = corpus[::2]
    targets = corpus[1::2] + corpus[:6:2]
    dfs = [
        spark.createDataFrame([(text,) for text in side], "text string")
        for side in (texts, targets)
    ]
    scored = [
        (text, target, brute_force.similarity(text, target))
        for text in texts
        for target in targets
    ]
    assert collect_sorted_rows(similar_to_targets(*dfs, 80)) == sorted(
        pair for pair in scored if pair[2] >= 80
    )


@pytest.fixture
def joined_signatures(monkeypatch) -> list:
    """Capture both input DataFrames of every signature join built during the test."""
    join_inputs, original_join = [], similarity._met
    monkeypatch.setattr(
        similarity,
        "_met",
        lambda *args, **kwargs: join_inputs.extend(args[:2])
        or original_join(*args, **kwargs),
    )
    return join_inputs


@pytest.mark.parametrize("most_targets", [512, 2], ids=["roomy", "partly crowded"])
def test_tiled_matching_falls_back_to_join_only_for_hot_keys(
    spark, monkeypatch, joined_signatures, most_targets
):
    monkeypatch.setattr("foreshock.operators.tiles.TEXTS_PER_TILE", 6)
    monkeypatch.setattr(
        similarity, "_CHEAPER_IN_TILES", most_targets / similarity.COMMON_TARGETS
    )
    corpus = generate_misspellings(random.Random(6), [*range(1, 22)], copies=20)
    texts = corpus[::2]
    targets = corpus[1::2] + corpus[:6:2]
    dfs = [
        spark.createDataFrame(pd.DataFrame({"text": side})) for side in (texts, targets)
    ]
    scored = [
        (text, target, brute_force.similarity(text, target))
        for text in texts
        for target in targets
    ]
    assert collect_sorted_rows(similar_to_targets(*dfs, 80)) == sorted(
        pair for pair in scored if pair[2] >= 80
    )
    assert bool(joined_signatures) == (most_targets == 2)


def test_signature_join_does_not_shuffle_long_texts(spark, joined_signatures):
    long_text = "".join(random.Random(7).choices("abcdefghiklmnoprstuw", k=300))
    texts_df = spark.createDataFrame(
        pd.DataFrame(
            {"state": [1, 1, 2], "text": [long_text, long_text + "s", long_text + "x"]}
        )
    )
    assert collect_sorted_rows(similarity_self_join(texts_df, ["state"], 90)) == [
        (1, long_text, long_text + "s", 200 * 300 / 601)
    ]
    assert joined_signatures and all(
        dtype != "string" for df in joined_signatures for _, dtype in df.dtypes
    )


def test_shared_word_does_not_cause_quadratic_candidate_pairs(spark):
    rng = random.Random(8)

    def make_names_df(count: int):
        unique_words = {
            "".join(rng.choices("abcdefghiklmnoprstuvwyz", k=rng.randint(7, 9)))
            for _ in range(count)
        }
        texts = [
            " ".join(sorted([word, rng.choice(["bank", "energy"])]))
            for word in sorted(unique_words)
        ]
        return spark.createDataFrame(pd.DataFrame({"text": texts}))

    small_count, large_count = (
        generate_candidate_pairs(make_names_df(count), make_names_df(count), 80).count()
        for count in (150, 1500)
    )
    assert large_count < 20 * small_count and large_count < 0.1 * 1500 * 1500


@pytest.mark.parametrize("cutoff", [80, 90])
def test_self_join_finds_all_similar_pairs_within_group(spark, as_if_large, cutoff):
    corpus = sorted(
        generate_misspellings(
            random.Random(5), [*range(1, 26), 58, 62, 64, 67, 90], copies=6
        ),
        key=len,
    )
    texts_df = spark.createDataFrame(
        [("x", text) for text in corpus] + [("y", corpus[-1] + "a")],
        "state string, text string",
    )
    scored = [
        ("x", *pair, brute_force.similarity(*pair)) for pair in combinations(corpus, 2)
    ]
    assert collect_sorted_rows(
        similarity_self_join(texts_df, ["state"], cutoff)
    ) == sorted(pair for pair in scored if pair[3] >= cutoff)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_on_chains_stars_and_cycles(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *[(199, leaf) for leaf in range(100, 150)],
        (201, 202),
        (202, 203),
        (203, 201),
        (7, 7),
    ]
    edges_df = spark.createDataFrame(
        [("x", *edge) for edge in edges] + [("y", 5, 100)], "state string, a int, b int"
    )
    roots = brute_force.min_node_by_component(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        ("x", node, root) for node, root in roots.items() if node != root
    ) + [("y", 100, 5)]
    assert (
        collect_sorted_rows(connected_components(edges_df, ["state"], "a", "b"))
        == expected
    )


@pytest.mark.parametrize("match", [employer_names_match, employer_names_match_approx])
def test_employer_matching_on_known_examples(spark, tmp_path, match):
    companies = [
        (9, "LATE", "Abcd"),
        (2, "FIRST", "ABCD Corp"),
        (3, "TWO", "Nimbus Velora"),
    ]
    companies += [(4, "NAMELESS", None), (5, "SUFFIX", "Inc")]
    expected = {
        "Abcd Inc.": ("FIRST", 80.0),
        "VELORA  nimbus LLC, Springfield": ("TWO", 100.0),
        "Nimbos Velora": ("TWO", 200 * 12 / 26),
        "Nimbus": (None, None),
        "Group": (None, None),
        " ": (None, None),
    }
    landing_dir = write_landing(
        tmp_path,
        companies=[
            dict(zip(("company_id", "ticker", "company_name"), row, strict=True))
            for row in companies
        ],
        layoff_notices=[{"company": name} for name in [*expected, *expected, None]],
    )
    assert collect_sorted_rows(match(spark, landing_dir)) == sorted(
        (name, *result) for name, result in expected.items()
    )


def test_approximate_matching_has_high_recall_and_no_false_positives(spark, odd_tables):
    exact = {
        name: tuple(result)
        for name, *result in employer_names_match(spark, odd_tables).collect()
    }
    approximate = {
        name: tuple(result)
        for name, *result in employer_names_match_approx(spark, odd_tables).collect()
    }
    assert approximate.keys() == exact.keys()
    mismatches = [name for name in exact if approximate[name] != exact[name]]
    assert all(exact[name][1] not in (None, 100) for name in mismatches)
    assert len(mismatches) <= 0.05 * sum(
        ticker is not None for ticker, _ in exact.values()
    )


def test_name_groups_are_connected_components_of_similar_names(spark, odd_tables):
    groups = collect_sorted_rows(
        employer_name_groups(spark, odd_tables),
        "state_code",
        "normal_name",
        "group_name",
        "group_size",
    )
    token_sorted_names = {
        (state, name): " ".join(sorted(name.split(" "))) for state, name, _, _ in groups
    }
    same_state_pairs = [
        (a, b) for a, b in combinations(token_sorted_names, 2) if a[0] == b[0]
    ]
    edges = [
        (a, b)
        for a, b in same_state_pairs
        if brute_force.similarity(token_sorted_names[a], token_sorted_names[b]) >= 90
    ]
    roots = brute_force.min_node_by_component(token_sorted_names, edges)
    assert edges
    assert groups == [
        (*node, root[1], list(roots.values()).count(root))
        for node, root in roots.items()
    ]
