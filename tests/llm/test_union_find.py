import random
from itertools import pairwise

from foreshock.llm import union_find
from foreshock.schemas import LONG, schema_of
from foreshock.workspace import create_literal_df
from tests.support import collect_sorted_rows

EDGES_SCHEMA = schema_of(node=LONG, root=LONG)


def test_chain_and_star_graphs_converge_to_min_node_in_few_passes(
    spark, as_if_large, monkeypatch
):
    stored_calls = []
    original_stored = union_find.stored
    monkeypatch.setattr(
        union_find,
        "stored",
        lambda df, purpose: stored_calls.append(purpose)
        or original_stored(df, purpose),
    )
    sorted_chain = range(200)
    shuffled_chain = random.Random(3).sample(range(1000, 1200), 200)
    leaves = range(2000, 2300)
    pairs = [
        *pairwise(sorted_chain),
        *pairwise(shuffled_chain),
        *((2300, leaf) for leaf in leaves),
    ]
    # Node IDs are compared as unsigned integers, so negative IDs sort last.
    edges = [
        *((max(pair), min(pair)) for pair in pairs),
        (-1, -2),
        (-2, 5000),
        (-2, 5000),
    ]
    components = [sorted_chain, shuffled_chain, [*leaves, 2300]]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    roots_df = union_find.find_component_roots(
        create_literal_df(spark, edges, EDGES_SCHEMA)
    )
    assert collect_sorted_rows(roots_df) == sorted([*expected, (-1, 5000), (-2, 5000)])
    assert len(stored_calls) <= 16


def test_empty_edge_list_returns_no_roots(spark):
    assert union_find.find_component_roots(
        create_literal_df(spark, [], EDGES_SCHEMA)
    ).isEmpty()
