import random

from casegraph.operators.components import (
    components_by_shared_value,
    connected_components,
)
from casegraph.operators.hierarchy import find_roots
from tests.support.tables import collect_sorted


def walk(parents, node):
    current, depth = node, 0
    while parents[current] in parents:
        current, depth = parents[current], depth + 1
        if depth > len(parents):
            return node, None, None, "cycle"
    return node, current, depth, "rooted" if parents[current] is None else "broken"


def test_find_roots_matches_naive_parent_traversal(spark):
    rng = random.Random(3)
    long_chain = {0: None} | {node: node - 1 for node in range(1, 700)}
    broken_chain = {node: node + 1 for node in range(1000, 1070)}
    cycle_with_tail = {node: node + 1 for node in range(2000, 2100)} | {
        2100: 2037,
        2200: 2200,
    }
    random_graph = {
        node: rng.choice([None, *range(3000, 3210)]) for node in range(3000, 3200)
    }
    parents = long_chain | broken_chain | cycle_with_tail | random_graph
    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "id long, parent long")
    )
    assert collect_sorted(roots_df) == [walk(parents, node) for node in sorted(parents)]


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(150)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted(
            connected_components(
                spark.createDataFrame([*edges, (7, 7), (None, 1)], "a int, b int")
            )
        )
        == expected
    )


def test_null_values_do_not_connect_nodes(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", None), ("e", None), ("f", 3)]
    components_df = components_by_shared_value(
        spark.createDataFrame(rows, "node string, value int")
    )
    assert collect_sorted(components_df) == [("b", "a"), ("c", "a")]
