from collections import defaultdict, deque

import pytest

from casegraph import Edge, Entity, GraphMapping
from casegraph.catalog.model import Catalog, EntitySet, EntityType
from casegraph.operators.paths import shortest_paths
from casegraph.plans.sheriff.connections import (
    graph_shortest_paths,
    find_paths_in_store,
)
from casegraph.session import UsageError
from casegraph.sources.literals import literal_table
from tests.support.expected import expected_rows
from tests.support.tables import collect_sorted

# Maps each sheriff edge set to (source set, target set, is bidirectional).
SHERIFF_EDGE_TYPES = {
    "member_of": ("people", "gangs", False),
    "has_member": ("gangs", "people", False),
    "lived_in": ("people", "homes", True),
    "born_in": ("people", "birthplaces", False),
    "subject_in": ("people", "calls", True),
    "related_to": ("people", "calls", True),
    "occurred_at": ("calls", "locations", False),
    "was_booked": ("people", "bookings", False),
    "charge_in": ("charges", "bookings", True),
}


def reference_shortest_paths(edges, start_nodes):
    """Run a separate breadth-first search from each start node and keep the shortest path to each entity."""
    adjacency = defaultdict(list)
    best_paths = {start: (0, start[1], None, None) for start in start_nodes}
    for node, neighbour in edges:
        adjacency[node].append(neighbour)
    for start in start_nodes:
        distances, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for neighbour in adjacency[node]:
                path = (distances[node] + 1, start[1], *node)
                best_paths[neighbour] = min(best_paths.get(neighbour, path), path)
                if neighbour not in distances:
                    distances[neighbour] = path[0]
                    queue.append(neighbour)
    return sorted((*entity, *path) for entity, path in best_paths.items())


def entities(spark, *rows):
    return literal_table(spark, rows, "set_name string, id string")


def test_handles_cycles_hub_node_and_same_id_in_different_sets(spark):
    cycle_edges = [(("a", str(i)), ("a", str((i + 1) % 7))) for i in range(7)]
    hub_edges = [
        edge
        for i in range(3000)
        for edge in ((("b", "0"), ("b", str(i))), (("b", str(i)), ("b", "0")))
    ]
    edges = [
        *cycle_edges,
        *cycle_edges,
        *hub_edges,
        (("a", "1"), ("b", "5")),
        (("a", "5"), ("b", "4")),
        (("c", "0"), ("a", "0")),
    ]
    start_nodes = [("a", "4"), ("a", "0"), ("a", "0"), ("c", "alone")]
    schema = "previous_set string, previous_id string, set_name string, id string"
    paths_df = shortest_paths(
        literal_table(spark, [sum(edge, ()) for edge in edges], schema),
        entities(spark, *start_nodes),
    )
    assert collect_sorted(paths_df) == reference_shortest_paths(edges, start_nodes)


def test_catalog_determines_edge_direction_and_endpoint_sets(spark, store):
    person = EntityType(("id",), ("id",))
    catalog = Catalog(
        types={
            "person": person,
            "knows": EntityType((), (), ("person",), ("person",), bidirectional=True),
        },
        sets={
            "staff": EntitySet("person"),
            "guests": EntitySet("person"),
            "knows": EntitySet("knows"),
        },
    )
    staff = Entity("staff", "a")
    guest = Entity("guests", "b")
    room = Entity("rooms", "b")
    edges = Edge("knows", staff, guest), Edge("has", room, guest)
    mapping = GraphMapping("visits", [staff, guest, room, *edges], catalog)
    store.merge(
        "visits",
        mapping.apply(literal_table(spark, [("1", "2")], "a string, b string")),
    )
    assert collect_sorted(
        find_paths_in_store(
            store.snapshot(), entities(spark, ("guests", "2")), ["Knows", "has"]
        )
    ) == [
        ("guests", "2", 0, "2", None, None),
        ("staff", "1", 1, "2", "guests", "2"),
    ]
    with pytest.raises(UsageError, match="staff is not among"):
        find_paths_in_store(store.snapshot(), entities(spark), ["staff"])


def test_sample_graph_paths_match_reference_bfs(spark, sample_tables):
    jobs = ("gang_members_graph", "cad_calls_graph", "custody_graph")
    edges = {
        fact[:3]
        for job in jobs
        for fact in expected_rows(sample_tables, job)
        if fact[2]
    }
    start_nodes = [
        ("people", source)
        for name, source, target in edges
        if (name, target) == ("has_warrant", "Y")
    ]
    directed_edges = []
    for name, source, target in (
        edge for edge in edges if edge[0] in SHERIFF_EDGE_TYPES
    ):
        *endpoint_sets, bidirectional = SHERIFF_EDGE_TYPES[name]
        endpoints = tuple(zip(endpoint_sets, (source, target)))
        directed_edges += [endpoints, endpoints[::-1]][: 1 + bidirectional]
    assert start_nodes and collect_sorted(
        graph_shortest_paths(spark, sample_tables)
    ) == reference_shortest_paths(directed_edges, start_nodes)


def test_returns_no_paths_without_start_nodes(spark, source):
    assert graph_shortest_paths(spark, source.path).collect() == []
