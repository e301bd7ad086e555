"""Traverse the sheriff's stored graph to find all entities reachable from given start nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casegraph.operators.paths import (
    get_declared_edge_sets,
    shortest_paths,
    build_traversable_edges,
)
from casegraph.plans.sheriff.loads import LOADS
from casegraph.plans.steps import run_steps
from casegraph.store import Snapshot, Store

WARRANT_EDGES, ACTIVE_WARRANT = "has_warrant", "Y"


def find_paths_in_store(
    snapshot: Snapshot, start_nodes_df: DataFrame, edge_sets: Sequence[str]
) -> DataFrame:
    """Return the shortest paths in a snapshot from the ``(set_name, id)`` start nodes along the given edge sets."""
    return shortest_paths(
        build_traversable_edges(snapshot.graph(), snapshot.catalog, edge_sets),
        start_nodes_df,
    )


def graph_shortest_paths(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    edge_sets: Sequence[str] = (),
) -> DataFrame:
    """Load memberships, calls and custody, then find shortest paths from people with an active warrant.

    Edges are traversed as declared in the catalogue. Defaults to all edge sets except ``has_warrant``, since sharing
    a warrant status is not a meaningful connection.
    """
    store = Store(spark, store_dir)
    run_steps(store, source_dir, LOADS, ["gangs", "cad", "jail"])
    snapshot = store.snapshot()
    start_nodes_df = (
        snapshot.graph(WARRANT_EDGES)
        .filter(col("target") == ACTIVE_WARRANT)
        .select(lit("people"), "id")
    )
    selected_sets = edge_sets or [
        name
        for name in get_declared_edge_sets(snapshot.catalog)
        if name != WARRANT_EDGES
    ]
    return find_paths_in_store(snapshot, start_nodes_df, selected_sets)
