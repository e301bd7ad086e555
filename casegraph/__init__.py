"""Load flat tables from public-safety agencies into a versioned entity graph using Spark."""

from casegraph.operators.graph import Edge, Entity, GraphMapping, map_graph
from casegraph.operators.records import RecordMapping
from casegraph.session import build_session
from casegraph.store import Store

__all__ = [
    "Edge",
    "Entity",
    "GraphMapping",
    "RecordMapping",
    "Store",
    "build_session",
    "map_graph",
]
