"""Multi-source shortest paths over a graph of facts."""

from collections.abc import Collection
from itertools import count, product

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, struct

from casegraph.catalog.model import Catalog, normal_name
from casegraph.folders import materialize, new_scratch_path
from casegraph.operators.joins import skew_safe_join
from casegraph.session import UsageError
from casegraph.sources.literals import literal_table

_ENTITY_KEY = ["set_name", "id"]
_PREVIOUS_KEY = ["previous_set", "previous_id"]


def get_declared_edge_sets(catalog: Catalog) -> list[str]:
    """Return the sorted names of the sets whose type is an association."""
    return sorted(
        name
        for name in catalog.sets
        if (set_type := catalog.type_of(name)) and set_type.src
    )


def build_traversable_edges(
    facts: DataFrame, catalog: Catalog, edge_sets: Collection[str]
) -> DataFrame:
    """Return the distinct directed edges ``previous_set, previous_id, set_name, id`` for the given edge sets.

    The catalogue defines which sets an edge's endpoints belong to and whether the edge is bidirectional. If it allows
    several sets for an endpoint, the endpoint resolves to those that contain an entity with that id.
    """
    if unknown_sets := sorted(
        set(map(normal_name, edge_sets)) - set(get_declared_edge_sets(catalog))
    ):
        raise UsageError(
            f"{', '.join(unknown_sets)} is not among the edge sets {', '.join(get_declared_edge_sets(catalog))}"
        )

    def get_sets_for_types(types: Collection[str]) -> list[str]:
        return [
            name
            for name, definition in catalog.sets.items()
            if definition.type_name in types
        ]

    rules = []
    for name in set(map(normal_name, edge_sets)):
        association = catalog.type_of(name)
        endpoint_sets = list(
            product(
                get_sets_for_types(association.src), get_sets_for_types(association.dst)
            )
        )
        rules += [
            (name, *pair, association.bidirectional, len(endpoint_sets) > 1)
            for pair in endpoint_sets
        ]
    schema = "edge_set string, src_set string, dst_set string, both_ways boolean, ambiguous boolean"
    members = facts.filter("property IS NULL").withColumn("set_name", lower("set_name"))
    edges = members.filter("target IS NOT NULL").selectExpr(
        "set_name AS edge_set", "id AS src", "target AS dst"
    )
    edges = skew_safe_join(
        edges, literal_table(facts.sparkSession, rules, schema), "edge_set"
    )
    if any(ambiguous for *_, ambiguous in rules):
        candidate_edges = edges.filter("ambiguous")
        entities = members.filter("target IS NULL").select(_ENTITY_KEY)
        for endpoint_key in (["src_set", "src"], ["dst_set", "dst"]):
            candidate_edges = skew_safe_join(
                candidate_edges, entities.toDF(*endpoint_key), endpoint_key, "left_semi"
            )
        edges = edges.filter("NOT ambiguous").unionByName(candidate_edges)

    directions_sql = "stack(2, true, src_set, src, dst_set, dst, both_ways, dst_set, dst, src_set, src)"
    return (
        edges.selectExpr(directions_sql)
        .toDF("walked", *_PREVIOUS_KEY, *_ENTITY_KEY)
        .filter("walked")
        .drop("walked")
        .distinct()
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``set_name, id, distance, origin, previous_set, previous_id`` for each entity reachable from ``sources``.

    ``sources`` has ``(set_name, id)`` rows. ``origin`` is the smallest id among the nearest sources, and the previous
    entity is the smallest predecessor on a shortest path from it. The search is breadth-first with no depth limit,
    one pass per distance. Each pass joins only the frontier to the edges and takes minima before the shuffle, so hubs
    cause no skew. Each level is written to shared scratch storage, so losing an executor reruns only its own tasks.
    """
    spark, edges, scratch_path = (
        edges.sparkSession,
        materialize(edges),
        new_scratch_path(edges.sparkSession, "paths"),
    )
    null_predecessor = (f"string(NULL) AS {name}" for name in _PREVIOUS_KEY)
    level = (
        sources.toDF(*_ENTITY_KEY)
        .dropna()
        .distinct()
        .selectExpr("*", "0 AS distance", "id AS origin", *null_predecessor)
    )
    reader = spark.read.schema(level.schema).option("recursiveFileLookup", True)
    for distance in count():
        write_metrics = Observation()
        level.observe(write_metrics, F.count("*").alias("entities")).write.parquet(
            f"{scratch_path}/{distance}"
        )
        visited = reader.parquet(scratch_path)
        if not write_metrics.get["entities"]:
            return visited
        frontier = (
            reader.parquet(f"{scratch_path}/{distance}")
            .select(*_ENTITY_KEY, "origin")
            .toDF(*_PREVIOUS_KEY, "origin")
        )
        best_path = F.min(struct("origin", *_PREVIOUS_KEY)).alias("way")
        candidates = (
            skew_safe_join(edges, frontier, _PREVIOUS_KEY)
            .groupBy(_ENTITY_KEY)
            .agg(best_path)
        )
        level = candidates.join(visited, _ENTITY_KEY, "left_anti").selectExpr(
            *_ENTITY_KEY, f"{distance + 1} AS distance", "way.*"
        )
