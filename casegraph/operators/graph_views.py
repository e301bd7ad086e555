"""Views, summaries and data quality checks over a table of graph facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    row_number,
    sort_array,
    when,
)

from casegraph.catalog.model import Catalog
from casegraph.functions.datatypes import cast_stored_value
from casegraph.operators.graph import EDGE_ID
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.rejects import REJECT_COLUMN, UNPARSABLE, build_reject
from casegraph.sources.literals import literal_table


def get_edge_endpoints(facts_df: DataFrame) -> DataFrame:
    """Return the ``id, target`` pair of each edge."""
    return facts_df.filter("target IS NOT NULL AND property IS NULL").select(
        "id", "target"
    )


def summarize_sets(facts_df: DataFrame) -> DataFrame:
    """Return each set's ``kind`` and its counts of ``members``, ``property_values`` and ``multi_valued`` members."""
    key_columns = [
        name for name in ("id", "target", EDGE_ID) if name in facts_df.columns
    ]
    # A set's properties are limited to those in its mappings, so they fit in a bitmask. One row per member (and
    # 64-bit word) is then enough to tell whether the member has more values than properties.
    properties_df = (
        facts_df.filter("property IS NOT NULL")
        .select("set_name", "property")
        .distinct()
    )
    indexed_df = properties_df.withColumn(
        "place",
        row_number().over(Window.partitionBy("set_name").orderBy("property")) - 1,
    )
    bitmasks_df = indexed_df.selectExpr(
        "set_name",
        "property",
        "place DIV 64 AS word",
        "shiftleft(1L, place % 64) AS bit",
    )
    # Member rows only need to be counted, so null out their ids to keep them out of the shuffle.
    group_keys = (
        when(isnotnull("property"), col(name)).alias(name) for name in key_columns
    )
    counts = (
        count(source_col).alias(name)
        for source_col, name in (("*", "facts"), ("value", "held"), ("target", "ends"))
    )
    joined_df = facts_df.join(broadcast(bitmasks_df), ["set_name", "property"], "left")
    counts_df = joined_df.groupBy("set_name", *group_keys, "word").agg(
        *counts, bit_count(bit_or("bit")).alias("properties")
    )
    return counts_df.groupBy("set_name").agg(
        expr("if(sum(ends) > 0, 'edge', 'entity') AS kind"),
        expr("sum(if(word IS NULL, facts, 0)) AS members"),
        expr("sum(held) AS property_values"),
        expr(
            f"count(DISTINCT if(held > properties, struct({', '.join(key_columns)}), NULL)) AS multi_valued"
        ),
    )


def build_entity_table(
    facts_df: DataFrame, set_name: str, datatypes: Mapping[str, str | None]
) -> DataFrame:
    """Pivot a set's facts to one row per entity, with its ``id`` and a sorted, typed array for each given property."""
    property_arrays = (
        sort_array(
            collect_set(
                when(col("property") == name, cast_stored_value("value", datatype))
            )
        ).alias(name)
        for name, datatype in datatypes.items()
    )
    return (
        facts_df.filter(col("set_name") == set_name).groupBy("id").agg(*property_arrays)
    )


def find_uncastable_values(
    facts_df: DataFrame, source: str, datatypes: Mapping[str, str | None]
) -> DataFrame:
    """Return a ``reject`` for each value that :func:`build_entity_table` drops because its cast fails."""
    cast_failed = lit(False)
    for name, datatype in datatypes.items():
        cast_failed |= (col("property") == name) & isnull(
            cast_stored_value("value", datatype)
        )
    reject = build_reject(
        source, col("id"), UNPARSABLE, col("set_name"), col("property"), col("value")
    )
    return facts_df.filter(cast_failed).select(reject.alias(REJECT_COLUMN))


def find_dangling_endpoints(facts_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Find edge endpoints with no matching entity of a type that the edge's association type allows on that side.

    Returns ``set_name``, ``side`` (``src`` or ``dst``), the endpoint ``id`` and the number of ``edges`` referencing it.
    """
    rules = [
        (edge_set, side, entity_set)
        for edge_set in catalog.sets
        if (association := catalog.type_of(edge_set))
        for side, allowed_types in (("src", association.src), ("dst", association.dst))
        for entity_set, declaration in catalog.sets.items()
        if declaration.type_name in allowed_types
    ]
    allowed_df = literal_table(
        facts_df.sparkSession, rules, "edge_set string, side string, entity_set string"
    )
    members_df = facts_df.filter("property IS NULL")
    entities_df = members_df.filter("target IS NULL").selectExpr(
        "lower(set_name) AS entity_set", "id", "true AS found"
    )
    endpoints_df = (
        members_df.filter("target IS NOT NULL")
        .selectExpr("set_name", "stack(2, 'src', id, 'dst', target) AS (side, id)")
        .groupBy("set_name", "side", "id")
        .agg(count("*").alias("edges"))
    )
    candidates_df = skew_safe_join(
        endpoints_df.withColumn("edge_set", lower("set_name")),
        allowed_df,
        ["edge_set", "side"],
        "left",
    )
    grouped = candidates_df.join(entities_df, ["entity_set", "id"], "left").groupBy(
        *endpoints_df.columns
    )
    return grouped.agg(count("found").alias("found")).filter("found = 0").drop("found")
