"""Resolve the root of each node in a parent-child hierarchy of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ifnull, lit, struct, when

from casegraph.folders import materialize
from casegraph.operators.joins import skew_safe_join

ROOTED = "rooted"
BROKEN = "broken"
CYCLE = "cycle"

_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``id, root, depth, status`` for each ``(id, parent)`` row. Ids must be unique.

    The status is ``rooted`` if the walk up the hierarchy ends at a node with no parent, and ``broken`` if it ends
    at a node whose parent is missing from the table. A walk that never ends is a ``cycle``, with null root and depth.

    Uses pointer jumping: each walk skips ahead by the progress of the node it has reached. This multiplies
    the distance covered on every pass, so a chain of a million links takes ten passes.
    """
    nodes = materialize(nodes.toDF("id", "parent"))
    walks = materialize(_init_walks(nodes))
    active_count = walks.filter("status IS NULL").count()
    while active_count:
        walks = materialize(_advance_walks(walks))
        previous_count = active_count
        active_count = walks.filter("status IS NULL").count()
        if active_count == previous_count:
            # Only cycles remain: if any active walk were finite, the one closest to its end would have finished.
            break

    is_resolved = col("status").isNotNull()
    children = walks.select(
        "id",
        when(is_resolved, col("at")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
        ifnull("status", lit(CYCLE)).alias("status"),
    )
    return children.union(
        nodes.filter("parent IS NULL").select("id", "id", lit(0), lit(ROOTED))
    )


def _init_walks(nodes: DataFrame) -> DataFrame:
    """Start a walk from each node that has a parent. Later passes need only these rows."""
    parents = nodes.select(
        col("id").alias("parent"), col("parent").isNull().alias("is_root")
    )
    parent_missing = col("is_root").isNull()
    return skew_safe_join(
        nodes.filter("parent IS NOT NULL"), parents, "parent", "left"
    ).select(
        "id",
        when(parent_missing, col("id")).otherwise(col("parent")).alias("at"),
        when(parent_missing, 0).otherwise(1).cast("bigint").alias("depth"),
        when(parent_missing, BROKEN).when(col("is_root"), ROOTED).alias("status"),
    )


def _advance_walks(walks: DataFrame) -> DataFrame:
    jump_table = walks.select(
        col("id").alias("next"), struct("at", "depth", "status").alias("ahead")
    )
    active_walks = walks.filter("status IS NULL")
    for _ in range(_JUMPS_PER_PASS):
        # Walks that just finished join on their own id; a shared dummy key would skew them all into one task.
        keyed_walks = active_walks.selectExpr("*", "if(status IS NULL, at, id) AS next")
        active_walks = skew_safe_join(keyed_walks, jump_table, "next").selectExpr(
            "id",
            "if(status IS NULL, ahead.at, at) AS at",
            "depth + if(status IS NULL, ahead.depth, 0) AS depth",
            "ifnull(status, ahead.status) AS status",
        )
    return walks.filter("status IS NOT NULL").union(active_walks)
