"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never grows, long chains converge in a logarithmic number of iterations, and every step is a
partially aggregated minimum or a skew-safe join, so one giant component does not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from casegraph.folders import materialize
from casegraph.operators.joins import skew_safe_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` rows for a two-column edge list.

    A component's id is its minimum node, which is itself omitted from the result.
    """
    oriented_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges_df = materialize(oriented_df.distinct())
    while not _is_star_forest(current_edges_df):
        current_edges_df = materialize(_small_star(_large_star(current_edges_df)))
    return current_edges_df.toDF("node", "component")


def components_by_shared_value(memberships_df: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, for ``(node, value)`` rows where a shared value connects nodes.

    Each node is linked only to the minimum node with the same value (the *hub*), avoiding all-pairs edges. Most
    nodes have a single hub and inherit its component, so the iterations only need edges between hubs that share a node.
    """
    df = memberships_df.toDF("node", "value").filter("value IS NOT NULL")
    hubs_df = (
        df.groupBy("value")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub != last")
    )
    node_hubs_df = materialize(
        skew_safe_join(df, hubs_df, "value").select("node", "hub")
    )
    min_hubs_df = node_hubs_df.groupBy("node").agg(F.min("hub").alias("home"))
    components_df = connected_components(
        skew_safe_join(node_hubs_df, min_hubs_df, "node").select("hub", "home")
    ).toDF("home", "component")
    assigned_df = skew_safe_join(min_hubs_df, components_df, "home", "left").selectExpr(
        "node", "ifnull(component, home) AS component"
    )
    return assigned_df.filter("node != component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's minimum lower neighbour, if it has one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return skew_safe_join(edges_df, min_neighbours_df, "low", "left").selectExpr(
        "high", "ifnull(least, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    roles_df = endpoints_df.groupBy("node").agg(
        expr("count_if(is_leaf) + int(any(NOT is_leaf)) AS roles")
    )
    return roles_df.filter("roles > 1").isEmpty()
