"""Joins that stay balanced under key skew.

Each uses the same plan for any input size. Spark switches to a broadcast join when it measures one side as small.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from casegraph.folders import materialize

# An intermediate key whose in-degree or out-degree is within this limit yields at most this many paths per row.
HUB_SIZE_THRESHOLD = 32

Keys = str | Sequence[str]


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a partition only if both inputs come directly from the join's own shuffles and no later step relies
    on the join's partitioning. An aggregation on the same key just before or after the join, the usual case,
    silently disables this. Adding a hash of the key to the join keys gives the join its own partitioning.

    Only ``left`` can be split in a left, semi or anti join, so for those ``right`` should be unique by key.
    """
    keys = _as_key_list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(f"join keys differ in type: {mismatched_keys}")
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_spread", key_hash).join(
        right.withColumn("_spread", key_hash), ["_spread", *keys], how
    )
    return joined.drop("_spread")


def first_per_key(df: DataFrame, key: Keys, order: str) -> DataFrame:
    """Return the row with the smallest ``order`` per key. Aggregates before the shuffle, so hot keys cause no skew."""
    keys = _as_key_list(key)
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, order).alias("_row"))
        .select(*keys, "_row.*")
    )


def lookup(df: DataFrame, lookup_df: DataFrame, on: Keys, order: str) -> DataFrame:
    """Left-join each row to its first match in ``lookup_df`` by ``order``. Unmatched rows get nulls."""
    return skew_safe_join(df, first_per_key(lookup_df, on, order), on, "left")


def with_group_size(df: DataFrame, key: Keys, output_col: str) -> DataFrame:
    """Add the number of rows that share each row's key; null for a null key.

    Aggregates and joins back, because a window would move a whole group into one task.
    """
    return skew_safe_join(
        df,
        df.groupBy(*_as_key_list(key)).agg(count("*").alias(output_col)),
        key,
        "left",
    )


def count_reachable(
    first_hop: DataFrame, second_hop: DataFrame, output_col: str
) -> DataFrame:
    """Count the distinct end nodes per start node, given distinct ``(start, via)`` and ``(via, end)`` pairs.

    Joining the two hops would enumerate every path, which is quadratic for a *hub*: a ``via`` with high in-degree
    and out-degree. Instead, start nodes are grouped by their *hub set*, and end nodes are counted once per set: the
    precomputed out-degree of its largest hub, plus the end nodes that its other hubs add. Only paths through non-hub
    keys are enumerated per start node. Start nodes that reach nothing are omitted.
    """
    start_col = first_hop.columns[0]
    unit_count = lit(1).alias("_ends")
    out_edges = materialize(second_hop.toDF("_via", "_end"))
    in_edges = first_hop.toDF(start_col, "_via")
    tagged_edges = out_edges.select("_via", lit(True).alias("_is_end")).union(
        in_edges.select("_via", lit(False))
    )
    out_degree = count_if("_is_end")
    in_degree = count_if(~col("_is_end"))
    degrees = tagged_edges.groupBy("_via").agg(
        out_degree.alias("_width"), least(out_degree, in_degree).alias("_lesser")
    )
    in_edges = materialize(
        skew_safe_join(
            in_edges,
            degrees.filter(col("_lesser") > HUB_SIZE_THRESHOLD),
            "_via",
            "left",
        )
    )

    hub_edges = in_edges.filter("_width IS NOT NULL")
    digests = (bit_xor(xxhash64(lit(seed), "_via")) for seed in range(2))
    hub_set_key = struct(
        F.max(struct("_width", "_via")).alias("widest"), *digests
    ).alias("_family")
    hub_sets = hub_edges.groupBy(start_col).agg(hub_set_key)

    def exclude_largest_hub_ends(df: DataFrame) -> DataFrame:
        return df.withColumn("_via", col("_family.widest._via")).join(
            out_edges, ["_via", "_end"], "left_anti"
        )

    other_hubs = skew_safe_join(hub_edges, hub_sets, start_col).filter(
        "_via != _family.widest._via"
    )
    other_hub_ends = skew_safe_join(
        out_edges, other_hubs.select("_family", "_via").distinct(), "_via"
    )
    other_hub_ends = exclude_largest_hub_ends(
        other_hub_ends.select("_family", "_end").distinct()
    ).drop("_via")
    other_hub_counts = skew_safe_join(
        hub_sets, other_hub_ends.groupBy("_family").count(), "_family", "left"
    )
    hub_end_counts = other_hub_counts.select(
        start_col, expr("_family.widest._width + zeroifnull(count) AS _ends")
    )

    non_hub_ends = (
        skew_safe_join(out_edges, in_edges.filter("_width IS NULL"), "_via")
        .select(start_col, "_end")
        .distinct()
    )
    extra_ends = exclude_largest_hub_ends(
        skew_safe_join(non_hub_ends, hub_sets, start_col, "left")
    ).join(other_hub_ends, ["_family", "_end"], "left_anti")
    return (
        hub_end_counts.union(extra_ends.select(start_col, unit_count))
        .groupBy(start_col)
        .agg(F.sum("_ends").alias(output_col))
    )
