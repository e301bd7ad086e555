"""Incremental connected components with stable ids that change only when groups merge.

Members that share a value belong to the same group. A group's key is a struct of the ``step`` in which its id was
issued and that ``id``, so the smallest key in a component is the oldest. Members and values are stored once, with the
group they first joined. When a group is merged into another, only redirects are written, for it and for the groups
previously merged into it. Writes are thus proportional to batch size, even if a retired group has millions of members.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, ifnull, lit, struct

from casegraph.folders import materialize
from casegraph.operators.components import components_by_shared_value
from casegraph.operators.joins import skew_safe_join

GROUP_TYPE = "struct<step: bigint, id: string>"
ENTRY_SCHEMA = f"is_member boolean, name string, step bigint, joined {GROUP_TYPE}"
REDIRECT_SCHEMA = (
    f"retired {GROUP_TYPE}, current {GROUP_TYPE}, former_ids array<string>"
)


class ComponentChanges(NamedTuple):
    """The changes from one batch: new ``entries``, ``redirects`` to upsert, and a log of ``merges``."""

    entries: DataFrame
    redirects: DataFrame
    merges: DataFrame


def with_current_groups(entries: DataFrame, redirects: DataFrame) -> DataFrame:
    """Add each entry's ``current`` group and its ``former_ids``, oldest first."""
    redirected = skew_safe_join(
        entries, redirects.withColumnRenamed("retired", "joined"), "joined", "left"
    )
    former_ids = ifnull("former_ids", array().cast("array<string>"))
    return redirected.withColumns(
        {"current": ifnull("current", "joined"), "former_ids": former_ids}
    )


def add_memberships(
    entries: DataFrame, redirects: DataFrame, memberships: DataFrame, step: int
) -> ComponentChanges:
    """Compute the changes for a batch of ``(member, value)`` strings. ``step`` must exceed that of all earlier batches.

    A group of only new members uses its smallest member as its id. Any other group keeps its oldest id, with ties
    going to the smallest. A null value links its member to no others. Replaying earlier rows is a no-op.
    """
    batch = materialize(
        memberships.toDF("member", "value").filter("member IS NOT NULL").distinct()
    )
    entry_keys = batch.selectExpr(
        "stack(2, true, member, false, value) AS (is_member, name)"
    )
    existing = materialize(
        with_current_groups(
            entries.join(entry_keys, entry_keys.columns, "left_semi"), redirects
        )
    )
    members = existing.filter("is_member").selectExpr(
        "name AS member", "current AS member_group"
    )
    values = existing.filter("NOT is_member").selectExpr(
        "name AS value", "current AS value_group"
    )

    # Each existing group is contracted to a single node, and each new member starts as its own group.
    new_group = struct(
        lit(step).cast("bigint").alias("step"), col("member").alias("id")
    )
    enriched = skew_safe_join(
        skew_safe_join(batch, members, "member", "left"), values, "value", "left"
    )
    enriched = materialize(
        enriched.withColumn("node", ifnull("member_group", new_group))
    )
    edges = enriched.select("node", "value").union(
        values.select("value_group", "value")
    )
    reassigned = materialize(components_by_shared_value(edges))

    assignments = skew_safe_join(enriched, reassigned, "node", "left").selectExpr(
        "stack(2, true, member, member_group, false, value, value_group) AS (is_member, name, held_by)",
        f"{step}L AS step",
        "ifnull(component, node) AS joined",
    )
    new_entries = (
        assignments.filter("name IS NOT NULL AND held_by IS NULL")
        .drop("held_by")
        .distinct()
    )

    merges = reassigned.filter(col("node.step") < step).toDF("retired", "current")
    updated_redirects = skew_safe_join(
        redirects, merges.toDF("current", "survivor"), "current"
    ).selectExpr("retired", "survivor", "array_append(former_ids, current.id)")
    new_redirects = merges.selectExpr("*", "array(retired.id) AS former_ids").union(
        updated_redirects
    )
    merge_log = merges.selectExpr(
        "retired.id AS retired_id", "current.id AS surviving_id"
    )
    return ComponentChanges(new_entries, new_redirects, merge_log)
