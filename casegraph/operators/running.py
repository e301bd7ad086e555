"""Skew-resistant running aggregates and as-of joins that avoid sorting all rows of a key in one task.

A window function sends every row of a key to one task, regardless of size. These operators split the ordering
column into fixed-width ranges (*pages*). Each page is pre-aggregated, a small window over the partial aggregates
gives the contribution of the preceding or following pages, and all pages are then processed in parallel.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, struct, zeroifnull
from pyspark.sql.window import WindowSpec

from casegraph.operators.joins import skew_safe_join, union_all


class RunningAggregate(NamedTuple):
    """An aggregate of a value over the rows strictly before, or strictly after, each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, value: Column, rows: WindowSpec, order: str) -> Column:
        ordered_window = rows.orderBy(desc(order) if self.backwards else order)
        return self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows; null if they have no non-null value."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over the following rows; null if they have no non-null value."""
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    page_width: int,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by an integer ``order`` column that is unique within each key.

    ``key`` and ``order`` must be non-null. A window partition holds at most ``page_width`` rows of a key,
    or one row per page of that key.
    """
    paged_df = rows.withColumn("_page", expr(f"{order} DIV {page_width}"))
    page_key = [*key, "_page"]
    page_aggs_df = paged_df.groupBy(page_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    key_window = Window.partitionBy(*key)
    page_window = Window.partitionBy(page_key)
    carryover_cols = {
        f"_{name}": agg.over(col(name), key_window, "_page")
        for name, agg in aggregates.items()
    }
    joined_df = paged_df.join(
        page_aggs_df.withColumns(carryover_cols).select(*page_key, *carryover_cols),
        page_key,
    )
    running_cols = (
        agg.combine(col(f"_{name}"), agg.over(agg.value, page_window, order)).alias(
            name
        )
        for name, agg in aggregates.items()
    )
    return joined_df.select(*rows.columns, *running_cols)


def with_neighbours(
    positions_df: DataFrame, key: Sequence[str], position_col: str, page_width: int
) -> DataFrame:
    """Add the nearest ``anchor`` strictly ``below`` and ``above`` each row's position within its key.

    ``anchor`` is a struct whose first field is the position, or null for lookup-only rows.
    """
    anchor = col("anchor")
    return with_running_aggregates(
        positions_df,
        key,
        position_col,
        page_width,
        below=max_before(anchor),
        above=min_after(anchor),
    )


def nearest_join(
    rows: DataFrame,
    anchors_df: DataFrame,
    key: Sequence[str],
    position_col: str,
    page_width: int,
) -> DataFrame:
    """Join each row by key to the ``anchor`` at its integer position and the nearest ones ``below`` and ``above``.

    Each is a struct of the position and the remaining anchor columns, or null. If several anchors share a position,
    the minimum by those columns is used. Null keys and positions never match. Only distinct positions are sorted,
    and each row is joined only to its nearest neighbours.
    """
    join_keys = [*key, position_col]
    anchor = struct(
        position_col, *(name for name in anchors_df.columns if name not in join_keys)
    ).alias("anchor")
    combined_df = union_all(
        [anchors_df.select(*join_keys, anchor), rows.select(join_keys).distinct()]
    ).dropna(subset=join_keys)
    positions_df = combined_df.groupBy(join_keys).agg(F.min("anchor").alias("anchor"))
    joined_df = skew_safe_join(
        rows,
        with_neighbours(positions_df, key, position_col, page_width),
        join_keys,
        "left",
    )
    return joined_df.select(rows["*"], "below", "anchor", "above")
